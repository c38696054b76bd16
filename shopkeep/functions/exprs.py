"""Column expressions with the store's semantics.

Spark differs from the store's SQL rules in a few places; these helpers pin the store's
meaning: 1-based array positions that yield NULL out of range, rounding halves away from
zero before narrowing to an integer, money that must fit DECIMAL(10,2), and sort orders
that name their NULL placement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.sources.schema import MONEY, MONEY_LIMIT


def money_fits(c: Column) -> Column:
    """True when an exact decimal value fits DECIMAL(10,2) (|v| <= 99,999,999.99)."""
    limit = F.lit(MONEY_LIMIT).cast("decimal(10,2)")
    return F.abs(c) <= limit


def to_money(c: Column) -> Column:
    """Narrow an exact decimal to DECIMAL(10,2); NULL when it does not fit."""
    return F.when(money_fits(c), c.try_cast(MONEY))


def round_half_away(c: Column) -> Column:
    """Round a decimal to a whole number with halves away from zero, as a bigint.

    A plain cast would truncate (2.9 -> 2); ``round`` on decimals rounds HALF_UP,
    i.e. away from zero for both signs.
    """
    return F.round(c, 0).cast("bigint")


def element_at_position(arr: Column, pos0: Column) -> Column:
    """Element at 0-based ``pos0``; NULL when the array is NULL or too short."""
    return F.get(arr, pos0)


def request_lines(requests: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``product_ids``: ``line_no`` (1-based), ``product_id`` and
    the quantity at the same position (NULL when ``quantities`` is NULL, shorter, or holds
    NULL there). Surplus quantities are ignored; NULL or empty product lists give no rows.
    """
    exploded = requests.select(
        "request_id", *keep, "quantities",
        F.posexplode("product_ids").alias("pos", "product_id"),
    )
    return exploded.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        *keep,
        "product_id",
        element_at_position(F.col("quantities"), F.col("pos")).alias("quantity"),
    )


def ntz(value: dt.datetime | dt.date) -> Column:
    """A timestamp-without-zone literal. Built from its text, so neither the Python
    process's zone nor the session's zone shifts it."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def out_of_stock_message(product_id: Column) -> Column:
    return F.concat(F.lit("Out of Stock for Product ID "), product_id.cast("string"))
