"""Many business days in one run: each day's requests are placed, then removals are carried out.

A removal gives no stock back. All it does to later days is to make requests invalid that name a
removed customer or product. So the days need not run one after another: every removal gets the day
that carries it out, requests lose the customers and products removed before their day, and one
allocation in the order of day and request id serves all days. Which rows a removal takes follows
from the same dates, as a removal reaches only the rows that exist by the end of its day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.functions.scan import dense_sequence
from shopkeep.sources.durable import written
from shopkeep.sources.schema import KEYS

ALWAYS = dt.date(1000, 1, 1)


def business_days(requests: DataFrame, after: dt.date | None, until: dt.date | None) -> list[dt.date]:
    """Dates with requests, in order: at most one for each day of the calendar."""
    dates = requests.select(F.to_date("submitted_at").alias("day")).distinct()
    return sorted(r.day for r in dates.collect() if (after is None or r.day > after) and (until is None or r.day <= until))


def dated_removals(removals: DataFrame, days: list[dt.date], after: dt.date | None) -> DataFrame:
    """``entity``, ``entity_id`` and ``removed_on``: the first business day that ends after the removal was
    requested. Removals of earlier runs (up to ``after``) and those that no day carries out are left out."""
    asked = F.to_date("requested_at")
    open_ = removals.where(F.col("entity_id").isNotNull() & (asked > F.lit(after or ALWAYS)))
    carried_out = F.array_min(F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda day: day >= asked))
    return open_.select("entity", "entity_id", carried_out.alias("removed_on")).where("removed_on is not null").distinct()


def first_removal(dated: DataFrame, entity: str, key: str) -> DataFrame:
    return dated.where(F.col("entity") == entity).groupBy(F.col("entity_id").alias(key)).agg(F.min("removed_on").alias("removed_on"))


def in_day_order(requests: DataFrame, gone_customers: DataFrame, gone_products: DataFrame) -> DataFrame:
    """Requests numbered by day and request id (``place``), without the customers and products that were
    removed before their day."""
    dated = requests.withColumn("day", F.to_date("submitted_at"))
    earlier = F.col("removed_on") < F.col("day")
    lines = dated.select("request_id", "day", F.explode("product_ids").alias("product_id"))
    missing = lines.join(gone_products, "product_id").where(earlier).groupBy("request_id").agg(
        F.collect_set("product_id").alias("missing"))
    known = dated.join(gone_customers, "customer_id", "left").join(missing, "request_id", "left").select(
        "request_id", "day", F.when(~F.coalesce(earlier, F.lit(False)), F.col("customer_id")).alias("customer_id"),
        F.when(F.col("missing").isNull(), F.col("product_ids")).otherwise(
            F.transform("product_ids", lambda p: F.when(~F.array_contains("missing", p), p))).alias("product_ids"),
        "quantities", "submitted_at")
    return dense_sequence(known, ["day", "request_id"], out="place")


def removed_rows(tables: dict[str, DataFrame], dated: DataFrame, gone_customers: DataFrame, gone_products: DataFrame,
                 folder: str) -> DataFrame:
    """``table_name``, ``row_key`` and ``removed_on`` of all rows that the removals take, cascades included.
    Orders and lines have the day ``since`` which they exist."""
    orders, lines = tables["shop_orders"], tables["shop_order_details"]
    named = dated.where("entity = 'order'").select(F.col("entity_id").alias("order_id"), "removed_on")

    def taken(rows: DataFrame, reasons: DataFrame, key: str) -> DataFrame:
        return rows.join(reasons, key).where(F.col("removed_on") >= F.col("since"))

    gone_orders = written(
        taken(orders, gone_customers, "customer_id").select("order_id", "removed_on").unionByName(
            taken(orders, named, "order_id").select("order_id", "removed_on")).groupBy("order_id").agg(
            F.min("removed_on").alias("removed_on")), folder, "orders")
    # Lines go with their order, and where no order row exists, with a removal that names it.
    with_order = written(gone_orders.unionByName(named).distinct(), folder, "order-reasons")
    found = {
        "shop_customers": [tables["shop_customers"].join(gone_customers, "customer_id")],
        "shop_products": [tables["shop_products"].join(gone_products, "product_id")],
        "shop_orders": [gone_orders],
        "shop_order_details": [taken(lines, with_order, "order_id"), taken(lines, gone_products, "product_id")],
    }
    rows = [df.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"), "removed_on")
            for table, parts in found.items() for df in parts]
    return reduce(DataFrame.unionByName, rows).groupBy("table_name", "row_key").agg(F.min("removed_on").alias("removed_on"))


def daily_report(outcomes: DataFrame, removed: DataFrame, last_order_id: int) -> DataFrame:
    """One row per business day from ``outcomes`` (``day``, ``order_id``, ``total_amount``)."""
    per_day = outcomes.groupBy("day").agg(
        F.count("*").alias("n_requests"), F.count("order_id").alias("n_placed"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"), F.max("order_id").alias("_last"))
    gone = removed.groupBy(F.col("removed_on").alias("day")).agg(F.count("*").alias("rows_removed"))
    # One row for each day of the calendar at most.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last: Column = F.greatest(F.max("_last").over(so_far), F.lit(last_order_id).cast("bigint"))
    return per_day.join(gone, "day", "left").select(
        F.col("day").alias("business_day"), "n_requests", "n_placed", "revenue", last.alias("last_order_id"),
        F.coalesce("rows_removed", F.lit(0).cast("bigint")).alias("rows_removed"))
