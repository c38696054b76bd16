"""The nightly close of the store.

Validate the raw tables (quarantining rows that break store rules), place the day's
requests all-or-nothing against the clean store, carry out the removal requests with
their cascades, recompute every order's total from its remaining lines, and write the
result as a new store version with the quarantined rows beside it. Totals are recomputed
after the removals, because removing a product also removes lines from orders that stay.
The high-water marks of the input keep deleted ids from being issued again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.operators import maintenance, placement, validation
from shopkeep.session import new_run_dir
from shopkeep.sources.durable import written
from shopkeep.sources.schema import STORE_TABLES
from shopkeep.sources.store import high_water_marks, write_store, write_table
from shopkeep.sources.tables import read_table


def close_day(spark: SparkSession, root: str, out: str, now: dt.datetime, feeds_root: str | None = None) -> DataFrame:
    """Close the day of the store at ``root`` into a new version at ``out/store``, with the requests and
    removals of ``feeds_root`` (by default beside the store).

    Returns the row count of each table of the new version, the requests per placement
    status (``requests_<status>``) and the rows removed per table (``removed_<table>``).
    """
    raw = {t: read_table(spark, root, t) for t in STORE_TABLES}
    flagged = validation.flag_store(raw)
    clean = {t: flagged[t].where(F.size("rules") == 0).drop("rules") for t in STORE_TABLES}
    marks = high_water_marks(spark, root, raw)
    result = placement.place(
        read_table(spark, feeds_root or root, "order_requests"), clean["shop_customers"], clean["shop_products"], mode="complete",
        max_order_id=marks["shop_orders"],
        max_line_id=marks["shop_order_details"],
        now=now, state_dir=f"{out}/allocation")
    # Each step's rows are read several times below, so they are written once. The folder is new, so
    # that a stopped close can be run again into the same ``out``.
    steps = new_run_dir(spark, "close-steps")
    new_orders = written(result.headers, steps, "new_orders")
    new_lines = written(result.lines.select(*clean["shop_order_details"].columns), steps, "new_lines")
    after = {"shop_customers": clean["shop_customers"],
             "shop_products": written(placement.stock_after(clean["shop_products"], result.used), steps, "stock"),
             "shop_orders": clean["shop_orders"].unionByName(new_orders),
             "shop_order_details": clean["shop_order_details"].unionByName(new_lines)}
    removals = read_table(spark, feeds_root or root, "removal_requests")
    removed = written(maintenance.cascade_removals(after, removals), steps, "removed")
    final = maintenance.without_removed(after, removed)
    store = f"{out}/store"
    lines = write_table(store, "shop_order_details", final.pop("shop_order_details"))
    final["shop_orders"] = maintenance.recompute_order_totals(final["shop_orders"], lines)
    # Orders placed and removed in this same close keep their ids, too.
    issued = high_water_marks(spark, None, {"shop_orders": new_orders, "shop_order_details": new_lines})
    marks |= {name: max(mark, marks[name]) for name, mark in issued.items()}
    write_store(spark, final, store, high_water=marks, ready=("shop_order_details",),
                extra={"_quarantine/" + t: flagged[t].where(F.size("rules") > 0) for t in STORE_TABLES})
    counts = [read_table(spark, store, t).groupBy(F.lit(t).alias("item")).agg(F.count(F.lit(1)).alias("n"))
              for t in STORE_TABLES]
    counts.append(result.outcomes.groupBy(F.concat(F.lit("requests_"), F.col("status")).alias("item")).agg(
        F.count(F.lit(1)).alias("n")))
    counts.append(removed.groupBy(F.concat(F.lit("removed_"), F.col("table_name")).alias("item")).agg(
        F.count(F.lit(1)).alias("n")))
    return reduce(lambda a, b: a.unionByName(b), counts)
