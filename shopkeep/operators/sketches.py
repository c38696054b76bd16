"""Approximate dashboards: distinct buyers, order-total quantiles, heavy hitters.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): each task
builds a fixed-size sketch and only sketches are shuffled, never the distinct ids. In
the sketch's exact mode small counts come out exact; with ``LG_K`` = 14 the relative
standard error of large counts is about 0.8%. Quantiles use Spark's
``percentile_approx``, whose answer is always one of the input values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.sources.schema import MONEY
from shopkeep.sources.tables import clustered

# log2 of the number of HyperLogLog buckets.
LG_K = 14
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# percentile_approx accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10_000


def _estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), LG_K)).cast("double")


def approx_buyers_per_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per product over the orders of its lines."""
    o = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return (
        lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
        .join(o, "order_id")
        .groupBy("product_id").agg(_estimate("customer_id").alias("buyers_estimate"))
    )


def approx_daily_active_buyers(orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per calendar day."""
    return (
        orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(_estimate("customer_id").alias("buyers_estimate"))
    )


def approx_order_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Quantiles of the totals of distinct orders (NULL totals left out)."""
    totals = orders.dropDuplicates(["order_id"]).where(F.col("total_amount").isNotNull())
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    q = totals.agg(F.percentile_approx("total_amount", ps, ACCURACY).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "amount")).select(
        F.element_at(ps, F.col("_i") + 1).alias("p"), F.col("amount").cast(MONEY).alias("amount"))


def heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the distinct order lines, with their line counts.

    Counting per product is a partial aggregation (one counter per product per task), so
    it is as cheap as a sketch here and the counts are exact; the threshold needs only
    the total line count, one scalar."""
    unique = clustered(lines, "order_detail_id").dropDuplicates(["order_detail_id"]).where(F.col("product_id").isNotNull())
    counts = unique.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(share * total)).select(
        "product_id", F.col("_n").cast("double").alias("est_lines"))


def daily_buyers(orders: DataFrame) -> DataFrame:
    """``day`` and ``buyers``, a sketch of the customers who ordered that day. Orders without a date or a
    customer are left out; repeated deliveries change nothing."""
    return orders.where("order_date is not null and customer_id is not null").groupBy(
        F.to_date("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(LG_K)).alias("buyers"))


def with_new_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored daily summaries with those of newly arrived orders taken in."""
    return stored.unionByName(new).groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"))


def buyers_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``buyers_estimate`` of the different customers who ordered from ``first`` to ``last``, both included."""
    span = days.where(F.col("day").between(F.lit(first), F.lit(last)))
    return span.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("buyers_estimate"))


def buyers_in_any_period(days: DataFrame) -> DataFrame:
    """The estimate for every span from a month with orders to the same or a later one. Each span adds one
    month's summary to the span before it."""
    months = days.groupBy(F.trunc("day", "month").alias("last_month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    # One date for each month of the calendar at most.
    starts = F.array(*[F.lit(r[0]) for r in days.select(F.trunc("day", "month")).distinct().collect()]).cast("array<date>")
    spans = months.withColumn("first_month", F.explode(F.filter(starts, lambda start: start <= F.col("last_month"))))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(
        F.hll_union_agg("buyers").over(so_far)).cast("double").alias("buyers_estimate"))
