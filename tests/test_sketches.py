"""Approximate dashboards within their stated error bounds of the exact answers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shopkeep.operators import sketches
from shopkeep.sources.tables import read_table


def test_buyers_per_product_within_bounds(spark, odd_root):
    lines = read_table(spark, odd_root, "shop_order_details")
    orders = read_table(spark, odd_root, "shop_orders")
    got = dict(sketches.approx_buyers_per_product(lines, orders).collect())
    exact = dict(
        lines.where(F.col("product_id").isNotNull()).join(orders.where(F.col("customer_id").isNotNull()), "order_id")
        .groupBy("product_id").agg(F.count_distinct("customer_id")).collect())
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert got[p] == n if n < 20 else abs(got[p] - n) <= 0.05 * n


def test_daily_buyers_within_bounds(spark, odd_root):
    orders = read_table(spark, odd_root, "shop_orders")
    got = dict(sketches.approx_daily_active_buyers(orders).collect())
    exact = dict(orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
                 .groupBy(F.to_date("order_date")).agg(F.count_distinct("customer_id")).collect())
    assert set(got) == set(exact)
    assert all(got[d] == n if n < 20 else abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_quantiles_rank_bounds(spark, odd_root):
    orders = read_table(spark, odd_root, "shop_orders")
    values = sorted(r[0] for r in orders.distinct().where(F.col("total_amount").isNotNull()).select("total_amount").collect())
    n = len(values)
    for p, amount in sketches.approx_order_amount_quantiles(orders).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == amount]
        assert positions and any(abs(pos - p * n) <= 0.01 * n for pos in positions)


def test_heavy_hitters(spark, odd_root):
    lines = read_table(spark, odd_root, "shop_order_details")
    unique = lines.distinct().where(F.col("product_id").isNotNull())
    total = unique.count()
    counts = dict(unique.groupBy("product_id").count().collect())
    got = dict(sketches.heavy_hitter_products(lines).collect())
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total and abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_buyers_of_any_span_from_daily_summaries(spark, data_dir):
    """Two deliveries, of which the second repeats half of the first, give the summaries of all orders."""
    orders = read_table(spark, os.path.join(data_dir, "sf0.01"), "shop_orders").select("order_id", "customer_id", "order_date")
    rows = [(r.customer_id, r.order_date.date()) for r in orders.collect() if r.customer_id is not None and r.order_date]
    days = sketches.with_new_days(sketches.daily_buyers(orders.where("order_id % 4 < 2")),
                                  sketches.daily_buyers(orders.where("order_id % 4 > 0"))).checkpoint()
    by_month: dict = {}
    for customer, day in rows:
        by_month.setdefault(day.replace(day=1), set()).add(customer)
    expected = {(a, b): len(set().union(*(c for m, c in by_month.items() if a <= m <= b))) for a in by_month for b in by_month if a <= b}
    found = {(r.first_month, r.last_month): r.buyers_estimate for r in sketches.buyers_in_any_period(days).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= (0.05 * n if n >= 20 else 0) for k, n in expected.items())
    first, last = dt.date(2023, 3, 10), dt.date(2024, 2, 3)
    exact = len({c for c, day in rows if first <= day <= last})
    assert abs(sketches.buyers_between(days, first, last).first()[0] - exact) <= 0.05 * exact
    assert sketches.buyers_in_any_period(days.limit(0)).count() == 0
