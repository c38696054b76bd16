"""Streams fed in several micro-batches must end with the batch jobs' answers, and a
restart on the same checkpoint must not count or place anything twice."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopkeep.operators import ingest, placement
from shopkeep.sources.tables import read_stream, read_table
from shopkeep.streaming import feeds

NOW = dt.datetime(2025, 8, 1)


def _split(spark, src_root, name, dst_root, parts, order_col):
    """Copy a table into ``parts`` files written one after another, ascending in
    ``order_col``: the file source serves files in the order they were written."""
    df = read_table(spark, src_root, name).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet")
        time.sleep(1.1)


def test_daily_revenue_stream_matches_batch_and_restarts(spark, odd_root, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _split(spark, odd_root, "shop_orders", root, 4, "order_id")
    feeds.run_running_aggregate(feeds.daily_revenue(read_stream(spark, root, "shop_orders", max_files=1)), out)
    expected = feeds.daily_revenue(read_table(spark, odd_root, "shop_orders"))
    got = spark.read.parquet(f"{out}/result")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Re-deliver some orders in a new file; the restarted stream counts them once.
    read_table(spark, odd_root, "shop_orders").limit(50).write.mode("append").parquet(f"{root}/shop_orders.parquet")
    feeds.run_running_aggregate(feeds.daily_revenue(read_stream(spark, root, "shop_orders", max_files=1)), out)
    again = spark.read.parquet(f"{out}/result")
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_units_by_product_stream(spark, odd_root, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _split(spark, odd_root, "shop_order_details", root, 3, "order_detail_id")
    lines = read_table(spark, odd_root, "shop_order_details").distinct().where(F.col("product_id").isNotNull())
    expected = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("units"))

    def stream():
        feeds.run_changed_groups(feeds.units_by_product(read_stream(spark, root, "shop_order_details", max_files=1)), out)
        return feeds.latest_groups(spark, out, "product_id")

    got = stream()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # One line more, beside repeats, changes one product; only that one is written by the last batch.
    new = lines.orderBy("order_detail_id").limit(1).withColumn("order_detail_id", F.lit(1 << 60)).withColumn("quantity", F.lit(7))
    new.unionByName(new).unionByName(lines.limit(1)).coalesce(1).write.mode("append").parquet(f"{root}/shop_order_details.parquet")
    product = new.first()["product_id"]
    before, after = (dict(df.select("product_id", "n_lines").collect()) for df in (expected, stream()))
    assert after == before | {product: before[product] + 1}
    changes = spark.read.parquet(f"{out}/changes")
    last = changes.agg(F.max("batch")).first()[0]
    assert {r.product_id for r in changes.where(F.col("batch") == last).collect()} <= {product, lines.first()["product_id"]}


def test_order_dedupe_stream(spark, odd_root, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _split(spark, odd_root, "shop_orders", root, 3, "order_date")
    feeds.run_order_dedupe(read_stream(spark, root, "shop_orders", max_files=1), out)
    got = spark.read.parquet(f"{out}/result")
    expected = read_table(spark, odd_root, "shop_orders").distinct()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_placement_stream_matches_batch(spark, small_root, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _split(spark, small_root, "order_requests", root, 3, "request_id")
    customers = read_table(spark, small_root, "shop_customers")
    products = read_table(spark, small_root, "shop_products")
    max_order = ingest.max_id(read_table(spark, small_root, "shop_orders"), "order_id")
    max_line = ingest.max_id(read_table(spark, small_root, "shop_order_details"), "order_detail_id")
    feeds.run_placement(read_stream(spark, root, "order_requests", max_files=1), customers, products,
                        max_order, max_line, out, NOW)
    got = feeds.placement_outcomes(spark, out)
    batch = placement.place(read_table(spark, small_root, "order_requests"), customers, products, mode="complete",
                            max_order_id=max_order, max_line_id=max_line, now=NOW,
                            state_dir=str(tmp_path / "batch")).outcomes.select(got.columns)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
    assert all(feeds._finished(spark, out, i) for i in range(3)) and feeds._finished(spark, out, 3) is None


def test_placement_in_any_order_matches_batch(spark, small_root, tmp_path):
    """Requests arrive shuffled over three batches."""
    feed, out = str(tmp_path / "in"), str(tmp_path / "out")
    _split(spark, small_root, "order_requests", feed, 3, F.xxhash64("request_id"))
    customers = read_table(spark, small_root, "shop_customers")
    products = read_table(spark, small_root, "shop_products")
    feeds.run_placement_any_order(read_stream(spark, feed, "order_requests", max_files=1), customers, products,
                                  1_000, 5_000, out, NOW)
    batch = placement.place(read_table(spark, small_root, "order_requests"), customers, products, mode="complete",
                            max_order_id=1_000, max_line_id=5_000, now=NOW, state_dir=str(tmp_path / "batch"))
    for name, expected in {"outcomes": batch.outcomes, "lines": batch.lines, "headers": batch.headers}.items():
        got = feeds.current_rows(spark, out, name)
        columns = [c for c in got.columns if c in expected.columns]
        assert got.count() == expected.count()
        assert got.select(columns).exceptAll(expected.select(columns)).count() == 0
    left = spark.read.parquet(f"{out}/products").where("batch = 2").drop("batch")
    assert left.exceptAll(placement.stock_after(products, batch.used)).count() == 0


def test_signup_stream_matches_batch(spark, odd_root, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    _split(spark, odd_root, "customer_signups", root, 3, "signup_seq")
    customers = read_table(spark, odd_root, "shop_customers")
    feeds.run_signup_ingest(read_stream(spark, root, "customer_signups", max_files=1), customers, out, NOW)
    got = feeds.signup_outcomes(spark, out)
    batch, _ = ingest.ingest_signups(read_table(spark, odd_root, "customer_signups"), customers, NOW)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
