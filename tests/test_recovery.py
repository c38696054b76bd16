"""Large ids, ids that must never return, stopped streams and late or future-dated orders."""

import datetime as dt
import os
import shutil
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shopkeep import jobs
from shopkeep.functions.scan import running_sum
from shopkeep.operators import ingest, placement, validation
from shopkeep.plans import forecast
from shopkeep.sources.schema import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, STORE_TABLES
from shopkeep.sources.store import high_water_marks, write_version
from shopkeep.sources.tables import read_stream, read_table
from shopkeep.streaming import feeds

LARGE = 1 << 53
NOW = dt.datetime(2025, 8, 1)


def test_running_sum_tells_neighbouring_large_keys_apart(spark):
    rows = spark.createDataFrame([(LARGE, 1, 5), (LARGE, 2, 7), (LARGE + 1, 1, 3), (LARGE + 1, 2, 1)], "k long, o long, v long")
    got = {(r.k, r.o): r.s for r in running_sum(rows, ["k"], ["o"], {"s": F.col("v")}).collect()}
    assert got == {(LARGE, 1): 0, (LARGE, 2): 5, (LARGE + 1, 1): 0, (LARGE + 1, 2): 3}


def test_placement_and_rejections_with_large_product_ids(spark, tmp_path):
    customers = spark.createDataFrame([(1, "A", "a@example.com", None, None, None)], CUSTOMERS)
    products = spark.createDataFrame([(LARGE, "P", "c", Decimal(1), 5), (LARGE + 1, "Q", "c", Decimal(1), 5)], PRODUCTS)
    requests = spark.createDataFrame(
        [(1, 1, [LARGE], [5], NOW), (2, 1, [LARGE + 1], [4], NOW), (3, 1, [LARGE + 1, LARGE], [1, 1], NOW)],
        "request_id long, customer_id long, product_ids array<long>, quantities array<int>, submitted_at timestamp_ntz")
    result = placement.place(requests, customers, products, mode="complete", max_order_id=0, max_line_id=0, now=NOW,
                             state_dir=str(tmp_path / "state"))
    assert {r.request_id: r.status == "rejected" for r in result.outcomes.collect()} == {1: False, 2: False, 3: True}
    assert [(r.request_id, r.line_no, r.product_id) for r in placement.order_rejections(result, products).collect()] == [(3, 2, LARGE)]


def test_ids_of_deleted_rows_are_never_issued_again(spark, small_root, tmp_path):
    customers = read_table(spark, small_root, "shop_customers")
    last = ingest.max_id(customers, "customer_id")
    store = write_version(spark, str(tmp_path / "store"), base=small_root,
                          replaced={"shop_customers": customers.where(F.col("customer_id") < last)})
    assert high_water_marks(spark, store, {"shop_customers": read_table(spark, store, "shop_customers")}) == {"shop_customers": last}
    read_table(spark, small_root, "customer_signups").write.parquet(f"{store}/customer_signups.parquet")
    assert jobs.assign_serial_ids(spark, store).agg(F.min("customer_id")).first()[0] == last + 1
    assert jobs.ingest_customer_signups(spark, store).agg(F.min("customer_id")).first()[0] == last + 1


def in_files(rows, path):
    """Write each group of rows as a file of its own, in order."""
    for group in rows:
        group.coalesce(1).write.mode("append").parquet(path)
        time.sleep(1.1)


def test_a_future_order_makes_no_other_order_late(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    days = [[(1, "2025-03-01"), (2, "2031-01-01")], [(3, "2025-03-05")], [(4, "2025-03-06")], [(5, "2025-03-01")],
            [(6, "2025-03-20")], [(7, "2025-03-21")]]
    in_files([spark.createDataFrame([(i, 1, dt.datetime.fromisoformat(d), Decimal(1)) for i, d in day], ORDERS) for day in days],
             f"{root}/shop_orders.parquet")
    feeds.run_hourly_revenue(read_stream(spark, root, "shop_orders", max_files=1), out, NOW)
    hours = {str(r.window_start.date()): r.n_orders for r in spark.read.parquet(f"{out}/result").collect()}
    assert hours == {"2025-03-01": 1, "2025-03-05": 1, "2025-03-06": 1}  # order 5 came late; later hours are open
    assert [r.order_id for r in spark.read.parquet(f"{out}/future").collect()] == [2]


def test_signup_stream_stopped_before_its_marker_inserts_once(spark, small_root, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    customers = read_table(spark, small_root, "shop_customers")
    write = feeds.write_marker

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(feeds, "write_marker", stopped)
    with pytest.raises(Exception, match="stopped"):
        feeds.run_signup_ingest(read_stream(spark, small_root, "customer_signups"), customers, out, NOW)
    monkeypatch.setattr(feeds, "write_marker", write)
    feeds.run_signup_ingest(read_stream(spark, small_root, "customer_signups"), customers, out, NOW)
    batch, _ = ingest.ingest_signups(read_table(spark, small_root, "customer_signups"), customers, NOW)
    assert sorted(map(tuple, feeds.signup_outcomes(spark, out).collect())) == sorted(map(tuple, batch.collect()))


def test_changed_requests_are_a_new_placement_run(spark, small_root, tmp_path):
    root = str(tmp_path / "store")
    os.makedirs(root)
    for table in STORE_TABLES:
        shutil.copy(f"{small_root}/{table}.parquet", root)
    requests = read_table(spark, small_root, "order_requests").orderBy("request_id")
    requests.limit(5).write.parquet(f"{root}/order_requests.parquet")
    assert jobs.place_orders_resume(spark, root).count() == 5
    requests.limit(8).write.mode("overwrite").parquet(f"{root}/order_requests.parquet")
    assert jobs.place_orders_resume(spark, root).count() == 8


def test_every_table_has_its_load_counts(spark, small_root):
    raw = {t: read_table(spark, small_root, t).limit(0) for t in STORE_TABLES}
    counts = validation.load_counts(raw, validation.flag_store(raw)).collect()
    assert {(r.table_name, r.rows_read, r.rows_kept) for r in counts} == {(t, 0, 0) for t in STORE_TABLES}


def test_forecast_with_a_long_history(spark):
    products = spark.createDataFrame([(1, "P", "c", Decimal(1), 0)], PRODUCTS)
    orders = spark.createDataFrame([(1, 1, dt.datetime(2023, 7, 2), Decimal(1)), (2, 1, dt.datetime(2023, 6, 30), Decimal(1))], ORDERS)
    lines = spark.createDataFrame([(1, 1, 1, 300, Decimal(1)), (2, 2, 1, 999, Decimal(1))], ORDER_LINES)
    got = forecast.product_demand_forecast(products, lines, orders, month=dt.date(2025, 7, 1), history=24).first()
    assert (got.units_forecast, got.months_with_sales, got.reorder_units) == (1.0, 1, 1)  # weight 1 of 300
