"""Several days in a row, in runs of their own and in one run, against a serial loop."""

from __future__ import annotations

import datetime as dt

import serial_model
from seed import seed
from shopkeep import jobs
from shopkeep.sources.schema import CUSTOMER_SIGNUPS, ORDER_REQUESTS, REMOVAL_REQUESTS
from shopkeep.sources.store import write_store
from shopkeep.sources.tables import read_table


def test_second_day_continues_from_the_first(spark, tmp_path):
    start = write_store(spark, seed(spark), str(tmp_path / "start"))
    # Ten laptops are in stock: the first day takes eight, so the second day's three do not fit.
    days = {1: [(1, 1, [1], [8])], 2: [(2, 2, [1], [3]), (3, 3, [1], [2])]}
    root, found = start, {}
    for day, requests in days.items():
        now = dt.datetime(2025, 9, day)
        feed = str(tmp_path / f"feed-{day}")
        spark.createDataFrame([(*r, now) for r in requests], ORDER_REQUESTS).write.parquet(f"{feed}/order_requests.parquet")
        out = str(tmp_path / f"store-{day}")
        for row in jobs.place_orders_complete(spark, root, now=now, feeds_root=feed, out=out).collect():
            found[row["request_id"]] = (row["status"], row["order_id"])
        root = out
    assert found == {1: ("placed", 6), 2: ("rejected", None), 3: ("placed", 7)}
    dates = {r["order_id"]: r["order_date"] for r in read_table(spark, root, "shop_orders").collect()}
    assert dates[6] == dt.datetime(2025, 9, 1) and dates[7] == dt.datetime(2025, 9, 2)
    assert {r["product_id"]: r["stock"] for r in read_table(spark, root, "shop_products").collect()}[1] == 0


def store_rows(spark, root):
    """The parts of a store that the serial model keeps."""
    def rows(table, *columns):
        return {tuple(r) for r in read_table(spark, root, table).select(*columns).collect()}

    return ({c for c, in rows("shop_customers", "customer_id")},
            {p: (price, stock) for p, price, stock in rows("shop_products", "product_id", "price", "stock")},
            rows("shop_orders", "order_id", "customer_id"), rows("shop_order_details", "order_detail_id", "order_id", "product_id"))


def expected_days(spark, root):
    requests = [tuple(r) for r in read_table(spark, root, "order_requests").collect()]
    removals = [(r.entity, r.entity_id, r.requested_at) for r in read_table(spark, root, "removal_requests").collect()]
    return serial_model.day_by_day(requests, removals, *store_rows(spark, root))


def test_days_in_one_run_equal_one_day_after_another(spark, small_root, tmp_path):
    report, store = expected_days(spark, small_root)
    out = str(tmp_path / "store")
    found = jobs.place_orders_day_by_day(spark, small_root, out=out).orderBy("business_day").collect()
    assert list(map(tuple, found)) == report
    assert store_rows(spark, out) == store
    dates = read_table(spark, out, "shop_orders").where("order_id > 0").select("order_id", "order_date").collect()
    first_new = max(o for o, _ in store_rows(spark, small_root)[2])
    assert {r.order_date.date() for r in dates if r.order_id > first_new} <= {day + dt.timedelta(1) for day, *_ in report}


def test_removals_between_days(spark, tmp_path):
    """Made-up requests around removals: a removed customer or product refuses later requests only, a removal
    reaches orders placed before it, and an order id named before it exists is left alone."""
    root = write_store(spark, seed(spark), str(tmp_path / "start"))
    at = [dt.datetime(2025, 9, day, 12) for day in range(1, 5)]
    requests = [(9, 1, [1, 3], [1, 1], at[0]), (2, 2, [2], [5], at[0]), (1, 1, [1], [1], at[1]), (3, 3, [3], [1], at[1]),
                (4, 3, [4], [99], at[1]), (5, 2, [2, 5], [1, 1], at[3]), (6, 3, [1], [1], at[3])]
    removals = [(1, "customer", 1, at[0]), (2, "order", 8, at[0]), (3, "product", 3, at[1]), (4, "order", 6, at[2]), (5, "order", 9, at[3])]
    spark.createDataFrame(requests, ORDER_REQUESTS).write.parquet(f"{root}/order_requests.parquet")
    spark.createDataFrame(removals, REMOVAL_REQUESTS).write.parquet(f"{root}/removal_requests.parquet")
    report, store = expected_days(spark, root)
    assert [row[2] for row in report] == [2, 1, 2]

    first = str(tmp_path / "first")
    begun = jobs.place_orders_day_by_day(spark, root, until=dt.date(2025, 9, 2), out=first).collect()
    last = str(tmp_path / "last")
    ended = jobs.place_orders_day_by_day(spark, first, feeds_root=root, out=last).collect()
    assert sorted(map(tuple, begun + ended)) == report
    assert store_rows(spark, last) == store
    assert jobs.place_orders_day_by_day(spark, last, feeds_root=root).count() == 0


def test_signups_and_close_of_two_days(spark, tmp_path):
    """Each day's feeds lie in a folder of their own, and each run goes on from the store before. Made up for the test."""
    root = write_store(spark, seed(spark), str(tmp_path / "start"))
    for day in (1, 2):
        now, feed = dt.datetime(2025, 9, day), str(tmp_path / f"feed-{day}")
        signup = [(day, f"New {day}", f"new{day}@example.com", "North", "2025550100")]
        spark.createDataFrame(signup, CUSTOMER_SIGNUPS).write.parquet(f"{feed}/customer_signups.parquet")
        spark.createDataFrame([(day, 5 + day, [1], [1], now)], ORDER_REQUESTS).write.parquet(f"{feed}/order_requests.parquet")
        spark.createDataFrame([(day, "order", day, now)], REMOVAL_REQUESTS).write.parquet(f"{feed}/removal_requests.parquet")
        joined = str(tmp_path / f"joined-{day}")
        assert jobs.ingest_customer_signups(spark, root, now=now, feeds_root=feed, out=joined).first()["customer_id"] == 5 + day
        counts = dict(jobs.end_of_day_close(spark, joined, now=now, feeds_root=feed, out=str(tmp_path / f"closed-{day}")).collect())
        assert (counts["requests_placed"], counts["removed_shop_orders"]) == (1, 1)
        root = str(tmp_path / f"closed-{day}" / "store")
    registered = {r.customer_id: r.registration_date for r in read_table(spark, root, "shop_customers").collect()}
    assert (registered[6], registered[7]) == (dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 2))
    assert {r.order_id for r in read_table(spark, root, "shop_orders").collect()} == {3, 4, 5, 6, 7}
