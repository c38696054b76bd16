"""Placement against a serial loop, on hand-made cases and on whole test tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import serial_model
from seed import requests as make_requests
from seed import seed
from shopkeep.operators import allocation, placement
from shopkeep.sources.schema import PRODUCTS
from shopkeep.sources.tables import read_table

NOW = dt.datetime(2025, 8, 1)


def state_dir(tmp_path) -> str:
    return str(tmp_path / f"alloc-{uuid.uuid4().hex[:6]}")


def place(tables, reqs, mode, tmp_path, max_order_id=5, max_line_id=7):
    return placement.place(reqs, tables["shop_customers"], tables["shop_products"], mode=mode,
                           max_order_id=max_order_id, max_line_id=max_line_id, now=NOW,
                           state_dir=state_dir(tmp_path))


def outcomes(result):
    return {r["request_id"]: r for r in result.outcomes.collect()}


def test_seed_calls(spark, tmp_path):
    t = seed(spark)
    ok = make_requests(spark, [(1, 3, [1, 2, 3], [1, 1, 1])])
    res = place(t, ok, "basic", tmp_path)
    row = outcomes(res)[1]
    assert (row["status"], row["order_id"], row["total_amount"]) == ("placed", 6, Decimal("18499.70"))
    assert sorted(r["order_detail_id"] for r in res.lines.collect()) == [8, 9, 10]
    stock = dict(placement.stock_after(t["shop_products"], res.used).select("product_id", "stock").collect())
    assert (stock[1], stock[2], stock[3]) == (9, 24, 29)

    short = make_requests(spark, [(1, 3, [1, 2, 3], [1, 1, 1000])])
    res = place(t, short, "complete", tmp_path)
    assert outcomes(res)[1]["status"] == "rejected"
    rej = placement.order_rejections(res, t["shop_products"]).collect()
    assert [(r["line_no"], r["product_id"], r["message"]) for r in rej] == [(3, 3, "Out of Stock for Product ID 3")]

    res = place(t, short, "partial", tmp_path)
    row = outcomes(res)[1]
    assert (row["status"], row["order_id"], row["total_amount"]) == ("partial", 6, Decimal("16999.80"))
    assert sorted(r["order_detail_id"] for r in res.lines.collect()) == [8, 9]
    notes = placement.partial_line_notices(res).collect()
    assert [(r["line_no"], r["product_id"], r["reason"]) for r in notes] == [(3, 3, "out_of_stock")]


def _one_product(spark, stocks):
    rows = [(p, f"p{p}", "c", Decimal("1.00"), s) for p, s in stocks.items()]
    return spark.createDataFrame(rows, PRODUCTS)


def test_rejected_request_uses_no_stock(spark, tmp_path):
    t = seed(spark)
    t["shop_products"] = _one_product(spark, {1: 10})
    reqs = make_requests(spark, [(1, 1, [1], [8]), (2, 1, [1], [5]), (3, 1, [1], [2])])
    for mode in ("complete", "partial"):
        got = {k: v["status"] for k, v in outcomes(place(t, reqs, mode, tmp_path)).items()}
        assert got == {1: "placed", 2: "rejected", 3: "placed"}


def test_orders_tie_products_together(spark, tmp_path):
    t = seed(spark)
    t["shop_products"] = _one_product(spark, {1: 1, 2: 0})
    reqs = make_requests(spark, [(1, 1, [1, 2], [1, 1]), (2, 1, [1], [1])])
    complete = {k: v["status"] for k, v in outcomes(place(t, reqs, "complete", tmp_path)).items()}
    assert complete == {1: "rejected", 2: "placed"}
    part = outcomes(place(t, reqs, "partial", tmp_path))
    assert (part[1]["status"], part[1]["lines_filled"], part[1]["lines_skipped"]) == ("partial", 1, 1)
    assert part[2]["status"] == "rejected"


def test_repeated_product_in_one_request(spark, tmp_path):
    t = seed(spark)
    t["shop_products"] = _one_product(spark, {1: 5})
    reqs = make_requests(spark, [(1, 1, [1, 1], [3, 3])])
    res = place(t, reqs, "complete", tmp_path)
    rej = placement.order_rejections(res, t["shop_products"]).collect()
    assert [(r["reason"], r["line_no"]) for r in rej] == [("out_of_stock", 2)]
    part = outcomes(place(t, reqs, "partial", tmp_path))[1]
    assert (part["status"], part["lines_filled"], part["lines_skipped"]) == ("partial", 1, 1)


def test_validation_reasons(spark, tmp_path):
    t = seed(spark)
    reqs = make_requests(spark, [
        (1, 99, [1], [1]),               # unknown customer
        (2, None, [1], [1]),             # null customer
        (3, 1, [], []),                  # empty
        (4, 1, None, None),              # null products
        (5, 1, [1, 2], [1]),             # quantity missing at line 2
        (6, 1, [1, 77], [1, 1]),         # unknown product at line 2
        (7, 1, [1, None], [1, 1]),       # null product at line 2
        (8, 1, [2, 1], [-1, None]),      # negative quantity at line 1 comes first
        (9, 1, [1], [20000]),            # 20000 x 9999.90 overflows DECIMAL(10,2)
        (10, 1, [5, 1], [1, 1, 7]),      # surplus quantity ignored: valid
    ])
    res = place(t, reqs, "complete", tmp_path)
    got = {r["request_id"]: (r["reason"], r["line_no"], r["product_id"])
           for r in placement.order_rejections(res, t["shop_products"]).collect()}
    assert got == {
        1: ("unknown_customer", None, None), 2: ("unknown_customer", None, None),
        3: ("empty_order", None, None), 4: ("empty_order", None, None),
        5: ("missing_quantity", 2, 2), 6: ("unknown_product", 2, 77), 7: ("unknown_product", 2, None),
        8: ("negative_quantity", 1, 2), 9: ("amount_overflow", None, None),
    }
    assert outcomes(res)[10]["status"] == "placed"
    # Partial placement counts only lines that fit opening stock towards the overflow rule.
    part = outcomes(place(t, reqs, "partial", tmp_path))
    assert part[9]["status"] == "rejected"


def _load(root):
    import duckdb

    reqs = duckdb.sql(f"select request_id, customer_id, product_ids, quantities from '{root}/order_requests.parquet'").fetchall()
    cust = {r[0] for r in duckdb.sql(f"select customer_id from '{root}/shop_customers.parquet'").fetchall()}
    prods = {r[0]: (r[1], r[2]) for r in duckdb.sql(f"select product_id, price, stock from '{root}/shop_products.parquet'").fetchall()}
    max_order = duckdb.sql(f"select max(order_id) from '{root}/shop_orders.parquet'").fetchall()[0][0]
    return reqs, cust, prods, max_order


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_tables_match_serial_loop(spark, data_dir, tmp_path, which):
    root = os.path.join(data_dir, which)
    reqs_rows, cust, prods, max_order = _load(root)
    tables = {t: read_table(spark, root, t) for t in ("shop_customers", "shop_products")}
    reqs = read_table(spark, root, "order_requests")

    exp, why, exp_stock = serial_model.complete(reqs_rows, cust, prods)
    res = place(tables, reqs, "complete", tmp_path, max_order_id=max_order)
    got = outcomes(res)
    assert {k: v["status"] for k, v in got.items()} == {k: v[0] for k, v in exp.items()}
    placed = sorted(k for k, v in exp.items() if v[0] == "placed")
    assert [got[k]["order_id"] for k in placed] == list(range(max_order + 1, max_order + 1 + len(placed)))
    assert all(got[k]["total_amount"] == exp[k][1] for k in placed)
    rej = {r["request_id"]: (r["reason"], r["line_no"], r["product_id"])
           for r in placement.order_rejections(res, tables["shop_products"]).collect()}
    assert rej == why
    stock = dict(placement.stock_after(tables["shop_products"], res.used).select("product_id", "stock").collect())
    assert stock == exp_stock

    exp, notes, exp_stock = serial_model.partial(reqs_rows, cust, prods)
    res = place(tables, reqs, "partial", tmp_path, max_order_id=max_order)
    got = outcomes(res)
    assert {k: (v["status"], v["lines_filled"], v["lines_skipped"]) for k, v in got.items()} == \
        {k: (v[0], v[2], v[3]) for k, v in exp.items()}
    assert all(got[k]["total_amount"] == v[1] for k, v in exp.items() if v[0] != "rejected")
    got_notes = [(r["request_id"], r["line_no"], r["product_id"], r["reason"])
                 for r in placement.partial_line_notices(res).collect()]
    assert sorted(got_notes, key=str) == sorted(notes, key=str)
    stock = dict(placement.stock_after(tables["shop_products"], res.used).select("product_id", "stock").collect())
    assert stock == exp_stock
    # Law: per order, the new lines' subtotals add up to the order's total.
    per_order = dict(res.lines.groupBy("order_id").agg(F.sum("subtotal")).collect())
    assert all(per_order[v["order_id"]] == v["total_amount"] for v in got.values() if v["order_id"] is not None)


def test_stopped_allocation_resumes_to_the_same_result(spark, small_root, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from shopkeep.operators.allocation import allocate_in_order

    tables = {t: read_table(spark, small_root, t) for t in ("shop_customers", "shop_products")}
    reqs = read_table(spark, small_root, "order_requests")
    checked, lines = placement.validate(reqs, tables["shop_customers"], tables["shop_products"], partial=False)
    valid = lines.join(checked.where(F.col("reason").isNull()).select("request_id"), "request_id", "left_semi")
    rows = valid.groupBy("request_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("q"), F.first("stock").cast("bigint").alias("stock"))
    whole = {r["request_id"]: r["accepted"]
             for r in allocate_in_order(rows, ["request_id"], ["request_id"], str(tmp_path / "whole")).collect()}

    run = str(tmp_path / "stopped")
    original = DataFrameWriter.parquet
    calls = {"n": 0}

    def failing(self, path, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped")  # an executor or the driver going away mid-run
        return original(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(RuntimeError):
        allocate_in_order(rows, ["request_id"], ["request_id"], run).collect()
    monkeypatch.setattr(DataFrameWriter, "parquet", original)
    resumed = {r["request_id"]: r["accepted"]
               for r in allocate_in_order(rows, ["request_id"], ["request_id"], run).collect()}
    assert resumed == whole
    assert sum(whole.values()) > 0 and not all(whole.values())


def test_resumable_placement_job_equals_a_plain_run(spark, small_root):
    from shopkeep import jobs

    run_id = f"test-{uuid.uuid4().hex[:8]}"
    first = jobs.place_orders_resume(spark, small_root, run_id=run_id)
    again = jobs.place_orders_resume(spark, small_root, run_id=run_id)
    plain = jobs.place_orders_complete(spark, small_root)
    assert first.count() == plain.count()
    assert first.exceptAll(plain).count() == 0
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_a_longer_batch_takes_no_more_rounds(spark, tmp_path, monkeypatch):
    """Each request shares its products with its neighbours, so every decision hangs on the one before."""
    monkeypatch.setattr(allocation, "STRETCH", 4)
    rows = spark.range(120).select(F.col("id").alias("request_id"), F.explode(F.array("id", F.col("id") + 1)).alias("product_id"),
                                   F.lit(1).cast("long").alias("q"), F.lit(1).cast("long").alias("stock"))
    decided = allocation.allocate_in_order(rows, ["request_id"], ["request_id"], str(tmp_path))
    assert {r["request_id"]: r["accepted"] for r in decided.collect()} == {i: i % 2 == 0 for i in range(120)}
    assert len(list(tmp_path.glob("round_*"))) <= 10
