"""Importing another shop's sales: new ids, reasons for refusal, and the all-or-nothing mode."""

from __future__ import annotations

import datetime as dt

from seed import seed
from shopkeep.operators.partner_import import import_partner_sales

LAST = {"shop_products": 5, "shop_orders": 2**53, "shop_order_details": 7}
DAY = dt.datetime(2025, 3, 1)


def _run(spark, folder, **mode):
    parts = spark.createDataFrame([(10, "Lamp", "Home", 5, 19.9), (11, None, "Home", 5, 1.0), (12, "Rug", None, 1, float("nan"))],
                                  "p_partkey long, p_name string, p_type string, p_size int, p_retailprice double")
    orders = spark.createDataFrame([(100, 1, 39.8, DAY), (101, 99, 5.0, DAY), (102, None, 5.0, DAY), (103, 2, None, None)],
                                   "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz")
    lines = spark.createDataFrame(
        [(100, 10, 1, 2.0, 39.8), (100, 10, 1, 2.0, 39.8), (100, 11, 2, 1.0, 1.0), (101, 10, 1, 1.0, 1.0),
         (103, 10, 1, 1.5, 1.0), (103, 10, 2, 1.0, None)],
        "l_orderkey long, l_partkey long, l_linenumber int, l_quantity double, l_extendedprice double")
    return import_partner_sales(parts, orders, lines, seed(spark)["shop_customers"], LAST, str(folder), **mode)


def test_bad_rows_are_set_aside(spark, tmp_path):
    result = _run(spark, tmp_path)
    assert sorted(map(tuple, result.report.collect())) == [
        (100, "inserted", 2**53 + 1, None, 1, 1), (101, "rejected", None, "foreign_key", 0, 1),
        (102, "rejected", None, "not_null", 0, 0), (103, "inserted", 2**53 + 2, None, 1, 1)]
    assert [tuple(r)[:3] for r in result.tables["shop_products"].collect()] == [(6, "Lamp", "Home")]
    assert sorted(tuple(r)[:4] for r in result.tables["shop_order_details"].collect()) == [
        (8, 2**53 + 1, 6, 2), (9, 2**53 + 2, 6, 1)]
    assert {t: df.count() for t, df in result.refused.items()} == {"part": 2, "orders": 2, "lineitem": 3}


def test_one_bad_row_refuses_everything(spark, tmp_path):
    result = _run(spark, tmp_path, refuse_all=True)
    assert result.tables == {}
    assert {(r["status"], r["order_id"], r["lines_inserted"]) for r in result.report.collect()} == {("rejected", None, 0)}
