"""Data-quality checks, validated loading and signup ingestion."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from seed import seed
from shopkeep.operators import ingest, quality, validation
from shopkeep.sources.schema import CUSTOMER_SIGNUPS, CUSTOMERS, PRODUCTS


def test_seed_is_clean(spark):
    t = seed(spark)
    assert quality.check_not_null(t).count() == 0
    assert quality.check_primary_key(t).count() == 0
    assert quality.check_foreign_key(t).count() == 0
    assert quality.check_type_bounds(t).count() == 0
    assert quality.check_unique_email(t["shop_customers"]).count() == 0
    assert quality.check_phone_format(t["shop_customers"]).count() == 0
    # The double dot in customer 4's email is allowed by the store pattern.
    assert quality.check_email_format(t["shop_customers"]).count() == 0
    assert quality.check_non_negative(t["shop_products"]).count() == 0
    assert quality.check_order_amounts(t["shop_orders"], t["shop_order_details"]).count() == 0
    assert quality.reconcile_amounts(t["shop_products"], t["shop_orders"], t["shop_order_details"]).count() == 0


def _customers(spark, phones_and_emails):
    # Contact details made up for the test.
    rows = [(i + 1, "N", e, None, p, None) for i, (p, e) in enumerate(phones_and_emails)]
    return spark.createDataFrame(rows, CUSTOMERS)


def test_phone_format_edges(spark):
    c = _customers(spark, [(None, "a@b.cc"), ("2025550101", "a@b.cc"), ("202555010", "a@b.cc"),
                           ("2025550101\n", "a@b.cc"), ("+2025550101", "a@b.cc"), ("٢٠٢٥٥٥٠١٠١٢", "a@b.cc")])
    bad = sorted(r["row_key"] for r in quality.check_phone_format(c).collect())
    assert bad == [3, 4, 5, 6]


def test_email_format_edges(spark):
    c = _customers(spark, [(None, "a@b.cc"), (None, "a..b@c..dd"), (None, "ab.cc"), (None, "a@b.c"),
                           (None, "a@b.cc\n"), (None, " a@b.cc"), (None, "é@b.cc"), (None, None)])
    bad = sorted(r["row_key"] for r in quality.check_email_format(c).collect())
    assert bad == [3, 4, 5, 6, 7]


def test_type_bounds(spark):
    c = spark.createDataFrame([(1, "x" * 101, "a@b.cc", None, None, None), (2, "x" * 100 + "   ", "a@b.cc", None, None, None),
                               (3, "x" * 100 + "\t", "a@b.cc", None, None, None)], CUSTOMERS)
    p = spark.createDataFrame([(1, "p", "c" * 51, Decimal("1.00"), 1)], PRODUCTS)
    got = sorted((r["table_name"], r["row_key"], r["column_name"])
                 for r in quality.check_type_bounds({"shop_customers": c, "shop_products": p}).collect())
    assert got == [("shop_customers", 1, "name"), ("shop_customers", 3, "name"), ("shop_products", 1, "category")]


def test_primary_key_counts_repeats_and_nulls(spark):
    t = seed(spark)
    t["shop_orders"] = t["shop_orders"].unionByName(t["shop_orders"].where(F.col("order_id") == 2))
    got = [(r["table_name"], r["row_key"], r["value"]) for r in quality.check_primary_key(t).collect()]
    assert got == [("shop_orders", 2, "2")]


def test_unique_email_ignores_same_customer_twice(spark):
    c = _customers(spark, [(None, "a@b.cc"), (None, "a@b.cc"), (None, "A@b.cc")])
    c = c.unionByName(c.where(F.col("customer_id") == 3))
    got = sorted(r["row_key"] for r in quality.check_unique_email(c).collect())
    assert got == [1, 2]


def test_validated_store_has_no_orphans(spark, odd_root):
    from shopkeep.sources.tables import read_table

    raw = {t: read_table(spark, odd_root, t) for t in ("shop_customers", "shop_products", "shop_orders", "shop_order_details")}
    flagged = validation.flag_store(raw)
    kept = {t: df.where(F.size("rules") == 0) for t, df in flagged.items()}
    assert quality.check_foreign_key(kept).count() == 0
    assert quality.check_primary_key(kept).count() == 0
    assert quality.check_not_null(kept).count() == 0
    counts = {r["table_name"]: r for r in validation.load_counts(raw, flagged).collect()}
    for t, r in counts.items():
        assert r["rows_read"] == raw[t].count()
        assert r["rows_kept"] == kept[t].count()
        assert r["duplicates_dropped"] + r["rows_quarantined"] + r["rows_kept"] == r["rows_read"]


def test_signups_take_emails_in_order(spark):
    existing = _customers(spark, [(None, "taken@b.cc")]).withColumn("customer_id", F.lit(40).cast("long"))
    # Signup details made up for the test.
    signups = spark.createDataFrame([
        (10, "A", "taken@b.cc", None, None),      # held by a customer
        (11, "B", "new@b.cc", "x", "123"),        # bad phone: not inserted, email stays free
        (12, "C", "new@b.cc", None, "2025550101"),
        (13, "D", "new@b.cc", None, None),        # taken by signup 12
        (14, None, "z@b.cc", None, None),
        (15, "E", "e@b.cc", "addr", None),
    ], CUSTOMER_SIGNUPS)
    outcomes, new = ingest.ingest_signups(signups, existing, dt.datetime(2025, 8, 1))
    got = {r["signup_seq"]: (r["status"], r["customer_id"], r["reason"]) for r in outcomes.collect()}
    assert got == {10: ("rejected", None, "unique"), 11: ("rejected", None, "phone_format"),
                   12: ("inserted", 41, None), 13: ("rejected", None, "unique"),
                   14: ("rejected", None, "not_null"), 15: ("inserted", 42, None)}
    rows = {r["customer_id"]: r for r in new.collect()}
    assert rows[42]["address"] == "addr" and rows[42]["phone"] is None
    assert rows[41]["registration_date"] == dt.datetime(2025, 8, 1)


def test_serial_ids_ignore_partitioning(spark):
    signups = spark.range(1, 301).select((F.col("id") * 7).alias("signup_seq")).repartition(9)
    got = sorted((r["signup_seq"], r["customer_id"]) for r in ingest.assign_serial_ids(signups, after=1000).collect())
    assert [c for _, c in got] == list(range(1001, 1301))
