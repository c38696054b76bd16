"""Merging customer ids: chains of shared emails, and a merged store that stays as it is."""

from __future__ import annotations

from shopkeep import jobs
from shopkeep.operators.customer_merge import merged_ids, merge_report, move_orders
from shopkeep.sources.tables import read_table


def test_emails_chain_ids_together(spark, tmp_path):
    # Made-up addresses: 5 and 3 share one, 3 and 9 another; blank and NULL emails link nothing.
    customers = spark.createDataFrame(
        [(5, " A@shop.test"), (3, "a@shop.test\n"), (3, "b@shop.test"), (9, "B@SHOP.test"), (7, " "), (8, ""),
         (10, None), (11, None)], "customer_id long, email string")
    merged = merged_ids(customers, str(tmp_path))
    assert dict(merged.collect()) == {3: 3, 5: 3, 9: 3, 7: 7, 8: 8, 10: 10, 11: 11}
    orders = spark.createDataFrame([(1, 5), (2, 5), (3, 3), (4, 7), (5, None)], "order_id long, customer_id long")
    assert dict(move_orders(orders, merged).collect()) == {1: 3, 2: 3, 3: 3, 4: 7, 5: None}
    assert {r[0]: r[2] for r in merge_report(merged, orders).collect() if r[2]} == {5: 2}


def test_merging_a_merged_store_moves_nothing(spark, odd_root, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "new_run_dir", lambda _, job: str(tmp_path / job))
    assert jobs.merge_duplicate_customers(spark, odd_root).where("orders_moved > 0").count() > 0
    store = str(tmp_path / "merge_duplicate_customers/store")
    monkeypatch.setattr(jobs, "new_run_dir", lambda _, job: str(tmp_path / "again"))
    assert jobs.merge_duplicate_customers(spark, store).where("merged_id <> customer_id").count() == 0
    assert read_table(spark, store, "shop_orders").count() == read_table(spark, odd_root, "shop_orders").distinct().count()
