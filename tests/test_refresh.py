"""Refreshed reports equal the reports computed anew from the final store."""

from __future__ import annotations

import glob
import os

import pytest

from seed import seed
from shopkeep import jobs
from shopkeep.plans import refresh
from shopkeep.session import checkpoint_root


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_refreshed_reports_equal_new_ones(spark, data_dir, part):
    before = set(glob.glob(f"{checkpoint_root(spark)}/shopkeep/refresh_sales_reports/*"))
    found = jobs.refresh_sales_reports(spark, os.path.join(data_dir, part))
    run, = set(glob.glob(f"{checkpoint_root(spark)}/shopkeep/refresh_sales_reports/*")) - before
    assert found.count() > 0
    for name in refresh.REPORTS:
        stored = spark.read.parquet(f"{run}/placed/_reports/{name}").collect()
        assert sorted(map(str, stored)) == sorted(map(str, getattr(jobs, name)(spark, f"{run}/placed").collect())), name


def test_sums_without_values_and_groups_without_rows(spark):
    """Customer 1's laptop line goes; an order whose only total is unknown has no sum left."""
    t = seed(spark)
    full = refresh.summarised(t["shop_order_details"], t["shop_orders"], t)
    same = refresh.refreshed(full)
    assert sorted(map(str, refresh.customer_purchase_report(same).collect())) == sorted(
        map(str, refresh.customer_purchase_report(full).collect()))
    unknown = t["shop_order_details"].where("order_detail_id = 2").selectExpr(
        "99L as order_detail_id", "order_id", "product_id", "quantity", "cast(null as decimal(10,2)) as subtotal")
    lines = t["shop_order_details"].unionByName(unknown)
    gone = refresh.summarised(t["shop_order_details"].where("order_detail_id in (1, 2)"), t["shop_orders"].limit(0), t, sign=-1)
    left = refresh.refreshed(refresh.summarised(lines, t["shop_orders"], t), gone)
    devon = refresh.customer_purchase_report(left).where("customer_name = 'Devon'").collect()
    assert [(r.product_name, r.quantity, r.subtotal, str(r.grand_total)) for r in devon] == [("Smartphone", 1, None, "16999.80")]


def test_sales_are_joined_once_for_all_summaries(spark):
    t = seed(spark)
    found = refresh.summarised(t["shop_order_details"], t["shop_orders"], t)
    for name in ("purchases", "units", "revenue"):
        assert "Join" not in found[name]._jdf.queryExecution().optimizedPlan().toString(), name
