"""Maintenance jobs: stock deduction, repricing, totals, cascades and store versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seed import seed
from shopkeep.operators import quality, validation
from shopkeep.sources.schema import REMOVAL_REQUESTS
from shopkeep.sources.store import read_manifest, table_paths, write_table, write_version
from shopkeep.sources.tables import read_table


def _removals(spark, rows):
    return spark.createDataFrame([(i, e, x, dt.datetime(2025, 1, 1)) for i, (e, x) in enumerate(rows)], REMOVAL_REQUESTS)


def test_store_versions_append_without_copying(spark, tmp_path):
    t = seed(spark)
    base = str(tmp_path / "v1")
    write_version(spark, base, replaced=t, high_water={"shop_orders": 9})
    extra = t["shop_orders"].where(F.col("order_id") == 1).withColumn("order_id", F.lit(6).cast("long"))
    v2 = str(tmp_path / "v2")
    write_version(spark, v2, base=base, appended={"shop_orders": extra})
    assert table_paths(spark, v2, "shop_customers") == table_paths(spark, base, "shop_customers")
    assert read_table(spark, v2, "shop_orders").count() == 6
    assert read_manifest(spark, v2)["high_water"]["shop_orders"] == 9


def test_a_table_written_ahead_belongs_to_the_version(spark, tmp_path):
    t, root = seed(spark), str(tmp_path / "v1")
    lines = write_table(root, "shop_order_details", t.pop("shop_order_details"))
    assert read_manifest(spark, root) is None
    write_version(spark, root, replaced=t, ready=("shop_order_details",))
    assert read_table(spark, root, "shop_order_details").exceptAll(lines).count() == 0
    manifest = read_manifest(spark, root)
    assert set(manifest["tables"]) == {*t, "shop_order_details"}
    assert manifest["high_water"]["shop_order_details"] == lines.agg(F.max("order_detail_id")).first()[0]


def test_readers_of_flagged_tables_read_only_their_columns(spark):
    """The lines are the largest table, and most steps after the validation need few of their columns."""
    for table, rows in validation.flag_store(seed(spark)).items():
        key = rows.columns[0]
        plan = rows.select(key)._jdf.queryExecution().executedPlan().toString()
        assert f"ReadSchema: struct<{key}:bigint>" in plan, table


def test_end_of_day_close_writes_a_consistent_store(spark, small_root, tmp_path):
    import datetime as dt

    from shopkeep.operators import quality
    from shopkeep.plans.close import close_day
    from shopkeep.sources.store import read_manifest

    out = str(tmp_path / "close")
    counts = dict(close_day(spark, small_root, out, dt.datetime(2025, 8, 1)).collect())
    store = f"{out}/store"
    tables = {t: read_table(spark, store, t) for t in ("shop_customers", "shop_products", "shop_orders", "shop_order_details")}
    assert counts["shop_orders"] == tables["shop_orders"].count()
    assert counts.get("requests_placed", 0) > 0
    # The clean, closed store has no orphans, no repeated keys and no missing required values.
    assert quality.check_foreign_key(tables).count() == 0
    assert quality.check_primary_key(tables).count() == 0
    assert quality.check_not_null(tables).count() == 0
    # Totals were recomputed from the lines.
    mismatched = quality.reconcile_amounts(tables["shop_products"], tables["shop_orders"], tables["shop_order_details"]) \
        .where(F.col("rule") == "total_mismatch").where(F.col("expected").isNotNull())
    assert mismatched.count() == 0
    # Removal targets are gone, and the highest ids of the input are kept.
    removals = read_table(spark, small_root, "removal_requests")
    gone = removals.where(F.col("entity") == "customer").select(F.col("entity_id").alias("customer_id"))
    assert tables["shop_customers"].join(gone, "customer_id").count() == 0
    marks = read_manifest(spark, store)["high_water"]
    assert marks["shop_orders"] >= read_table(spark, small_root, "shop_orders").agg(F.max("order_id")).first()[0]
