"""Large tables are grouped in tasks of bounded size."""

import pytest
from pyspark.sql import functions as F

from shopkeep.operators import sketches, validation
from shopkeep.plans import affinity
from shopkeep.sources import tables
from shopkeep.sources.schema import SCHEMAS

ROWS = 40_000


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Orders of two lines each, with every line delivered twice."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 1_000, raising=False)
    ids = spark.range(ROWS // 2)
    lines = ids.select(F.col("id").alias("order_detail_id"), (F.col("id") / 2).cast("long").alias("order_id"),
                       (F.col("id") % 2).alias("product_id"), F.lit(1).alias("quantity"), F.lit(5).alias("subtotal"))
    orders = ids.select(F.col("id").alias("order_id"), F.lit(1).alias("customer_id"),
                        F.lit("2025-01-01").alias("order_date"), F.lit(5).alias("total_amount"))
    for name, df in {"shop_order_details": lines, "shop_orders": orders}.items():
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]])
        typed.unionByName(typed).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def dealt(spark, monkeypatch):
    """What the rows were dealt by: the arguments of each ``repartition``."""
    calls, frame = [], type(spark.range(1))
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, *to: calls.append(to) or repartition(df, *to))
    return calls


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]


@pytest.mark.parametrize("name", ["shop_orders", "shop_order_details"])
def test_distinct_rows_are_spread_over_tasks_by_the_size_of_the_table(spark, store, name):
    held = rows_by_task(tables.read_distinct(spark, store, name))
    assert sum(held) == ROWS // 2
    assert max(held) <= 1_000


def test_baskets_are_dealt_over_tasks_by_the_number_of_lines(spark, store, dealt):
    lines = tables.read_table(spark, store, "shop_order_details")
    products = spark.createDataFrame([(0,), (1,)], "product_id long")
    assert [tuple(r) for r in affinity.product_affinity(lines, products).collect()] == [(0, 1, ROWS // 4, 1.0)]
    assert dealt == [(40, "order_id")]


def test_rows_are_validated_in_tasks_of_bounded_size(spark, store):
    held = rows_by_task(validation._with_key_rule(tables.read_table(spark, store, "shop_orders"), "shop_orders"))
    assert sum(held) == ROWS // 2
    assert max(held) <= 1_000


def test_frequent_products_are_counted_over_tasks_by_the_number_of_lines(spark, store, dealt):
    spark.sparkContext.setCheckpointDir(f"{store}/checkpoints")
    lines = tables.read_table(spark, store, "shop_order_details")
    assert {tuple(r) for r in sketches.heavy_hitter_products(lines).collect()} == {(0, ROWS / 4), (1, ROWS / 4)}
    assert dealt == [(40, "order_detail_id")]
