"""Joins on customers and products keep to plain shuffles on both sides, so adaptive execution
can split the rows of one customer or product that holds much of a table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopkeep.operators import placement, quality
from shopkeep.sources.schema import STORE_TABLES
from shopkeep.sources.tables import read_table

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture
def splitting(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_PARTITIONS}
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _final_plan(df) -> str:
    df = df.select("*")
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    return execution.executedPlan().toString()


def test_orders_of_one_customer_are_split(splitting, small_root):
    """Nine orders in ten belong to customer 1."""
    tables = {t: read_table(splitting, small_root, t) for t in STORE_TABLES}
    tables["shop_orders"] = tables["shop_orders"].repartition(8).withColumn(
        "customer_id", F.when(F.col("order_id") % 10 > 0, 1).otherwise(F.col("customer_id")))
    assert "skew=true" in _final_plan(quality.check_foreign_key(tables))


def test_requests_of_one_customer_are_split(splitting, small_root):
    requests = read_table(splitting, small_root, "order_requests").repartition(8).withColumn(
        "customer_id", F.when(F.col("request_id") % 10 > 0, 1).otherwise(F.col("customer_id")))
    checked, _ = placement.validate(requests, read_table(splitting, small_root, "shop_customers"),
                                    read_table(splitting, small_root, "shop_products"), partial=False)
    assert "skew=true" in _final_plan(checked)


def test_customers_of_one_email_are_split(splitting):
    """A third of the customers share an address."""
    customers = splitting.range(30_000).repartition(8).select(F.col("id").alias("customer_id"), F.when(
        F.col("id") % 3 > 0, F.concat(F.lit("c"), F.col("id") % 9_000)).otherwise("shared@example.com").alias("email"))
    assert "skew=true" in _final_plan(quality.check_unique_email(customers))
