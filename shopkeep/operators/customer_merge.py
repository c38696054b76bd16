"""Merging customer ids that belong to one person.

Two ids belong together when they share an email, up to case and surrounding whitespace.
Such links chain: an id delivered with two emails joins the holders of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.components import connected_components
from shopkeep.plans.summaries import normal_email
from shopkeep.sources.durable import written


def merged_ids(customers: DataFrame, folder: str) -> DataFrame:
    """``customer_id`` and ``merged_id``, the smallest id of its person, for every distinct id.

    Each id is linked to the smallest id of each of its emails, so an email that very many ids
    share gives one link an id. NULL and blank emails link nothing. Work tables are written
    below ``folder``."""
    held = customers.select("customer_id", normal_email(F.col("email")).alias("_email")).where(
        F.col("customer_id").isNotNull() & (F.col("_email") != ""))
    first = written(held.groupBy("_email").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("_last"))
                    .where(F.col("a") < F.col("_last")).select("_email", "a"), folder, "first-holders")
    links = held.join(first, "_email").select("a", F.col("customer_id").alias("b")).where(F.col("a") != F.col("b"))
    groups = connected_components(links, f"{folder}/groups").select(
        F.col("node").alias("customer_id"), F.col("component").alias("_person"))
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("_person", "customer_id").alias("merged_id"))


def move_orders(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """Orders with every merged customer replaced by the id that stays."""
    moved = merged.where(F.col("merged_id") != F.col("customer_id"))
    return orders.join(moved, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("merged_id", "customer_id")).select(*orders.columns)


def merge_report(merged: DataFrame, orders: DataFrame) -> DataFrame:
    """Each id, the id it becomes, and the number of its orders that move."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    moved = F.when(F.col("merged_id") != F.col("customer_id"), F.col("_n"))
    return merged.join(counts, "customer_id", "left").select(
        "customer_id", "merged_id", F.coalesce(moved, F.lit(0)).cast("bigint").alias("orders_moved"))


MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id, email FROM (
    SELECT customer_id, lower(regexp_replace(email, '^[\t\n\v\f\r\x{85}\pZ]+|[\t\n\v\f\r\x{85}\pZ]+$', '', 'g')) AS email
    FROM shop_customers) WHERE email <> ''),
reach(customer_id, other) AS (
  SELECT DISTINCT customer_id, customer_id FROM shop_customers
  UNION
  SELECT r.customer_id, b.customer_id
  FROM reach r JOIN held a ON a.customer_id = r.other JOIN held b ON b.email = a.email),
person AS (SELECT customer_id, MIN(other) AS merged_id FROM reach GROUP BY 1),
n AS (SELECT customer_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1)
SELECT p.customer_id, merged_id, CASE WHEN merged_id <> p.customer_id THEN COALESCE(n.n, 0) ELSE 0 END AS orders_moved
FROM person p LEFT JOIN n ON n.customer_id = p.customer_id
"""
