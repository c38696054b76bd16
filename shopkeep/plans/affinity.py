"""Which products are bought together, compared with chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.sources.tables import clustered


def product_affinity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """For every pair of products that share an order: the number of orders holding both, and
    ``lift``, that number over the one expected if the two were bought independently.

    A basket is the set of known products of one order, so repeated lines and deliveries count
    once. The pairs come from joining the baskets to themselves by order, which makes no pair
    that the result does not count, and are summed before the shuffle by pair.
    """
    # Clustered by order once: the de-duplication, the self-join and the count of baskets reuse it.
    bought = (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id")
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    baskets = clustered(bought, "order_id", rows=lines.count()).distinct()
    total = baskets.agg(F.countDistinct("order_id")).scalar()
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    )
    n_a = holding.select(F.col("product_id").alias("product_a"), F.col("n").alias("_n_a"))
    n_b = holding.select(F.col("product_id").alias("product_b"), F.col("n").alias("_n_b"))
    lift = F.col("n_orders").cast("double") * total / (F.col("_n_a").cast("double") * F.col("_n_b"))
    return pairs.join(n_a, "product_a").join(n_b, "product_b").select(
        "product_a", "product_b", "n_orders", lift.alias("lift"))


PRODUCT_AFFINITY_SQL = """
WITH basket AS (SELECT DISTINCT order_id, product_id FROM shop_order_details
                WHERE product_id IN (SELECT product_id FROM shop_products)),
held AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY 1),
pair AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_orders
         FROM basket x JOIN basket y ON y.order_id = x.order_id AND y.product_id > x.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders,
       n_orders * CAST((SELECT COUNT(DISTINCT order_id) FROM basket) AS DOUBLE) / (a.n * b.n) AS lift
FROM pair JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
"""
