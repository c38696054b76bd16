"""The stock ledger: every change to a product's stock, in order, with the balance after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.scan import running_sum
from shopkeep.operators import maintenance, placement


def stock_movements(products: DataFrame, placed: placement.Placement, sold_lines: DataFrame,
                    removals: DataFrame) -> DataFrame:
    """Changes from placing requests (``placed``, one per line), deducting the units sold by
    ``sold_lines`` (``sold``) and removing products (``removed``), in this order.

    A deduction that would break a stock rule changes nothing, as in ``deduct_sold_stock``.
    Changes of zero and products without a stock figure have no rows. The opening stock runs
    through the same running sum as a first movement, so a best-selling product's ledger is
    spread over many tasks and needs no join to its opening stock.
    """
    def moves(df: DataFrame, step: int, movement: str, source: F.Column, line_no: F.Column, change: F.Column) -> DataFrame:
        return df.select("product_id", F.lit(step).alias("_step"), F.lit(movement).alias("movement"),
                         source.cast("bigint").alias("source_id"), line_no.cast("int").alias("line_no"),
                         change.cast("bigint").alias("change"))

    none = F.lit(None)
    after_placing = placement.stock_after(products, placed.used)
    report = maintenance.deduct_sold_stock(after_placing, sold_lines)
    deducted = F.col("violation").isNull()
    after_sales = maintenance.apply_stock_report(after_placing, report, deducted)
    named = removals.where((F.col("entity") == "product") & F.col("entity_id").isNotNull()).groupBy(
        F.col("entity_id").alias("product_id")).agg(F.min("removal_id").alias("removal_id"))
    steps = [
        moves(products, 0, "opening", none, none, F.col("stock")),
        moves(placed.lines, 1, "placed", F.col("request_id"), F.col("line_no"), -F.col("quantity").cast("bigint")),
        moves(report.where(deducted), 2, "sold", none, none, -F.col("units_sold")),
        moves(after_sales.join(named, "product_id"), 3, "removed", F.col("removal_id"), none, -F.col("stock").cast("bigint")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b), steps).where(
        F.col("change").isNotNull() & ((F.col("_step") == 0) | (F.col("change") != 0)))
    # The opening row counts as the first, so the rows before a movement are its number.
    summed = running_sum(rows, ["product_id"], ["_step", "source_id", "line_no"],
                         {"seq": F.lit(1), "_before": F.col("change")})
    return summed.where(F.col("_step") > 0).select(
        "product_id", "seq", "movement", "source_id", "line_no", "change",
        (F.col("_before") + F.col("change")).alias("balance"))


STOCK_MOVEMENT_LEDGER_SQL = placement._COMPLETE_STEPS_SQL + """,
used AS (
  SELECT l.product_id, l.request_id, l.line_no, l.quantity
  FROM valid_lines l JOIN vr v ON v.request_id = l.request_id JOIN step s ON s.rn = v.rn WHERE s.ok),
left1 AS (
  SELECT p.product_id, p.stock - COALESCE((SELECT SUM(quantity) FROM used u WHERE u.product_id = p.product_id), 0) AS stock
  FROM shop_products p WHERE p.stock IS NOT NULL),
sold AS (
  SELECT product_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM shop_order_details) GROUP BY 1),
left2 AS (
  SELECT l.product_id, l.stock, CASE WHEN l.stock - s.units >= 0 THEN s.units END AS units
  FROM left1 l LEFT JOIN sold s ON s.product_id = l.product_id),
gone AS (SELECT entity_id, MIN(removal_id) AS removal_id FROM removal_requests WHERE entity = 'product' GROUP BY 1),
moves AS (
  SELECT product_id, 1 AS step, 'placed' AS movement, request_id AS source_id, line_no, -quantity AS change FROM used
  UNION ALL SELECT product_id, 2, 'sold', NULL, NULL, -units FROM left2
  UNION ALL SELECT product_id, 3, 'removed', removal_id, NULL, -(stock - COALESCE(units, 0))
            FROM left2 JOIN gone ON entity_id = product_id)
SELECT m.product_id, row_number() OVER w AS seq, movement, source_id, line_no, change,
       p.stock + SUM(change) OVER w AS balance
FROM moves m JOIN shop_products p ON p.product_id = m.product_id
WHERE change <> 0
WINDOW w AS (PARTITION BY m.product_id ORDER BY step, source_id, line_no ROWS UNBOUNDED PRECEDING)
"""
