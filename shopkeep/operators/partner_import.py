"""Inserting another shop's products, orders and order lines into the store.

The partner delivers ``part`` (products), ``orders`` and ``lineitem`` (order lines) with its own
ids and floating-point amounts; both shops share customer ids. Rows are judged by the store's
rules, parents before children: a line needs its order and its product to be inserted. Inserted
rows get new ids after the highest ever issued, and lines point at the new ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.scan import dense_sequence
from shopkeep.operators.quality import over_limit
from shopkeep.sources.durable import written
from shopkeep.sources.schema import MONEY, MONEY_LIMIT


@dataclass
class PartnerImport:
    """``report``: one row per partner order. ``tables``: rows to append to the store, by table
    name. ``refused``: the partner's refused rows with their ``reason``, by partner table."""
    report: DataFrame
    tables: dict[str, DataFrame]
    refused: dict[str, DataFrame]


def _bad_amount(c: Column) -> Column:
    # NaN counts as larger than every number.
    return F.abs(c) > F.lit(float(MONEY_LIMIT))


def _whole_int(c: Column) -> Column:
    return F.coalesce((c == F.rint(c)) & c.between(-2.0**31, 2.0**31 - 1), F.lit(False))


def _numbered(rows: DataFrame, order_cols: list[str], after: int, new_id: str) -> DataFrame:
    return dense_sequence(rows, order_cols, out="_n").withColumn(new_id, F.lit(after) + F.col("_n")).drop("_n")


def import_partner_sales(parts: DataFrame, orders: DataFrame, lines: DataFrame, customers: DataFrame,
                         last_ids: dict[str, int], folder: str, refuse_all: bool = False) -> PartnerImport:
    """Judge the partner's rows and number those to insert after ``last_ids`` (by store table).

    By default bad rows are set aside and the rest is inserted. With ``refuse_all``, one bad row
    anywhere means that nothing is inserted: ``tables`` is empty and every order is rejected.
    Work tables are written below ``folder``."""
    name, category, price, stock = (F.col(c) for c in ("p_name", "p_type", "p_retailprice", "p_size"))
    parts = written(parts.withColumn(
        "reason", F.when(name.isNull() | price.isNull() | stock.isNull(), F.lit("not_null"))
        .when(over_limit(name, 100) | F.coalesce(over_limit(category, 50), F.lit(False)) | _bad_amount(price),
              F.lit("type_bounds"))
        .when((price < 0) | (stock < 0), F.lit("non_negative"))), folder, "parts")

    total = F.col("o_totalprice")
    unknown = orders.join(customers.select(F.col("customer_id").alias("o_custkey")), "o_custkey", "left_anti").select(
        "o_orderkey", F.lit(True).alias("_unknown"))
    orders = written(orders.join(unknown, "o_orderkey", "left").withColumn(
        "reason", F.when(F.col("o_custkey").isNull(), F.lit("not_null"))
        .when(_bad_amount(total), F.lit("type_bounds"))
        .when(F.col("_unknown"), F.lit("foreign_key"))).drop("_unknown"), folder, "orders")

    good = F.col("reason").isNull()
    new_products = written(_numbered(parts.where(good), ["p_partkey"], last_ids["shop_products"], "product_id"),
                           folder, "new-products")
    new_orders = written(_numbered(orders.where(good), ["o_orderkey"], last_ids["shop_orders"], "order_id"),
                         folder, "new-orders")

    quantity, subtotal = F.col("l_quantity"), F.col("l_extendedprice")
    columns = lines.columns
    lines = written(
        lines.distinct()
        .join(new_products.select(F.col("p_partkey").alias("l_partkey"), "product_id"), "l_partkey", "left")
        .join(new_orders.select(F.col("o_orderkey").alias("l_orderkey"), "order_id"), "l_orderkey", "left")
        .withColumn("reason", F.when(quantity.isNull(), F.lit("not_null"))
                    .when(~_whole_int(quantity) | F.coalesce(_bad_amount(subtotal), F.lit(False)), F.lit("type_bounds"))
                    .when(F.col("order_id").isNull() | F.col("product_id").isNull(), F.lit("foreign_key"))),
        folder, "lines")

    refused = {"part": parts.where(~good), "orders": orders.where(~good),
               "lineitem": lines.where(~good).select(*columns, "reason")}
    stopped = refuse_all and any(not rows.isEmpty() for rows in refused.values())
    inserted = F.lit(not stopped) & good

    counts = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.when(inserted, 1)).alias("_in"), F.count(F.when(~inserted, 1)).alias("_out"))
    report = (
        orders.select("o_orderkey", "reason", F.when(inserted, "inserted").otherwise("rejected").alias("status"))
        .join(new_orders.where(F.lit(not stopped)).select("o_orderkey", "order_id"), "o_orderkey", "left")
        .join(counts, "o_orderkey", "left")
        .select("o_orderkey", "status", "order_id", "reason", F.coalesce("_in", F.lit(0)).alias("lines_inserted"),
                F.coalesce("_out", F.lit(0)).alias("lines_rejected"))
    )
    if stopped:
        return PartnerImport(report, {}, refused)
    new_lines = _numbered(lines.where(good), ["l_orderkey", "l_linenumber", "l_partkey"],
                          last_ids["shop_order_details"], "order_detail_id")
    tables = {
        "shop_products": new_products.select("product_id", name.alias("product_name"), category.alias("category"),
                                             price.cast(MONEY).alias("price"), stock.alias("stock")),
        "shop_orders": new_orders.select("order_id", F.col("o_custkey").alias("customer_id"),
                                         F.col("o_orderdate").alias("order_date"), total.cast(MONEY).alias("total_amount")),
        "shop_order_details": new_lines.select("order_detail_id", "order_id", "product_id",
                                               quantity.cast("int").alias("quantity"), subtotal.cast(MONEY).alias("subtotal")),
    }
    return PartnerImport(report, tables, refused)


IMPORT_PARTNER_SALES_SQL = """
WITH o AS (
  SELECT o_orderkey, CASE WHEN o_custkey IS NULL THEN 'not_null'
                          WHEN isnan(o_totalprice) OR abs(o_totalprice) > 99999999.99 THEN 'type_bounds'
                          WHEN o_custkey NOT IN (SELECT customer_id FROM shop_customers) THEN 'foreign_key' END AS reason
  FROM orders),
p AS (
  SELECT p_partkey FROM part
  WHERE length(rtrim(p_name, ' ')) <= 100 AND COALESCE(length(rtrim(p_type, ' ')), 0) <= 50
    AND NOT isnan(p_retailprice) AND p_retailprice BETWEEN 0 AND 99999999.99 AND p_size >= 0),
n AS (SELECT o_orderkey, (SELECT MAX(order_id) FROM shop_orders) + row_number() OVER (ORDER BY o_orderkey) AS order_id
      FROM o WHERE reason IS NULL),
l AS (
  SELECT l_orderkey, COALESCE(
           l_quantity = trunc(l_quantity) AND l_quantity BETWEEN -2147483648 AND 2147483647
           AND (l_extendedprice IS NULL OR (NOT isnan(l_extendedprice) AND abs(l_extendedprice) <= 99999999.99))
           AND l_orderkey IN (SELECT o_orderkey FROM n) AND l_partkey IN (SELECT p_partkey FROM p), false) AS ok
  FROM (SELECT DISTINCT * FROM lineitem)),
c AS (SELECT l_orderkey, COUNT(*) FILTER (WHERE ok) AS good, COUNT(*) FILTER (WHERE NOT ok) AS bad FROM l GROUP BY 1)
SELECT o.o_orderkey, CASE WHEN reason IS NULL THEN 'inserted' ELSE 'rejected' END AS status, order_id, reason,
       COALESCE(good, 0) AS lines_inserted, COALESCE(bad, 0) AS lines_rejected
FROM o LEFT JOIN n ON n.o_orderkey = o.o_orderkey LEFT JOIN c ON c.l_orderkey = o.o_orderkey
"""
