"""Data-quality checks for the store rules.

Every check returns violations as rows ``(table_name, row_key, rule, column_name,
value)``, with ``row_key`` the table's first column. A rule fails only when it is
definitely broken, so NULL passes every rule except ``not_null``. Row-local rules of one
table share a single scan: the failing columns are gathered into an array and exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.session import new_run_dir
from shopkeep.sources.durable import written
from shopkeep.sources.schema import (EMAIL_PATTERN, FOREIGN_KEYS, KEYS, PHONE_PATTERN,
                                     REQUIRED, TEXT_LIMITS)

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name", "value"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _exploded(df: DataFrame, table: str, rule: str, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """One scan of ``df``: for each (column name, failed?, value) emit a violation."""
    key = KEYS[table]
    arr = F.array(*[
        F.when(failed, F.struct(F.lit(col).alias("c"), value.cast("string").alias("v")))
        for col, failed, value in checks
    ])
    return (
        df.select(F.col(key).cast("bigint").alias("row_key"), F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("_f"))
        .select(F.lit(table).alias("table_name"), "row_key", F.lit(rule).alias("rule"),
                F.col("_f.c").alias("column_name"), F.col("_f.v").alias("value"))
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Every NULL in the required non-key columns of the four store tables."""
    frames = [
        _exploded(tables[t], t, "not_null", [(c, F.col(c).isNull(), F.lit(None)) for c in cols])
        for t, cols in REQUIRED.items()
    ]
    return _union(frames).distinct()


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows (exact repeats counted), and one row per
    table with NULL keys; ``value`` is the number of rows holding the key."""
    frames = []
    for t, key in KEYS.items():
        counts = tables[t].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            counts.where((F.col("_n") > 1) | F.col(key).isNull()).select(
                F.lit(t).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"),
                F.col("_n").cast("string").alias("value")))
    return _union(frames)


def shared_emails(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, email) pairs whose email, compared exactly, is held by at
    least two customer ids. The shared emails are written first: a join to rows just grouped
    by email could not be split for a very common one."""
    pairs = customers.where(F.col("email").isNotNull()).select("customer_id", "email").distinct()
    shared = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("email")
    shared = written(shared, new_run_dir(customers.sparkSession, "shared-emails"), "emails")
    return pairs.join(shared, "email").select("customer_id", "email")


def check_unique_email(customers: DataFrame) -> DataFrame:
    return shared_emails(customers).select(
        F.lit("shop_customers").alias("table_name"), F.col("customer_id").alias("row_key"),
        F.lit("unique").alias("rule"), F.lit("email").alias("column_name"), F.col("email").alias("value"))


def phone_ok(c: Column) -> Column:
    """NULL or 10 to 15 ASCII digits and nothing else."""
    return c.isNull() | c.rlike(PHONE_PATTERN)


def email_ok(c: Column) -> Column:
    """NULL or the store's email pattern over the whole string."""
    return c.isNull() | c.rlike(EMAIL_PATTERN)


def _pattern_check(customers: DataFrame, column: str, ok: Column, rule: str) -> DataFrame:
    return (
        customers.select("customer_id", column).distinct().where(~ok)
        .select(F.lit("shop_customers").alias("table_name"), F.col("customer_id").alias("row_key"),
                F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(column).alias("value"))
    )


def check_phone_format(customers: DataFrame) -> DataFrame:
    return _pattern_check(customers, "phone", phone_ok(F.col("phone")), "phone_format")


def check_email_format(customers: DataFrame) -> DataFrame:
    return _pattern_check(customers, "email", email_ok(F.col("email")), "email_format")


def check_non_negative(products: DataFrame) -> DataFrame:
    """Products whose stock or price is below zero."""
    return _exploded(products, "shop_products", "non_negative", [
        ("stock", F.col("stock") < 0, F.col("stock")),
        ("price", F.col("price") < 0, F.col("price")),
    ])


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference names no parent, on the three relationships.

    Each reference is an anti join straight to the parent table. Grouping the parent's keys
    first would keep adaptive execution from splitting the rows of a customer or product
    that very many children name.
    """
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        rows = tables[child].where(F.col(col).isNotNull()).select(KEYS[child], col)
        orphans = rows.join(tables[parent].select(F.col(pcol).alias(col)), col, "left_anti")
        frames.append(_exploded(orphans, child, "foreign_key", [(col, F.lit(True), F.col(col))]))
    return _union(frames).distinct()


def over_limit(c: Column, limit: int) -> Column:
    """Text longer than ``limit`` characters once trailing spaces (U+0020) are removed."""
    return F.length(F.rtrim(c)) > limit


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared VARCHAR limits."""
    frames = [
        _exploded(tables[t], t, "type_bounds", [(c, over_limit(F.col(c), n), F.col(c)) for c, n in limits])
        for t, limits in TEXT_LIMITS.items()
    ]
    return _union(frames).distinct()


def check_order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Negative order totals, line quantities and line subtotals (an opt-in rule)."""
    return _union([
        _exploded(orders, "shop_orders", "non_negative",
                  [("total_amount", F.col("total_amount") < 0, F.col("total_amount"))]),
        _exploded(lines, "shop_order_details", "non_negative", [
            ("quantity", F.col("quantity") < 0, F.col("quantity")),
            ("subtotal", F.col("subtotal") < 0, F.col("subtotal")),
        ]),
    ]).distinct()


def line_totals(lines: DataFrame) -> DataFrame:
    """Sum of line subtotals per order id (NULL when all subtotals are NULL)."""
    return lines.groupBy("order_id").agg(F.sum("subtotal").alias("line_total"))


def reconcile_amounts(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose subtotal differs from price x quantity, and orders whose total differs
    from the sum of their lines (NULL equal only to NULL)."""
    priced = lines.join(products.select("product_id", "price"), "product_id")
    expected_line = (F.col("price") * F.col("quantity")).cast("decimal(38,2)")
    bad_lines = priced.where(~expected_line.eqNullSafe(F.col("subtotal"))).select(
        F.lit("shop_order_details").alias("table_name"), F.col("order_detail_id").alias("row_key"),
        F.lit("subtotal_mismatch").alias("rule"), expected_line.alias("expected"), F.col("subtotal").alias("actual"))
    totals = orders.join(line_totals(lines), "order_id", "left")
    expected_total = F.col("line_total").cast("decimal(38,2)")
    bad_orders = totals.where(~expected_total.eqNullSafe(F.col("total_amount"))).select(
        F.lit("shop_orders").alias("table_name"), F.col("order_id").alias("row_key"),
        F.lit("total_mismatch").alias("rule"), expected_total.alias("expected"), F.col("total_amount").alias("actual"))
    return bad_lines.unionByName(bad_orders)


CHECK_PHONE_FORMAT_SQL = r"""
SELECT DISTINCT 'shop_customers' AS table_name, customer_id AS row_key, 'phone_format' AS rule,
       'phone' AS column_name, phone AS value
FROM shop_customers WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10,15}')
"""

CHECK_EMAIL_FORMAT_SQL = r"""
SELECT DISTINCT 'shop_customers' AS table_name, customer_id AS row_key, 'email_format' AS rule,
       'email' AS column_name, email AS value
FROM shop_customers
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
"""

CHECK_NON_NEGATIVE_SQL = """
SELECT 'shop_products' AS table_name, product_id AS row_key, 'non_negative' AS rule, 'stock' AS column_name,
       CAST(stock AS VARCHAR) AS value FROM shop_products WHERE stock < 0
UNION ALL
SELECT 'shop_products', product_id, 'non_negative', 'price', CAST(price AS VARCHAR) FROM shop_products WHERE price < 0
"""

CHECK_UNIQUE_EMAIL_SQL = """
WITH p AS (SELECT DISTINCT customer_id, email FROM shop_customers WHERE email IS NOT NULL)
SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'unique' AS rule, 'email' AS column_name, email AS value
FROM p WHERE email IN (SELECT email FROM p GROUP BY email HAVING COUNT(*) >= 2)
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT 'shop_orders' AS table_name, order_id AS row_key, 'foreign_key' AS rule, 'customer_id' AS column_name,
       CAST(customer_id AS VARCHAR) AS value
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
UNION
SELECT DISTINCT 'shop_order_details', order_detail_id, 'foreign_key', 'order_id', CAST(order_id AS VARCHAR)
FROM shop_order_details WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
UNION
SELECT DISTINCT 'shop_order_details', order_detail_id, 'foreign_key', 'product_id', CAST(product_id AS VARCHAR)
FROM shop_order_details WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)
"""

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'not_null' AS rule, 'name' AS column_name,
         CAST(NULL AS VARCHAR) AS value FROM shop_customers WHERE name IS NULL
  UNION ALL SELECT 'shop_customers', customer_id, 'not_null', 'email', NULL FROM shop_customers WHERE email IS NULL
  UNION ALL SELECT 'shop_products', product_id, 'not_null', 'product_name', NULL FROM shop_products WHERE product_name IS NULL
  UNION ALL SELECT 'shop_products', product_id, 'not_null', 'price', NULL FROM shop_products WHERE price IS NULL
  UNION ALL SELECT 'shop_products', product_id, 'not_null', 'stock', NULL FROM shop_products WHERE stock IS NULL
  UNION ALL SELECT 'shop_orders', order_id, 'not_null', 'customer_id', NULL FROM shop_orders WHERE customer_id IS NULL
  UNION ALL SELECT 'shop_order_details', order_detail_id, 'not_null', 'order_id', NULL FROM shop_order_details WHERE order_id IS NULL
  UNION ALL SELECT 'shop_order_details', order_detail_id, 'not_null', 'product_id', NULL FROM shop_order_details WHERE product_id IS NULL
  UNION ALL SELECT 'shop_order_details', order_detail_id, 'not_null', 'quantity', NULL FROM shop_order_details WHERE quantity IS NULL)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'primary_key' AS rule, 'customer_id' AS column_name,
       CAST(COUNT(*) AS VARCHAR) AS value FROM shop_customers GROUP BY customer_id HAVING COUNT(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'shop_products', product_id, 'primary_key', 'product_id', CAST(COUNT(*) AS VARCHAR)
  FROM shop_products GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'primary_key', 'order_id', CAST(COUNT(*) AS VARCHAR)
  FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'shop_order_details', order_detail_id, 'primary_key', 'order_detail_id', CAST(COUNT(*) AS VARCHAR)
  FROM shop_order_details GROUP BY order_detail_id HAVING COUNT(*) > 1 OR order_detail_id IS NULL
"""

CHECK_TYPE_BOUNDS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'type_bounds' AS rule, 'name' AS column_name, name AS value
    FROM shop_customers WHERE length(rtrim(name, ' ')) > 100
  UNION ALL SELECT 'shop_customers', customer_id, 'type_bounds', 'email', email FROM shop_customers WHERE length(rtrim(email, ' ')) > 100
  UNION ALL SELECT 'shop_customers', customer_id, 'type_bounds', 'phone', phone FROM shop_customers WHERE length(rtrim(phone, ' ')) > 15
  UNION ALL SELECT 'shop_products', product_id, 'type_bounds', 'product_name', product_name FROM shop_products WHERE length(rtrim(product_name, ' ')) > 100
  UNION ALL SELECT 'shop_products', product_id, 'type_bounds', 'category', category FROM shop_products WHERE length(rtrim(category, ' ')) > 50)
"""

CHECK_ORDER_AMOUNTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'shop_orders' AS table_name, order_id AS row_key, 'non_negative' AS rule, 'total_amount' AS column_name,
         CAST(total_amount AS VARCHAR) AS value FROM shop_orders WHERE total_amount < 0
  UNION ALL SELECT 'shop_order_details', order_detail_id, 'non_negative', 'quantity', CAST(quantity AS VARCHAR)
    FROM shop_order_details WHERE quantity < 0
  UNION ALL SELECT 'shop_order_details', order_detail_id, 'non_negative', 'subtotal', CAST(subtotal AS VARCHAR)
    FROM shop_order_details WHERE subtotal < 0)
"""

RECONCILE_AMOUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_details), o AS (SELECT DISTINCT * FROM shop_orders),
     t AS (SELECT order_id, SUM(subtotal) AS s FROM l GROUP BY order_id)
SELECT 'shop_order_details' AS table_name, l.order_detail_id AS row_key, 'subtotal_mismatch' AS rule,
       CAST(p.price * l.quantity AS DECIMAL(38,2)) AS expected, l.subtotal AS actual
FROM l JOIN shop_products p ON p.product_id = l.product_id
WHERE CAST(p.price * l.quantity AS DECIMAL(38,2)) IS DISTINCT FROM l.subtotal
UNION ALL
SELECT 'shop_orders', o.order_id, 'total_mismatch', CAST(t.s AS DECIMAL(38,2)), o.total_amount
FROM o LEFT JOIN t ON t.order_id = o.order_id
WHERE CAST(t.s AS DECIMAL(38,2)) IS DISTINCT FROM o.total_amount
"""
