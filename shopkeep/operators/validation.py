"""Load a clean store from the raw tables: drop exact repeats, quarantine rows that break
store rules, keep the rest.

Parents are judged before children: an order is kept only if its customer is kept, and
a line only if both its order and its product are kept, so the clean store has no
orphans. Each table's flagged rows are written once, by column, and both outputs (kept and
quarantined) and the counts read the columns they need from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.operators.quality import email_ok, over_limit, phone_ok, shared_emails
from shopkeep.session import new_run_dir
from shopkeep.sources.durable import written
from shopkeep.sources.schema import KEYS, REQUIRED, STORE_TABLES, TEXT_LIMITS
from shopkeep.sources.tables import clustered


def _rules(*pairs: tuple[str, Column]) -> Column:
    """Array of the names of failed rules, in rule order, without duplicates."""
    arr = F.array(*[F.when(failed, F.lit(name)) for name, failed in pairs])
    return F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))


def _with_key_rule(raw: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``raw`` with ``_key_bad``: the key is NULL or held by another
    distinct row.

    Hash-partitioning by the key once serves both steps: whole-row de-duplication only
    needs equal rows together, which rows with equal keys already are, and the count
    per key is then a window over partitions that are already in place. Keys are nearly
    unique, so no window partition is large.
    """
    key = KEYS[table]
    distinct_rows = clustered(raw, key).distinct()
    held = F.count(F.lit(1)).over(Window.partitionBy(key))
    return distinct_rows.withColumn("_key_bad", F.col(key).isNull() | (held > 1))


def _row_rules(table: str) -> list[tuple[str, Column]]:
    rules = [("primary_key", F.col("_key_bad"))]
    rules += [("not_null", F.col(c).isNull()) for c in REQUIRED[table]]
    if table == "shop_customers":
        rules += [("phone_format", ~phone_ok(F.col("phone"))), ("email_format", ~email_ok(F.col("email")))]
    if table == "shop_products":
        rules += [("non_negative", (F.col("price") < 0) | (F.col("stock") < 0))]
    rules += [("type_bounds", over_limit(F.col(c), n)) for c, n in TEXT_LIMITS.get(table, ())]
    return rules


def _kept_keys(flagged: DataFrame, key: str, alias: str) -> DataFrame:
    """Keys of the kept rows, each held by one row. They are not grouped again, so that adaptive
    execution can split the children of a parent that very many rows name."""
    return flagged.where(F.size("rules") == 0).select(F.col(key).alias(alias), F.lit(True).alias(f"{alias}_ok"))


def flag_store(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct rows of each store table with ``rules``: the store rules each breaks.

    Each flagged table is written to files, since it feeds its children's parent checks, the kept
    and quarantined outputs and the counts, most of which need few of its columns."""
    out: dict[str, DataFrame] = {}
    folder = new_run_dir(raw["shop_customers"].sparkSession, "flagged-store")
    cust = written(_with_key_rule(raw["shop_customers"], "shop_customers"), folder, "customer_keys")
    emails = written(shared_emails(cust).select("email").distinct().withColumn("_shared", F.lit(True)), folder, "emails")
    cust = cust.join(emails, "email", "left")
    cust_rules = _row_rules("shop_customers") + [("unique", F.coalesce(F.col("_shared"), F.lit(False)))]
    out["shop_customers"] = written(cust.select(*raw["shop_customers"].columns, _rules(*cust_rules).alias("rules")),
                                    folder, "shop_customers")

    prod = _with_key_rule(raw["shop_products"], "shop_products")
    out["shop_products"] = written(prod.select(*raw["shop_products"].columns, _rules(*_row_rules("shop_products")).alias("rules")),
                                   folder, "shop_products")

    orders = _with_key_rule(raw["shop_orders"], "shop_orders")
    orders = orders.join(_kept_keys(out["shop_customers"], "customer_id", "_cust"),
                         F.col("customer_id") == F.col("_cust"), "left")
    order_rules = _row_rules("shop_orders") + [
        ("foreign_key", F.col("customer_id").isNotNull() & F.col("_cust_ok").isNull())]
    out["shop_orders"] = written(orders.select(*raw["shop_orders"].columns, _rules(*order_rules).alias("rules")),
                                 folder, "shop_orders")

    lines = _with_key_rule(raw["shop_order_details"], "shop_order_details")
    lines = (
        lines.join(_kept_keys(out["shop_orders"], "order_id", "_ord"), F.col("order_id") == F.col("_ord"), "left")
        .join(_kept_keys(out["shop_products"], "product_id", "_prd"), F.col("product_id") == F.col("_prd"), "left")
    )
    line_rules = _row_rules("shop_order_details") + [
        ("foreign_key", (F.col("order_id").isNotNull() & F.col("_ord_ok").isNull())
         | (F.col("product_id").isNotNull() & F.col("_prd_ok").isNull()))]
    out["shop_order_details"] = written(lines.select(*raw["shop_order_details"].columns, _rules(*line_rules).alias("rules")),
                                        folder, "shop_order_details")
    return out


def load_counts(raw: dict[str, DataFrame], flagged: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read, exact repeats dropped, rows quarantined, rows kept."""
    frames = []
    for t in STORE_TABLES:
        # Grouped by nothing, so that an empty table has its row of zeros.
        read = raw[t].agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(t))
        stats = flagged[t].agg(
            F.count(F.lit(1)).alias("_distinct"), F.count(F.when(F.size("rules") > 0, 1)).alias("rows_quarantined")
        ).withColumn("table_name", F.lit(t))
        frames.append(read.join(stats, "table_name").select(
            "table_name", "rows_read",
            (F.col("rows_read") - F.col("_distinct")).alias("duplicates_dropped"),
            "rows_quarantined", (F.col("_distinct") - F.col("rows_quarantined")).alias("rows_kept")))
    return reduce(lambda a, b: a.unionByName(b), frames)


LOAD_VALIDATED_STORE_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM shop_customers),
shared AS (SELECT email FROM (SELECT DISTINCT customer_id, email FROM c WHERE email IS NOT NULL)
           GROUP BY email HAVING COUNT(*) >= 2),
cq AS (
  SELECT c.*, (customer_id IS NULL
      OR customer_id IN (SELECT customer_id FROM c GROUP BY 1 HAVING COUNT(*) > 1)
      OR name IS NULL OR email IS NULL
      OR (phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10,15}'))
      OR NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
      OR length(rtrim(name, ' ')) > 100 OR length(rtrim(email, ' ')) > 100
      OR COALESCE(length(rtrim(phone, ' ')) > 15, false)
      OR email IN (SELECT email FROM shared)) AS bad
  FROM c),
p AS (SELECT DISTINCT * FROM shop_products),
pq AS (
  SELECT p.*, (product_id IS NULL
      OR product_id IN (SELECT product_id FROM p GROUP BY 1 HAVING COUNT(*) > 1)
      OR product_name IS NULL OR price IS NULL OR stock IS NULL OR price < 0 OR stock < 0
      OR length(rtrim(product_name, ' ')) > 100 OR COALESCE(length(rtrim(category, ' ')) > 50, false)) AS bad
  FROM p),
o AS (SELECT DISTINCT * FROM shop_orders),
oq AS (
  SELECT o.*, (order_id IS NULL
      OR order_id IN (SELECT order_id FROM o GROUP BY 1 HAVING COUNT(*) > 1)
      OR customer_id IS NULL
      OR customer_id NOT IN (SELECT customer_id FROM cq WHERE NOT bad)) AS bad
  FROM o),
l AS (SELECT DISTINCT * FROM shop_order_details),
lq AS (
  SELECT l.*, (order_detail_id IS NULL
      OR order_detail_id IN (SELECT order_detail_id FROM l GROUP BY 1 HAVING COUNT(*) > 1)
      OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
      OR order_id NOT IN (SELECT order_id FROM oq WHERE NOT bad)
      OR product_id NOT IN (SELECT product_id FROM pq WHERE NOT bad)) AS bad
  FROM l),
counts AS (
  SELECT 'shop_customers' AS table_name, (SELECT COUNT(*) FROM shop_customers) AS rows_read,
         COUNT(*) AS n_distinct, COUNT(*) FILTER (WHERE bad) AS rows_quarantined FROM cq
  UNION ALL SELECT 'shop_products', (SELECT COUNT(*) FROM shop_products), COUNT(*), COUNT(*) FILTER (WHERE bad) FROM pq
  UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), COUNT(*), COUNT(*) FILTER (WHERE bad) FROM oq
  UNION ALL SELECT 'shop_order_details', (SELECT COUNT(*) FROM shop_order_details), COUNT(*), COUNT(*) FILTER (WHERE bad) FROM lq)
SELECT table_name, rows_read, rows_read - n_distinct AS duplicates_dropped, rows_quarantined,
       n_distinct - rows_quarantined AS rows_kept
FROM counts
"""
