"""Placing order requests against limited stock, in request_id order.

Three routines share one validation and one allocation engine:

* ``complete``: a request is placed whole or not at all; a shortage names the first short
  line (``Out of Stock for Product ID <id>``).
* ``basic``: the same placements; a shortage is reported as a bare ``Insufficient Stock``.
* ``partial``: lines that do not fit are skipped whole; a request with no filled line is
  cancelled (``Order cancelled due to stock issues``).

Validation runs first and uses no stock. A request is rejected, in this order of
reasons, for an unknown or NULL customer (``unknown_customer``), a NULL or empty product
list (``empty_order``), its lowest invalid line (``missing_quantity``,
``unknown_product`` for a NULL or unknown product or one without price or stock,
``negative_quantity``), or a line amount or request total outside DECIMAL(10,2)
(``amount_overflow``; partial placement counts only lines that fit opening stock).
Line ``i`` pairs ``product_ids[i]`` with ``quantities[i]``; surplus quantities are ignored.

Placed requests get order ids after the highest existing order id in request_id order,
and their lines get line ids after the highest existing line id in (request_id,
line_no) order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.functions.exprs import money_fits, ntz, out_of_stock_message, request_lines, to_money
from shopkeep.functions.scan import dense_sequence, running_sum
from shopkeep.operators.allocation import allocate_in_order
from shopkeep.sources.schema import MONEY

INSUFFICIENT = "Insufficient Stock"
CANCELLED = "Order cancelled due to stock issues"


@dataclass
class Placement:
    """Result of placing a batch of requests.

    ``outcomes``: one row per request (request_id, status, order_id, total_amount and, for
    partial placement, lines_filled and lines_skipped). ``lines``: the request lines that
    were placed (request_id, line_no, order_id, product_id, quantity, subtotal, and the
    new order_detail_id). ``headers``: new order rows. ``used``: units taken per product.
    ``checked``: validation result per request. ``judged``: every line of the requests that
    passed validation, with ``filled``.
    """
    outcomes: DataFrame
    lines: DataFrame
    headers: DataFrame
    used: DataFrame
    checked: DataFrame
    judged: DataFrame


def validate(requests: DataFrame, customers: DataFrame, products: DataFrame,
             partial: bool) -> tuple[DataFrame, DataFrame]:
    """Judge requests without looking at stock use.

    Returns ``(checked, lines)``: ``checked`` has one row per request with ``reason`` (NULL
    when valid) and, for a line reason, ``bad_line_no`` and ``bad_product_id``; ``lines``
    has every request line with ``price``, ``stock`` and ``amount`` = price x quantity.
    """
    # A semi join straight to the customers, which adaptive execution can split for a customer
    # with very many requests.
    known = requests.select("request_id", "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_semi").select("request_id", F.lit(True).alias("_known"))
    prod = products.select("product_id", "price", "stock", F.lit(True).alias("_prod"))
    lines = request_lines(requests).join(prod, "product_id", "left").select(
        "request_id", "line_no", "product_id", "quantity", "price", "stock",
        (F.col("price") * F.col("quantity")).alias("amount"),
        F.when(F.col("quantity").isNull(), F.lit("missing_quantity"))
        .when(F.col("_prod").isNull() | F.col("price").isNull() | F.col("stock").isNull(), F.lit("unknown_product"))
        .when(F.col("quantity") < 0, F.lit("negative_quantity")).alias("line_reason"),
    )
    counted = F.col("quantity") <= F.col("stock") if partial else F.lit(True)
    per_request = lines.groupBy("request_id").agg(
        F.min(F.when(F.col("line_reason").isNotNull(),
                     F.struct("line_no", "line_reason", "product_id"))).alias("_bad"),
        F.max(F.when(counted, ~money_fits(F.col("amount")))).alias("_line_over"),
        F.sum(F.when(counted, F.col("amount"))).alias("_sum"),
    )
    req = requests.select("request_id", "customer_id", "product_ids").join(known, "request_id", "left")
    checked = req.join(per_request, "request_id", "left")
    overflow = F.coalesce(F.col("_line_over"), F.lit(False)) | F.coalesce(~money_fits(F.col("_sum")), F.lit(False))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
        .when(F.col("product_ids").isNull() | (F.size("product_ids") == 0), F.lit("empty_order"))
        .when(F.col("_bad").isNotNull(), F.col("_bad.line_reason"))
        .when(overflow, F.lit("amount_overflow"))
    )
    line_reason = F.col("_bad").isNotNull() & F.col("_known").isNotNull() & (F.size("product_ids") > 0)
    checked = checked.select(
        "request_id", "customer_id", reason.alias("reason"),
        F.when(line_reason, F.col("_bad.line_no")).alias("bad_line_no"),
        F.when(line_reason, F.col("_bad.product_id")).alias("bad_product_id"),
    )
    return checked, lines.drop("line_reason")


def _number(df: DataFrame, order_cols: list[str], after: int, out: str) -> DataFrame:
    return dense_sequence(df, order_cols, out="_n").withColumn(out, F.lit(after) + F.col("_n")).drop("_n")


def place(requests: DataFrame, customers: DataFrame, products: DataFrame, *, mode: str,
          max_order_id: int, max_line_id: int, now: dt.datetime, state_dir: str) -> Placement:
    """Place ``requests`` with the routine ``mode`` (``complete``, ``basic`` or ``partial``)."""
    if mode not in ("complete", "basic", "partial"):
        raise ValueError(f"unknown placement mode {mode!r}")
    partial = mode == "partial"
    checked, lines = validate(requests, customers, products, partial)
    checked = checked.checkpoint()
    valid_ids = checked.where(F.col("reason").isNull()).select("request_id")
    valid_lines = lines.join(valid_ids, "request_id", "left_semi")

    if partial:
        rows = valid_lines.select("request_id", "line_no", "product_id",
                                  F.col("quantity").cast("bigint").alias("q"), F.col("stock").cast("bigint").alias("stock"))
        decided = allocate_in_order(rows, ["request_id", "line_no"], ["request_id", "line_no"], state_dir,
                                    single_row_units=True)
        judged = valid_lines.join(decided, ["request_id", "line_no"]).withColumnRenamed("accepted", "filled")
    else:
        rows = valid_lines.groupBy("request_id", "product_id").agg(
            F.sum("quantity").cast("bigint").alias("q"), F.first("stock").cast("bigint").alias("stock"))
        decided = allocate_in_order(rows, ["request_id"], ["request_id"], state_dir)
        judged = valid_lines.join(decided, "request_id").withColumnRenamed("accepted", "filled")
    judged = judged.checkpoint()

    per_request = judged.groupBy("request_id").agg(
        F.count(F.when(F.col("filled"), 1)).cast("int").alias("lines_filled"),
        F.count(F.when(~F.col("filled"), 1)).cast("int").alias("lines_skipped"),
        F.sum(F.when(F.col("filled"), F.col("amount"))).alias("_total"),
    )
    status = (
        F.when(F.col("reason").isNotNull() | (F.coalesce(F.col("lines_filled"), F.lit(0)) == 0), F.lit("rejected"))
        .when(F.col("lines_skipped") == 0, F.lit("placed"))
        .otherwise(F.lit("partial"))
    )
    outcome = checked.join(per_request, "request_id", "left").withColumn("status", status)
    placed = outcome.where(F.col("status") != "rejected").select("request_id")
    numbered = _number(placed, ["request_id"], max_order_id, "order_id")
    outcomes = outcome.join(numbered, "request_id", "left").select(
        "request_id", "status", "order_id",
        F.when(F.col("status") != "rejected", to_money(F.col("_total"))).alias("total_amount"),
        *[F.when(F.col("reason").isNull(), F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("int").alias(c)
          for c in ("lines_filled", "lines_skipped")],
        "reason", "customer_id",
    ).checkpoint()

    filled = judged.where(F.col("filled")).join(numbered, "request_id")
    new_lines = _number(filled.select("request_id", "line_no", "order_id", "product_id", "quantity", "amount"),
                        ["request_id", "line_no"], max_line_id, "order_detail_id").select(
        "order_detail_id", "order_id", "product_id", "quantity", F.col("amount").cast(MONEY).alias("subtotal"),
        "request_id", "line_no")
    headers = outcomes.where(F.col("status") != "rejected").select(
        "order_id", "customer_id", ntz(now).alias("order_date"), "total_amount")
    used = filled.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("used"))
    return Placement(outcomes.drop("customer_id"), new_lines, headers, used, checked, judged)


def stock_rejections(placement: Placement, products: DataFrame) -> DataFrame:
    """For requests that passed validation but were not placed whole: the first line
    whose quantity exceeds the stock left after all placed requests with a smaller
    request_id and the earlier lines of the same request."""
    judged = placement.judged
    refused = placement.outcomes.where(F.col("status") == "rejected").select("request_id")
    refused_lines = judged.join(refused, "request_id", "left_semi")
    placed_lines = judged.where(F.col("filled"))
    scan = placed_lines.select("request_id", "line_no", "product_id", "quantity", "stock", F.lit(True).alias("_placed")) \
        .unionByName(refused_lines.select("request_id", "line_no", "product_id", "quantity", "stock",
                                          F.lit(False).alias("_placed")))
    scan = running_sum(scan, ["product_id"], ["request_id", "line_no"],
                       {"_before": F.when(F.col("_placed"), F.col("quantity"))})
    same = Window.partitionBy("request_id", "product_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    short = (
        scan.where(~F.col("_placed"))
        .withColumn("_same", F.coalesce(F.sum("quantity").over(same), F.lit(0)))
        .where(F.col("quantity") > F.col("stock") - F.col("_before") - F.col("_same"))
    )
    return short.groupBy("request_id").agg(F.min(F.struct("line_no", "product_id")).alias("_first")).select(
        "request_id", F.col("_first.line_no").alias("line_no"), F.col("_first.product_id").alias("product_id"))


def order_rejections(placement: Placement, products: DataFrame) -> DataFrame:
    """One row per request rejected by all-or-nothing placement, with its reason; a
    shortage names the first short line and its product."""
    rejected = placement.outcomes.where(F.col("status") == "rejected").select("request_id")
    invalid = placement.checked.where(F.col("reason").isNotNull()).select(
        "request_id", F.col("bad_line_no").cast("int").alias("line_no"), F.col("bad_product_id").alias("product_id"),
        "reason", F.lit(None).cast("string").alias("message"))
    short = stock_rejections(placement, products).join(rejected, "request_id", "left_semi").select(
        "request_id", F.col("line_no").cast("int"), "product_id", F.lit("out_of_stock").alias("reason"),
        out_of_stock_message(F.col("product_id")).alias("message"))
    return invalid.unionByName(short)


def partial_line_notices(placement: Placement) -> DataFrame:
    """Notices of partial placement: one per skipped line of a validated request, and
    one per rejected request (cancelled with no line filled, or its validation reason)."""
    skipped = placement.judged.where(~F.col("filled")).select(
        "request_id", F.col("line_no").cast("int"), "product_id", F.lit("out_of_stock").alias("reason"),
        out_of_stock_message(F.col("product_id")).alias("message"))
    rejected = placement.outcomes.where(F.col("status") == "rejected").select(
        "request_id", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("bigint").alias("product_id"),
        F.coalesce(F.col("reason"), F.lit("no_line_filled")).alias("reason"),
        F.when(F.col("reason").isNull(), F.lit(CANCELLED)).alias("message"))
    return skipped.unionByName(rejected)


def stock_after(products: DataFrame, used: DataFrame) -> DataFrame:
    """Products' stock after taking the placed quantities (NULL stock stays NULL)."""
    return products.join(used, "product_id", "left").withColumn(
        "stock", (F.col("stock") - F.coalesce(F.col("used"), F.lit(0))).cast("int")).select(*products.columns)


# DuckDB statements of the placement results, written as plain serial recursions: one
# over requests in request_id order carrying the stock of every product as a map
# (all-or-nothing), one over each product's lines in (request_id, line) order carrying
# the stock left (partial). They state the same rules as ``place`` independently.
_VALIDATION_SQL = """
prod AS (SELECT product_id, price, stock FROM shop_products),
cust AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
lines AS (
  SELECT r.request_id, CAST(i AS INT) AS line_no, r.product_ids[i] AS product_id,
         CASE WHEN i <= len(r.quantities) THEN r.quantities[i] END AS quantity
  FROM (SELECT *, generate_subscripts(product_ids, 1) AS i FROM order_requests) r),
judged AS (
  SELECT l.*, p.price, p.stock, p.price * l.quantity AS amount,
         CASE WHEN l.quantity IS NULL THEN 'missing_quantity'
              WHEN l.product_id IS NULL OR p.product_id IS NULL OR p.price IS NULL OR p.stock IS NULL THEN 'unknown_product'
              WHEN l.quantity < 0 THEN 'negative_quantity' END AS line_reason
  FROM lines l LEFT JOIN prod p ON p.product_id = l.product_id),
per_request AS (
  SELECT request_id,
         (MIN({{'l': line_no, 'r': line_reason, 'p': product_id}}) FILTER (WHERE line_reason IS NOT NULL)).r AS bad_reason,
         (MIN({{'l': line_no, 'r': line_reason, 'p': product_id}}) FILTER (WHERE line_reason IS NOT NULL)).l AS bad_line_no,
         (MIN({{'l': line_no, 'r': line_reason, 'p': product_id}}) FILTER (WHERE line_reason IS NOT NULL)).p AS bad_product_id,
         COALESCE(bool_or(abs(amount) > 99999999.99) FILTER (WHERE {counted}), false)
           OR COALESCE(abs(SUM(amount) FILTER (WHERE {counted})) > 99999999.99, false) AS overflow
  FROM judged GROUP BY request_id),
req AS (
  SELECT r.request_id, b.bad_line_no, b.bad_product_id,
         CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
              WHEN r.product_ids IS NULL OR len(r.product_ids) = 0 THEN 'empty_order'
              WHEN b.bad_reason IS NOT NULL THEN b.bad_reason
              WHEN b.overflow THEN 'amount_overflow' END AS reason
  FROM order_requests r LEFT JOIN cust c ON c.customer_id = r.customer_id
  LEFT JOIN per_request b ON b.request_id = r.request_id),
valid_lines AS (SELECT j.* FROM judged j JOIN req USING (request_id) WHERE req.reason IS NULL)
"""

_COMPLETE_STEPS_SQL = "WITH RECURSIVE " + _VALIDATION_SQL.format(counted="true") + """,
need AS (SELECT request_id, product_id, CAST(SUM(quantity) AS BIGINT) AS q FROM valid_lines GROUP BY 1, 2),
vr AS (SELECT request_id, row_number() OVER (ORDER BY request_id) AS rn,
              list({'p': product_id, 'q': q}) AS needs FROM need GROUP BY request_id),
step(rn, stock, ok, before) AS (
  SELECT CAST(0 AS BIGINT), (SELECT map_from_entries(list({'k': product_id, 'v': CAST(stock AS BIGINT)}))
                             FROM prod WHERE stock IS NOT NULL), CAST(NULL AS BOOLEAN),
         CAST(NULL AS MAP(BIGINT, BIGINT))
  UNION ALL
  SELECT v.rn,
         CASE WHEN list_bool_and(list_transform(v.needs, lambda x: x.q <= s.stock[x.p]))
              THEN map_concat(s.stock, map_from_entries(list_transform(v.needs, lambda x: {'k': x.p, 'v': CAST(s.stock[x.p] - x.q AS BIGINT)})))
              ELSE s.stock END,
         list_bool_and(list_transform(v.needs, lambda x: x.q <= s.stock[x.p])),
         s.stock
  FROM step s JOIN vr v ON v.rn = s.rn + 1)
"""

PLACE_ORDERS_COMPLETE_SQL = _COMPLETE_STEPS_SQL + """,
placed AS (SELECT v.request_id FROM step s JOIN vr v ON v.rn = s.rn WHERE s.ok),
totals AS (SELECT request_id, SUM(amount) AS total FROM valid_lines GROUP BY 1)
SELECT r.request_id,
       CASE WHEN p.request_id IS NOT NULL THEN 'placed' ELSE 'rejected' END AS status,
       CASE WHEN p.request_id IS NOT NULL THEN (SELECT MAX(order_id) FROM shop_orders)
            + row_number() OVER (PARTITION BY p.request_id IS NOT NULL ORDER BY r.request_id) END AS order_id,
       CASE WHEN p.request_id IS NOT NULL THEN CAST(t.total AS DECIMAL(10,2)) END AS total_amount
FROM order_requests r LEFT JOIN placed p ON p.request_id = r.request_id LEFT JOIN totals t ON t.request_id = r.request_id
"""

PLACE_ORDERS_BASIC_SQL = f"""
SELECT c.*, CASE WHEN c.status = 'rejected' AND q.reason IS NULL THEN '{INSUFFICIENT}' END AS message
FROM ({PLACE_ORDERS_COMPLETE_SQL}) c
JOIN ({"WITH " + _VALIDATION_SQL.format(counted="true") + " SELECT request_id, reason FROM req"}) q USING (request_id)
"""

ORDER_REJECTIONS_SQL = _COMPLETE_STEPS_SQL + """,
cum AS (SELECT request_id, line_no, product_id,
               SUM(quantity) OVER (PARTITION BY request_id, product_id ORDER BY line_no) AS used FROM valid_lines),
short AS (
  SELECT c.request_id, (MIN({'l': c.line_no, 'p': c.product_id})).l AS line_no,
         (MIN({'l': c.line_no, 'p': c.product_id})).p AS product_id
  FROM cum c JOIN vr v ON v.request_id = c.request_id JOIN step s ON s.rn = v.rn
  WHERE NOT s.ok AND c.used > s.before[c.product_id]
  GROUP BY c.request_id)
SELECT request_id,
       CASE WHEN reason IN ('missing_quantity', 'unknown_product', 'negative_quantity') THEN bad_line_no END AS line_no,
       CASE WHEN reason IN ('missing_quantity', 'unknown_product', 'negative_quantity') THEN bad_product_id END AS product_id,
       reason, CAST(NULL AS VARCHAR) AS message
FROM req WHERE reason IS NOT NULL
UNION ALL
SELECT request_id, line_no, product_id, 'out_of_stock', 'Out of Stock for Product ID ' || CAST(product_id AS VARCHAR)
FROM short
"""

_PARTIAL_STEPS_SQL = "WITH RECURSIVE " + _VALIDATION_SQL.format(counted="quantity <= stock") + """,
pl AS (SELECT request_id, line_no, product_id, quantity, stock, amount,
              row_number() OVER (PARTITION BY product_id ORDER BY request_id, line_no) AS k FROM valid_lines),
walk(product_id, k, rem, filled) AS (
  SELECT product_id, k, CASE WHEN quantity <= stock THEN stock - quantity ELSE stock END, quantity <= stock
  FROM pl WHERE k = 1
  UNION ALL
  SELECT w.product_id, p.k, CASE WHEN p.quantity <= w.rem THEN w.rem - p.quantity ELSE w.rem END, p.quantity <= w.rem
  FROM walk w JOIN pl p ON p.product_id = w.product_id AND p.k = w.k + 1),
outcome AS (
  SELECT pl.request_id, CAST(COUNT(*) FILTER (WHERE w.filled) AS INT) AS lines_filled,
         CAST(COUNT(*) FILTER (WHERE NOT w.filled) AS INT) AS lines_skipped,
         SUM(pl.amount) FILTER (WHERE w.filled) AS total
  FROM pl JOIN walk w ON w.product_id = pl.product_id AND w.k = pl.k GROUP BY pl.request_id),
st AS (
  SELECT r.request_id, COALESCE(o.lines_filled, 0) AS lines_filled, COALESCE(o.lines_skipped, 0) AS lines_skipped, o.total,
         CASE WHEN COALESCE(o.lines_filled, 0) = 0 THEN 'rejected' WHEN o.lines_skipped = 0 THEN 'placed'
              ELSE 'partial' END AS status
  FROM order_requests r LEFT JOIN outcome o ON o.request_id = r.request_id),
numbered AS (
  SELECT st.*, CASE WHEN status <> 'rejected' THEN (SELECT MAX(order_id) FROM shop_orders)
               + row_number() OVER (PARTITION BY status <> 'rejected' ORDER BY request_id) END AS order_id
  FROM st)"""

PLACE_ORDERS_PARTIAL_SQL = _PARTIAL_STEPS_SQL + """
SELECT request_id, status, order_id,
       CASE WHEN status <> 'rejected' THEN CAST(total AS DECIMAL(10,2)) END AS total_amount,
       lines_filled, lines_skipped
FROM numbered
"""

PARTIAL_LINE_NOTICES_SQL = _PARTIAL_STEPS_SQL + """
SELECT pl.request_id, pl.line_no, pl.product_id, 'out_of_stock' AS reason,
       'Out of Stock for Product ID ' || CAST(pl.product_id AS VARCHAR) AS message
FROM pl JOIN walk w ON w.product_id = pl.product_id AND w.k = pl.k
WHERE NOT w.filled
UNION ALL
SELECT n.request_id, CAST(NULL AS INT), CAST(NULL AS BIGINT), COALESCE(q.reason, 'no_line_filled'),
       CASE WHEN q.reason IS NULL THEN 'Order cancelled due to stock issues' END
FROM numbered n JOIN req q ON q.request_id = n.request_id
WHERE n.status = 'rejected'
"""

PLACED_ORDER_LINES_SQL = _PARTIAL_STEPS_SQL + """
SELECT (SELECT MAX(order_detail_id) FROM shop_order_details)
         + row_number() OVER (ORDER BY pl.request_id, pl.line_no) AS order_detail_id,
       n.order_id, pl.product_id, pl.quantity, CAST(pl.amount AS DECIMAL(10,2)) AS subtotal
FROM pl JOIN walk w ON w.product_id = pl.product_id AND w.k = pl.k
JOIN numbered n ON n.request_id = pl.request_id
WHERE w.filled
"""

STOCK_AFTER_PLACEMENT_SQL = f"""
SELECT p.product_id, p.stock AS stock_before, CAST(c.after AS INT) AS stock_after_complete,
       CAST(COALESCE(w.after, p.stock) AS INT) AS stock_after_partial
FROM shop_products p
LEFT JOIN ({_COMPLETE_STEPS_SQL}
           SELECT unnest(map_keys(stock)) AS product_id, unnest(map_values(stock)) AS after
           FROM step WHERE rn = (SELECT MAX(rn) FROM step)) c ON c.product_id = p.product_id
LEFT JOIN ({_PARTIAL_STEPS_SQL}
           SELECT product_id, arg_max(rem, k) AS after FROM walk GROUP BY product_id) w ON w.product_id = p.product_id
"""

STOCKOUT_PRODUCTS_SQL = f"""
SELECT COALESCE(r.product_id, s.product_id) AS product_id, COALESCE(r.n, 0) AS rejected_requests,
       COALESCE(s.n, 0) AS skipped_lines
FROM (SELECT product_id, COUNT(*) AS n FROM ({ORDER_REJECTIONS_SQL}) WHERE reason = 'out_of_stock' GROUP BY 1) r
FULL JOIN (SELECT product_id, COUNT(*) AS n FROM ({PARTIAL_LINE_NOTICES_SQL}) WHERE reason = 'out_of_stock' GROUP BY 1) s
  ON r.product_id = s.product_id
"""
