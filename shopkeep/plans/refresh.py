"""Sales reports kept up to date from the rows that a store change adds or removes.

A report's sums are stored beside the number of rows and of non-NULL values behind them. Removed rows
are summed alone and taken off, added rows likewise put on, so a refresh costs as much as the change,
not as much as the store. A group without rows left disappears, and a sum without values left is NULL.

The store must be clean, with one row for each key and no orphans (``load_validated_store``), so that
a row of the sales has one customer, order and product.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shopkeep.functions.exprs import month_start
from shopkeep.session import new_run_dir
from shopkeep.sources.durable import written
from shopkeep.sources.schema import KEYS, MONEY_SUM

# The groups and sums of each stored summary.
SUMMARIES = {
    "purchases": (["customer_name", "product_name"], ["quantity", "subtotal", "total_amount"]),
    "units": (["product_id", "product_name"], ["quantity"]),
    "revenue": (["product_name", "month"], ["subtotal"]),
    "spend": (["customer_id", "name"], ["total_amount"]),
}


def changed_rows(tables: dict[str, DataFrame], removed: DataFrame) -> dict[str, DataFrame]:
    """The orders and lines that ``removed`` (``table_name``, ``row_key``) names."""
    return {t: tables[t].join(removed.where(F.col("table_name") == t).select(F.col("row_key").alias(KEYS[t])), KEYS[t], "left_semi")
            for t in ("shop_orders", "shop_order_details")}


def summarised(lines: DataFrame, orders: DataFrame, tables: dict[str, DataFrame], sign: int = 1) -> dict[str, DataFrame]:
    """The summaries of some ``lines`` and ``orders``, looked up in ``tables``; with ``sign`` -1, to take off.

    The sales are joined and written once, and each summary reads the columns it needs."""
    customers = tables["shop_customers"].select("customer_id", "name")
    sales = (lines.join(tables["shop_orders"].select("order_id", "customer_id", "order_date", "total_amount"), "order_id")
             .join(customers.withColumnRenamed("name", "customer_name"), "customer_id")
             .join(tables["shop_products"].select("product_id", "product_name"), "product_id")
             .select("customer_name", "product_id", "product_name", month_start(F.col("order_date")).alias("month"),
                     "quantity", "subtotal", "total_amount"))
    sales = written(sales, new_run_dir(lines.sparkSession, "sales"), "sales")
    spend = orders.join(customers, "customer_id")

    def totals(name: str) -> DataFrame:
        keys, values = SUMMARIES[name]
        sums: list[Column] = [(F.count("*") * sign).alias("rows")]
        for value in values:
            sums += [(F.sum(value).cast("decimal(30,2)") * sign).cast("decimal(30,2)").alias(value),
                     (F.count(value) * sign).alias(f"{value}_n")]
        return (spend if name == "spend" else sales).groupBy(*keys).agg(*sums)

    return {name: totals(name) for name in SUMMARIES}


def refreshed(stored: dict[str, DataFrame], *changes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``stored`` summaries with the summaries of added and removed rows taken in."""

    def merged(name: str) -> DataFrame:
        keys, values = SUMMARIES[name]
        rows = reduce(DataFrame.unionByName, [change[name] for change in changes], stored[name])
        sums = [F.sum("rows").alias("rows")]
        for value in values:
            sums += [F.sum(value).cast("decimal(30,2)").alias(value), F.sum(f"{value}_n").alias(f"{value}_n")]
        return rows.groupBy(*keys).agg(*sums).where("rows <> 0")

    return {name: merged(name) for name in SUMMARIES}


def _total(value: str, kind: str | DataType) -> Column:
    return F.when(F.col(f"{value}_n") > 0, F.col(value)).cast(kind)


def customer_purchase_report(summaries: dict[str, DataFrame]) -> DataFrame:
    named = summaries["purchases"].where("customer_name is not null and product_name is not null")
    return named.select(
        "customer_name", "product_name", _total("quantity", "bigint").alias("quantity"),
        _total("subtotal", MONEY_SUM).alias("subtotal"), _total("total_amount", MONEY_SUM).alias("grand_total"))


def best_selling_products(summaries: dict[str, DataFrame], k: int = 1) -> DataFrame:
    units = summaries["units"].withColumn("total_quantity_sold", _total("quantity", "bigint"))
    return units.orderBy(F.desc_nulls_first("total_quantity_sold"), "product_id").limit(k).select("product_name", "total_quantity_sold")


def top_customers(summaries: dict[str, DataFrame], k: int = 3) -> DataFrame:
    spend = summaries["spend"].withColumn("total_purchase", _total("total_amount", MONEY_SUM))
    return spend.orderBy(F.desc_nulls_first("total_purchase"), "customer_id").limit(k).select("name", "customer_id", "total_purchase")


def trailing_revenue_pivot(summaries: dict[str, DataFrame], as_of: dt.date = dt.date(2025, 2, 15)) -> DataFrame:
    """Line revenue per product name in the six calendar months ending with that of ``as_of``."""
    back = F.lit(as_of.year * 12 + as_of.month) - F.year("month") * 12 - F.month("month")
    cells = [F.coalesce(F.sum(F.when(back == 6 - k, F.col("subtotal"))), F.lit(0)).cast(MONEY_SUM).alias(
        f"month_{k}" if k < 6 else "current_month") for k in range(1, 7)]
    return summaries["revenue"].where((back >= 0) & (back < 6)).groupBy("product_name").agg(*cells)


REPORTS = {
    "customer_purchase_report": customer_purchase_report,
    "best_selling_products": best_selling_products,
    "top_customers": top_customers,
    "trailing_revenue_pivot": trailing_revenue_pivot,
}
