"""The store's seed rows, with invented customer details.

Names keep the alphabetical order the expected reports rely on, and customer 4's email
keeps its double dot (still valid by the store pattern). Made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopkeep.sources.schema import CUSTOMERS, ORDER_LINES, ORDER_REQUESTS, ORDERS, PRODUCTS

REGISTERED = dt.datetime(2025, 2, 1, 9, 0)

CUSTOMER_ROWS = [
    (1, "Devon", "devon@example.com", "North", "2025550101", REGISTERED),
    (2, "Emery", "emery@example.com", "North", "2025550102", REGISTERED),
    (3, "Avery", "avery@example.com", "West", "2025550103", REGISTERED),
    (4, "Casey", "casey@example..com", "North", "2025550104", REGISTERED),
    (5, "Blake", "blake@example.com", "East", "2025550105", REGISTERED),
]

PRODUCT_ROWS = [
    (1, "Laptop", "Electronics", Decimal("9999.90"), 10),
    (2, "Smartphone", "Electronics", Decimal("6999.90"), 25),
    (3, "Desk Chair", "Furniture", Decimal("1499.90"), 30),
    (4, "Bluetooth Headphones", "Accessories", Decimal("1999.90"), 15),
    (5, "Coffee Maker", "Appliances", Decimal("899.90"), 20),
]

ORDER_ROWS = [
    (1, 1, dt.datetime(2025, 2, 7, 10, 0), Decimal("16999.80")),
    (2, 2, dt.datetime(2025, 2, 8, 11, 30), Decimal("2999.80")),
    (3, 3, dt.datetime(2025, 2, 9, 14, 15), Decimal("899.90")),
    (4, 4, dt.datetime(2025, 2, 10, 15, 0), Decimal("11999.80")),
    (5, 5, dt.datetime(2025, 2, 11, 16, 45), Decimal("13999.80")),
]

LINE_ROWS = [
    (1, 1, 1, 1, Decimal("9999.90")),
    (2, 1, 2, 1, Decimal("6999.90")),
    (3, 2, 3, 2, Decimal("2999.80")),
    (4, 3, 5, 1, Decimal("899.90")),
    (5, 4, 1, 1, Decimal("9999.90")),
    (6, 4, 4, 1, Decimal("1999.90")),
    (7, 5, 2, 2, Decimal("13999.80")),
]


def seed(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "shop_customers": spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        "shop_products": spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
        "shop_orders": spark.createDataFrame(ORDER_ROWS, ORDERS),
        "shop_order_details": spark.createDataFrame(LINE_ROWS, ORDER_LINES),
    }


def requests(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Order requests (request_id, customer_id, product_ids, quantities)."""
    stamped = [r + (dt.datetime(2025, 7, 1),) for r in rows]
    return spark.createDataFrame(stamped, ORDER_REQUESTS)


def customer_names(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["shop_customers"].select("customer_id", "name").distinct()
