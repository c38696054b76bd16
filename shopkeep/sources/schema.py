"""Declared schemas and rules of the store tables and feeds.

Keys are 64-bit, money is DECIMAL(10,2) and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Sums of money keep two decimals and widen to 20 digits, enough for any store total.
MONEY_SUM = T.DecimalType(20, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("registration_date", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("stock", T.IntegerType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("total_amount", MONEY),
])

ORDER_LINES = T.StructType([
    T.StructField("order_detail_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("subtotal", MONEY),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_ids", T.ArrayType(T.LongType())),
    T.StructField("quantities", T.ArrayType(T.IntegerType())),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

CUSTOMER_SIGNUPS = T.StructType([
    T.StructField("signup_seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
])

REMOVAL_REQUESTS = T.StructType([
    T.StructField("removal_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

# Table name -> declared schema, as stored under a store root.
SCHEMAS = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "shop_order_details": ORDER_LINES,
    "order_requests": ORDER_REQUESTS,
    "customer_signups": CUSTOMER_SIGNUPS,
    "removal_requests": REMOVAL_REQUESTS,
}

STORE_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_details")

# Each store table's key: its first column.
KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "shop_order_details": "order_detail_id",
}

# Columns that may not be null (non-key columns; keys are checked as primary keys).
REQUIRED = {
    "shop_customers": ("name", "email"),
    "shop_products": ("product_name", "price", "stock"),
    "shop_orders": ("customer_id",),
    "shop_order_details": ("order_id", "product_id", "quantity"),
}

# Declared text lengths in characters: VARCHAR(n) columns of the store.
TEXT_LIMITS = {
    "shop_customers": (("name", 100), ("email", 100), ("phone", 15)),
    "shop_products": (("product_name", 100), ("category", 50)),
}

# Store patterns, anchored over the whole string (\z is the very end, so a trailing
# newline fails): phone is 10 to 15 ASCII digits; email is local part, '@', domain,
# a dot and two or more letters.
PHONE_PATTERN = r"^[0-9]{10,15}\z"
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_order_details", "order_id", "shop_orders", "order_id"),
    ("shop_order_details", "product_id", "shop_products", "product_id"),
)

# Largest absolute value DECIMAL(10,2) holds.
MONEY_LIMIT = "99999999.99"
