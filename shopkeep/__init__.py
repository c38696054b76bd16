"""shopkeep: order analytics and order placement for an online store, on Apache Spark.

The library works on four store tables (customers, products, orders, order lines) and
three inbound feeds (order requests, customer signups, removal requests). Every job is a
Spark DataFrame plan: reports, data-quality checks, table maintenance, in-order placement
of orders against limited stock, streaming variants and approximate dashboards.

``shopkeep.jobs`` holds one function per job taking ``(spark, root)``, where ``root`` is a
folder holding the tables as ``<name>.parquet``.
"""

__all__ = ["jobs"]
