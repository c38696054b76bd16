"""Readers for the store tables and feeds, always with their declared schema."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from shopkeep.sources.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no sampling pass).

    ``root`` is a folder of ``<name>.parquet`` tables or a store version written by
    ``shopkeep.sources.store``, whose manifest lists the folders of each table."""
    from shopkeep.sources.store import table_paths

    return spark.read.schema(SCHEMAS[name]).parquet(*table_paths(spark, root, name))


# Tables whose rows sharing a key are promised to be exact copies: distinct rows are
# then one row per key, and de-duplicating on the key alone lets Spark prune the columns
# a job does not use before the shuffle.
COPIES_SHARE_KEY = {"shop_orders": "order_id", "shop_order_details": "order_detail_id"}
# Tables whose key is promised unique: every row is already distinct.
UNIQUE_KEY = {"shop_products", "order_requests", "customer_signups", "removal_requests"}


# Rows of a store table that one task groups or joins at a time: some 100 MB in memory.
ROWS_PER_TASK = 500_000


def clustered(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` over tasks of about ``ROWS_PER_TASK`` rows, however many it has
    (``rows``, by default counted, which for a table just read takes only the file footers).

    Adaptive execution merges partitions by their compressed bytes, and ids compress so well
    that a merged task would group millions of rows in memory. It keeps a stated number of
    partitions, so a large table gets one; a small table is left to it."""
    spark = df.sparkSession
    tasks = math.ceil((df.count() if rows is None else rows) / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # Fewer than the session's partitions would make a join shuffle the rows again.
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def read_distinct(spark: SparkSession, root: str, name: str, *cols: str) -> DataFrame:
    """Read a table as distinct rows (the feeds deliver some rows twice).

    With ``cols``, distinct rows of those columns. Uses the tables' promises: repeated
    keys of orders and order lines are exact copies, and products, requests, signups
    and removals never repeat a key.
    """
    df = read_table(spark, root, name)
    if not cols and name in UNIQUE_KEY:
        return df
    if name == "shop_order_details" and (not cols or {"order_id", "order_detail_id"} <= set(cols)):
        # Copies share order_detail_id and so also order_id. Clustering the
        # de-duplication by order_id leaves the lines hash-partitioned by order, which the
        # usual next step (a join or a sum per order) reuses instead of shuffling the
        # largest table a second time.
        df = clustered(df, "order_id").dropDuplicates(["order_id", "order_detail_id"])
        return df.select(*cols) if cols else df
    if name in COPIES_SHARE_KEY and (not cols or COPIES_SHARE_KEY[name] in cols):
        df = clustered(df, COPIES_SHARE_KEY[name]).dropDuplicates([COPIES_SHARE_KEY[name]])
        return df.select(*cols) if cols else df
    if cols:
        df = df.select(*cols)
    return df.distinct()


def drop_repeats(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated deliveries of a table's rows (a DataFrame read, filtered or pruned
    from table ``name``, still holding its key). Filtering first and de-duplicating
    after lets the filter reach the scan."""
    if name in COPIES_SHARE_KEY and COPIES_SHARE_KEY[name] in df.columns:
        return df.dropDuplicates([COPIES_SHARE_KEY[name]])
    if name in UNIQUE_KEY:
        return df
    return df.distinct()


def customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (customer_id, name) pairs: a customer delivered twice with two names
    yields two pairs, each joined on its own."""
    return read_distinct(spark, root, "shop_customers", "customer_id", "name")


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream: new files in the folder ``<root>/<name>.parquet``, or,
    when the table is a single file, new files named ``<name>.parquet`` in ``root``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
