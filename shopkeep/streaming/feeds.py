"""Streaming jobs over the order, order-line, signup and request feeds.

``run_available`` drives a query over everything the source holds now
(``availableNow``) and waits for it; the same query definitions run unchanged with a
processing-time trigger on a live feed.

Sinks are idempotent per micro-batch: appends go to Spark's file sink, whose log commits
each batch once; running aggregates with few groups overwrite a small result table per batch,
those with many write the changed groups of each batch; the placement and signup streams write each batch's output under a folder named
by its batch id, followed by a marker of its own, and skip a batch whose marker exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopkeep.functions.exprs import ntz
from shopkeep.operators import ingest, placement
from shopkeep.sources.durable import read_marker, write_marker
from shopkeep.sources.schema import MONEY_SUM


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over all data available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _overwrite_into(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Running order count and revenue per calendar day. A repeated delivery of an order
    (same order_id, hence the same row) counts once, however late it comes; late orders
    update their own day."""
    unique = orders.dropDuplicates(["order_id"])
    return (
        unique.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    )


def units_by_product(lines: DataFrame) -> DataFrame:
    """Running line count and units per product id; repeated deliveries count once."""
    unique = lines.dropDuplicates(["order_detail_id"])
    return (
        unique.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("units"))
    )


def run_running_aggregate(stream: DataFrame, out: str) -> None:
    """Keep a running aggregate in ``out``: every micro-batch rewrites the (small) result
    table from the query's state."""
    run_available(stream.writeStream.outputMode("complete").foreachBatch(_overwrite_into(f"{out}/result")),
                  f"{out}/_checkpoint")


def run_changed_groups(stream: DataFrame, out: str) -> None:
    """Keep a running aggregate with many groups below ``out``: every micro-batch writes the groups that
    it changed, under its number, so a repeated batch replaces its own rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")

    run_available(stream.writeStream.outputMode("update").foreachBatch(write), f"{out}/_checkpoint")


def latest_groups(spark: SparkSession, out: str, key: str) -> DataFrame:
    """The groups of ``run_changed_groups`` as the last batch that changed each of them left it."""
    changes = spark.read.parquet(f"{out}/changes")
    values = F.struct(*[c for c in changes.columns if c != "batch"])
    return changes.groupBy(key).agg(F.max_by(values, "batch").alias("_last")).select("_last.*")


def run_order_dedupe(orders: DataFrame, out: str) -> None:
    """Pass orders through, dropping repeated deliveries of an order row. The seen
    order ids live in the query's state store; the file sink commits each batch once."""
    run_available(
        orders.dropDuplicates(["order_id"]).writeStream.format("parquet").option("path", f"{out}/result"),
        f"{out}/_checkpoint")


_EPOCH = dt.datetime(1970, 1, 1)


def _as_instant(ntz_col: F.Column) -> F.Column:
    """The wall-clock time of a timestamp without zone read as UTC, as a timestamp:
    event-time watermarks need that type. Zone-free both ways, so the session's zone
    never shifts an hour."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(_EPOCH), ntz_col))


def _as_wall_clock(instant: F.Column) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz(_EPOCH))


def hourly_revenue_with_lateness(orders: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Hourly order count and revenue. Orders more than ``lateness`` behind the latest
    order date seen are dropped, which lets Spark close hours and free their state."""
    watermarked = orders.where(F.col("order_date").isNotNull()).withColumn(
        "_ts", _as_instant(F.col("order_date"))).withWatermark("_ts", lateness)
    unique = watermarked.dropDuplicatesWithinWatermark(["order_id"])
    return (
        unique.groupBy(F.window("_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
        .select(_as_wall_clock(F.col("w.start")).alias("window_start"),
                _as_wall_clock(F.col("w.end")).alias("window_end"), "n_orders", "revenue")
    )


def run_hourly_revenue(orders: DataFrame, out: str, now: dt.datetime) -> None:
    """Write closed hours to ``out/result``. Orders dated after ``now`` go to ``out/future``: one
    of them would move the watermark past all orders that come after it."""
    future = F.col("order_date") > ntz(now)
    run_available(orders.where(future).writeStream.format("parquet").option("path", f"{out}/future"),
                  f"{out}/_future_checkpoint")
    run_available(
        hourly_revenue_with_lateness(orders.where(~future)).writeStream.outputMode("append").format("parquet")
        .option("path", f"{out}/result"), f"{out}/_checkpoint")


def _batch_path(out: str, name: str, batch_id: int) -> str:
    return f"{out}/{name}/batch={batch_id}"


def _finished(spark: SparkSession, out: str, batch_id: int) -> dict | None:
    """What a finished batch carries forward. Each batch has its own marker, written once."""
    return read_marker(spark, f"{out}/finished/{batch_id}")


def _previous(spark: SparkSession, out: str, batch_id: int) -> tuple[int, dict] | None:
    """The last finished batch before this one; usually the one just before."""
    for earlier in range(batch_id - 1, -1, -1):
        carried = _finished(spark, out, earlier)
        if carried is not None:
            return earlier, carried
    return None


def _outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/outcomes").drop("batch")


def run_signup_ingest(signups: DataFrame, customers: DataFrame, out: str, now: dt.datetime,
                      after: int | None = None) -> None:
    """Insert signups batch by batch. Emails of customers inserted by earlier batches
    count as taken, and ids continue after the last id issued (``after`` at the start, by
    default the highest id), which each batch's marker carries forward."""
    spark = signups.sparkSession
    first = ingest.max_id(customers, "customer_id") if after is None else after

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _finished(spark, out, batch_id) is not None:
            return
        existing, last = customers.select("customer_id", "email"), first
        previous = _previous(spark, out, batch_id)
        if previous:
            earlier = spark.read.parquet(f"{out}/customers").where(F.col("batch") <= previous[0])
            existing = existing.unionByName(earlier.select("customer_id", "email"))
            last = previous[1]["last_customer_id"]
        outcomes, new_customers = ingest.ingest_signups(batch, existing, now, after=last)
        outcomes.write.mode("overwrite").parquet(_batch_path(out, "outcomes", batch_id))
        new_customers.write.mode("overwrite").parquet(_batch_path(out, "customers", batch_id))
        issued = spark.read.parquet(_batch_path(out, "outcomes", batch_id)).agg(F.max("customer_id")).first()[0]
        write_marker(spark, f"{out}/finished/{batch_id}", {"last_customer_id": last if issued is None else int(issued)})

    run_available(signups.writeStream.foreachBatch(handle), f"{out}/_checkpoint")


def signup_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return _outcomes(spark, out)


def run_placement(requests: DataFrame, customers: DataFrame, products: DataFrame, max_order_id: int,
                  max_line_id: int, out: str, now: dt.datetime) -> None:
    """Place requests all-or-nothing as they arrive. Each finished batch writes the
    products' stock left after it and records the last order and line ids it used, so
    the next batch starts from one products-sized table and two numbers, however long
    the stream has run."""
    spark = requests.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _finished(spark, out, batch_id) is not None:
            return
        prods, next_order, next_line = products, max_order_id, max_line_id
        previous = _previous(spark, out, batch_id)
        if previous:
            prods = spark.read.schema(products.schema).parquet(_batch_path(out, "products", previous[0]))
            next_order, next_line = previous[1]["last_order_id"], previous[1]["last_line_id"]
        result = placement.place(batch, customers, prods, mode="complete", max_order_id=next_order,
                                 max_line_id=next_line, now=now, state_dir=f"{out}/allocation/{batch_id}")
        for name, rows in {"outcomes": result.outcomes.select("request_id", "status", "order_id", "total_amount"),
                           "lines": result.lines, "headers": result.headers,
                           "products": placement.stock_after(prods, result.used)}.items():
            rows.write.mode("overwrite").parquet(_batch_path(out, name, batch_id))
        last_order = spark.read.parquet(_batch_path(out, "outcomes", batch_id)).agg(F.max("order_id")).first()[0]
        last_line = spark.read.parquet(_batch_path(out, "lines", batch_id)).agg(F.max("order_detail_id")).first()[0]
        write_marker(spark, f"{out}/finished/{batch_id}", {
            "last_order_id": next_order if last_order is None else int(last_order),
            "last_line_id": next_line if last_line is None else int(last_line)})

    run_available(requests.writeStream.foreachBatch(handle), f"{out}/_checkpoint")


def placement_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return _outcomes(spark, out)


def run_placement_any_order(requests: DataFrame, customers: DataFrame, products: DataFrame, max_order_id: int,
                            max_line_id: int, out: str, now: dt.datetime) -> None:
    """Place requests all-or-nothing when a later batch may bring smaller request ids.

    A request's outcome depends on smaller ids only. So a batch keeps what was decided below its
    smallest id and places everything from there on again, with the stock and ids that the kept
    part leaves; the rows of the latest batch that placed a request count (``current_rows``).
    A batch that continues after the largest id starts from the stock the last batch wrote and
    reads no history, so the work repeated is that of the ids overtaken."""
    spark = requests.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _finished(spark, out, batch_id) is not None:
            return
        batch.write.mode("overwrite").parquet(_batch_path(out, "requests", batch_id))
        arrived = spark.read.schema(batch.schema).parquet(_batch_path(out, "requests", batch_id))
        first, last = arrived.agg(F.min("request_id"), F.max("request_id")).first()
        if first is None:
            return
        prods, ids = products, {"request": last, "order": max_order_id, "line": max_line_id}
        previous = _previous(spark, out, batch_id)
        if previous and first > previous[1]["request"]:
            prods = spark.read.schema(products.schema).parquet(_batch_path(out, "products", previous[0]))
            ids = previous[1] | {"request": last}
        elif previous:
            kept = current_rows(spark, out, "lines", previous[0]).where(F.col("request_id") < first)
            prods = placement.stock_after(products, kept.groupBy("product_id").agg(
                F.sum("quantity").cast("bigint").alias("used")))
            order, line = kept.agg(F.max("order_id"), F.max("order_detail_id")).first()
            ids = {"request": max(last, previous[1]["request"]), "order": order or max_order_id, "line": line or max_line_id}
            seen = spark.read.parquet(f"{out}/requests").where(F.col("batch") <= batch_id)
            arrived = seen.where(F.col("request_id") >= first).select(*batch.columns)
        result = placement.place(arrived, customers, prods, mode="complete", max_order_id=ids["order"],
                                 max_line_id=ids["line"], now=now, state_dir=f"{out}/allocation/{batch_id}")
        owner = result.outcomes.where(F.col("order_id").isNotNull()).select("request_id", "order_id")
        for name, rows in {"outcomes": result.outcomes.select("request_id", "status", "order_id", "total_amount"),
                           "lines": result.lines, "headers": result.headers.join(owner, "order_id"),
                           "products": placement.stock_after(prods, result.used)}.items():
            rows.write.mode("overwrite").parquet(_batch_path(out, name, batch_id))
        for kind, table, key in (("order", "outcomes", "order_id"), ("line", "lines", "order_detail_id")):
            issued = spark.read.parquet(_batch_path(out, table, batch_id)).agg(F.max(key)).first()[0]
            ids[kind] = ids[kind] if issued is None else int(issued)
        write_marker(spark, f"{out}/finished/{batch_id}", ids)

    run_available(requests.writeStream.foreachBatch(handle), f"{out}/_checkpoint")


def current_rows(spark: SparkSession, out: str, name: str, upto: int | None = None) -> DataFrame:
    """The ``outcomes``, ``headers`` or ``lines`` that count after batch ``upto`` (by default the
    last): of every request, those of the latest batch that placed it."""
    def batches(table: str) -> DataFrame:
        rows = spark.read.parquet(f"{out}/{table}")
        return rows if upto is None else rows.where(F.col("batch") <= upto)

    latest = batches("outcomes").groupBy("request_id").agg(F.max("batch").alias("batch"))
    return batches(name).join(latest, ["request_id", "batch"], "left_semi").drop("batch")


# DuckDB statements of what the streams hold once the whole input has arrived.
DAILY_REVENUE_STREAM_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS n_orders,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL GROUP BY 1
"""

UNITS_BY_PRODUCT_STREAM_SQL = """
SELECT product_id, COUNT(*) AS n_lines, CAST(SUM(quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM shop_order_details) WHERE product_id IS NOT NULL GROUP BY 1
"""

ORDER_DEDUPE_STREAM_SQL = "SELECT DISTINCT * FROM shop_orders"
