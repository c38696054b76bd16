"""Greedy allocation of limited stock to units served in a fixed order.

A unit (an order request, or one order line) asks for quantities of one or more
products. Units are served one at a time in ``order_cols`` order; a unit is accepted
when every one of its rows fits the stock left by the units accepted before it, and an
accepted unit takes its quantities from stock. A rejected unit takes nothing, so a later,
smaller unit can still be accepted: a single running sum over all demand would be wrong.

The serial rule is evaluated in parallel rounds:

1. Products whose total demand fits their stock never refuse anything. Rows on them are
   set aside, and units with no other rows are accepted at once.
2. One task serves the earliest stretch of units, about ``STRETCH`` rows, one after another.
   All units before it are decided, so the stock it starts from is exact. A stretch holds at
   least one part in ``STRETCHES`` of the contested rows, so that a large batch takes no more
   rounds; the rows pass through the task without being held there.
3. For each remaining (contested) row, per product in serving order, ``lo`` is the demand
   of units already accepted before it and ``hi`` adds the demand of undecided units
   before it. A unit with a row where ``lo + q > stock`` is rejected; a unit whose rows
   all have ``hi + q <= stock`` is accepted. Once a stretch has used up a product, this
   refuses the rest of its demand, however far behind.
4. Decided rows leave the state, which shrinks each round, until no unit is undecided. The
   per-product sums use ``running_sum``, which splits a best-selling product across tasks.

Every round's tables, which carry its decisions, are written to ``state_dir``, each by one
Spark job whose commit marks it finished, so a stopped run resumes where it stopped and
never applies a decision twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.functions.scan import running_sum
from shopkeep.session import ship_package
from shopkeep.sources.durable import committed

STRETCH = 100_000
STRETCHES = 8


def serve(order_cols: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Decide the units of one sorted stretch one after another. Rows accepted before (status ``A``)
    take their quantities, too."""

    def decided(rows: pa.Table, units: list[tuple], taken: dict[int, int]) -> Iterator[pa.RecordBatch]:
        products, wanted, left, status = (rows[c].to_pylist() for c in ("product_id", "q", "_left", "_status"))
        at = 0
        while at < len(units):
            end = at + 1
            while end < len(units) and units[end] == units[at]:
                end += 1
            unit = range(at, end)
            if status[at] == "A" or all(taken.get(products[i], 0) + wanted[i] <= left[i] for i in unit):
                for i in unit:
                    taken[products[i]] = taken.get(products[i], 0) + wanted[i]
                    status[i] = "A"
            else:
                status[at:end] = ["R"] * len(unit)
            at = end
        yield from rows.drop_columns(["_left", "_status"]).append_column("_status", pa.array(status, pa.string())).to_batches()

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: dict[int, int] = {}
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*waiting, batch])
            units = list(zip(*(rows[c].to_pylist() for c in order_cols)))
            # The last unit may go on in the next batch.
            whole = units.index(units[-1])
            yield from decided(rows[:whole], units[:whole], taken)
            waiting = rows[whole:].to_batches()
        if waiting:
            rows = pa.Table.from_batches(waiting)
            yield from decided(rows, list(zip(*(rows[c].to_pylist() for c in order_cols))), taken)

    return decide


def stretch_end(state: DataFrame, first_order: str, length: int) -> int | None:
    """Where the earliest ``length`` undecided rows end, about; None when all are decided."""
    undecided = state.where(F.col("_status") == "U")
    n = undecided.count()
    if not n:
        return None
    return undecided.agg(F.percentile_approx(first_order, F.lit(min(1.0, length / n)), F.lit(100_000))).first()[0]


def allocate_in_order(rows: DataFrame, unit_cols: Sequence[str], order_cols: Sequence[str],
                      state_dir: str, single_row_units: bool = False) -> DataFrame:
    """Decide every unit of ``rows``.

    ``rows`` has the ``unit_cols``, the ``order_cols`` (equal on all rows of a unit and
    ordering the units uniquely), ``product_id``, ``q`` (non-negative demand) and ``stock``
    (the product's opening stock). At most one row per (unit, product). Returns one row
    per unit: ``unit_cols`` and ``accepted``. ``single_row_units`` says every unit has one
    row, which spares the per-unit window.
    """
    spark: SparkSession = rows.sparkSession
    unit_cols, order_cols = list(unit_cols), list(order_cols)
    keep = list(dict.fromkeys(unit_cols + order_cols + ["product_id", "q", "stock"]))
    rows = rows.select(*keep)

    start = f"{state_dir}/start"
    if not committed(spark, start):
        totals = rows.groupBy("product_id").agg(F.sum("q").alias("_total"), F.first("stock").alias("_stock"))
        # Written first: a join to rows just grouped by product could not be split for a best-seller.
        totals.where(F.col("_total") > F.col("_stock")).select("product_id", F.lit(True).alias("_hot")).write.mode(
            "overwrite").parquet(f"{state_dir}/contested")
        contested = spark.read.schema("product_id bigint, _hot boolean").parquet(f"{state_dir}/contested")
        tagged = rows.join(contested, "product_id", "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))
        if not single_row_units:
            tagged = tagged.withColumn("_unit_hot", F.max("_hot").over(Window.partitionBy(*unit_cols)))
        else:
            tagged = tagged.withColumn("_unit_hot", F.col("_hot"))
        tagged.select(*keep, "_hot", "_unit_hot", F.lit("U").alias("_status"),
                      F.lit(0).cast("bigint").alias("_acc")).write.mode("overwrite").parquet(start)
    # Units with no row on a contested product are accepted outright.
    decided = [spark.read.parquet(start).where(~F.col("_unit_hot")).select(*unit_cols, F.lit(True).alias("accepted"))
               .distinct()]

    def settled(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("_status") != "U").select(*unit_cols, (F.col("_status") == "A").alias("accepted")).distinct()

    first_order = order_cols[0]
    columns = [*keep, "_acc", "_status"]
    state = spark.read.parquet(start).where(F.col("_hot")).select(*columns)
    length = max(STRETCH, state.count() // STRETCHES)
    k = 0
    while True:
        k += 1
        served_path, state_path = f"{state_dir}/round_{k}/served", f"{state_dir}/round_{k}/state"
        if not committed(spark, served_path):
            end = stretch_end(state, first_order, length)
            if end is None:
                break
            ship_package(spark)
            stretch = state.where(F.col(first_order) <= end).select(
                *keep, (F.col("stock") - F.col("_acc")).alias("_left"), F.lit(0).cast("bigint").alias("_acc"),
                (F.col("_status") == "U").alias("_new"), "_status")
            ordered = stretch.repartition(1).sortWithinPartitions(*order_cols)
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stretch.drop("_left").schema)
            ordered.mapInArrow(serve(order_cols), schema).write.mode("overwrite").parquet(served_path)
        served = spark.read.parquet(served_path)
        decided.append(settled(served.where(F.col("_new"))))
        # Read from the written stretch, so that a resumed run goes on behind the same row.
        rest = state.where(F.col(first_order) > served.agg(F.max(first_order)).first()[0])
        if not committed(spark, state_path):
            if rest.where(F.col("_status") == "U").isEmpty():
                break
            # Accepted rows stay until the rows after them have learnt their demand.
            rows = served.where(F.col("_status") == "A").select(*columns).unionByName(rest)
            summed = running_sum(rows, ["product_id"], order_cols, {
                "_inc": F.when(F.col("_status") == "A", F.col("q")), "_pend": F.when(F.col("_status") == "U", F.col("q"))})
            live = summed.where(F.col("_status") == "U")
            lo = F.col("_acc") + F.col("_inc")
            hi = lo + F.col("_pend")
            row_rej, row_ok = lo + F.col("q") > F.col("stock"), hi + F.col("q") <= F.col("stock")
            if not single_row_units:
                unit = Window.partitionBy(*unit_cols)
                row_rej, row_ok = F.max(row_rej).over(unit), F.min(row_ok).over(unit)
            judged = live.select(*keep, lo.alias("_acc"), row_rej.alias("_rej"), row_ok.alias("_ok"))
            status = F.when(F.col("_rej"), F.lit("R")).when(F.col("_ok"), F.lit("A")).otherwise(F.lit("U"))
            judged.withColumn("_status", status).select(*columns).write.mode("overwrite").parquet(state_path)
        judged = spark.read.parquet(state_path)
        decided.append(settled(judged))
        # Rejected rows leave at once.
        state = judged.where(F.col("_status") != "R")

    return reduce(lambda a, b: a.unionByName(b), decided)
