"""Ordered scans that stay balanced when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a
hot key (one trade customer, one best-selling product) becomes one huge sort. The helpers
here range-partition on the full sort key instead, so a hot key is split across many
tasks, compute the scan inside each partition, and repair the partition boundaries with a
table of at most one row per partition, a size bounded by the partition count and
therefore safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.session import checkpoint_root

_PART = "_scan_part"


def _ranged(df: DataFrame, sort_cols: Sequence[str], num_parts: int | None) -> DataFrame:
    """Range-partition and sort on ``sort_cols``, tag each row with its partition index,
    and checkpoint the result.

    Range bounds come from a sample taken when the exchange runs, and a second plan over
    the same input may sample different bounds. Both the local scan and the boundary
    table must see the same partitions, so the partitioned rows are written once to the
    shared checkpoint folder; this also cuts the lineage, so a lost executor recomputes
    nothing upstream. Without ``num_parts`` adaptive execution sizes the partitions from
    the data; the index is read in the task that writes the checkpoint, so it always
    names the partition the checkpoint holds.
    """
    checkpoint_root(df.sparkSession)
    parted = df.repartitionByRange(int(num_parts), *sort_cols) if num_parts else df.repartitionByRange(*sort_cols)
    ranged = parted.sortWithinPartitions(*sort_cols).withColumn(_PART, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def dense_sequence(df: DataFrame, order_cols: Sequence[str], out: str = "seq",
                   num_parts: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in the order ``order_cols``.

    ``order_cols`` must order the rows uniquely. Equivalent to a global ``row_number()``
    but without funnelling all rows through one task: rows are range-partitioned,
    numbered inside each partition, and shifted by the row counts of earlier partitions.
    """
    ranged = _ranged(df, order_cols, num_parts).withColumn(
        "_scan_mid", F.monotonically_increasing_id())
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_scan_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_scan_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_scan_offset"),
    )
    local = F.col("_scan_mid") - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(out, F.col("_scan_offset") + local + 1)
        .drop(_PART, "_scan_mid", "_scan_offset")
    )


def neighbors(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
              values: Sequence[str], prev_prefix: str = "prev_", next_prefix: str | None = "next_",
              num_parts: int | None = None) -> DataFrame:
    """Per key, the values of the previous and next row in ``order_cols`` order.

    Adds ``prev_<v>`` (and ``next_<v>`` unless ``next_prefix`` is None) for every
    ``v`` in ``values``; NULL on a key's first (last) row. ``(keys, order_cols)`` must be
    unique. The neighbour is found by numbering all rows in key order and joining each
    row to the rows numbered one less and one more, an equi-join on a unique number that
    no hot key can skew.
    """
    keys, order_cols, values = list(keys), list(order_cols), list(values)
    seq = dense_sequence(df, keys + order_cols, out="_nb_seq", num_parts=num_parts)
    payload = [F.col(k).alias(f"_nb_k_{k}") for k in keys] + [F.col(v).alias(f"_nb_v_{v}") for v in values]
    same_key = [F.col(k).eqNullSafe(F.col(f"_nb_k_{k}")) for k in keys]

    def attach(base: DataFrame, shift: int, prefix: str) -> DataFrame:
        other = seq.select((F.col("_nb_seq") + shift).alias("_nb_seq"), *payload)
        joined = base.join(other, "_nb_seq", "left")
        cond = F.lit(True)
        for c in same_key:
            cond = cond & c
        for v in values:
            joined = joined.withColumn(f"{prefix}{v}", F.when(cond, F.col(f"_nb_v_{v}")))
        return joined.drop(*[f"_nb_k_{k}" for k in keys], *[f"_nb_v_{v}" for v in values])

    out = attach(seq, 1, prev_prefix)
    if next_prefix is not None:
        out = attach(out, -1, next_prefix)
    return out.drop("_nb_seq")


def running_sum(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                values: dict[str, Column], num_parts: int | None = None) -> DataFrame:
    """Exclusive running sums per key: for each ``name -> expr`` in ``values``, add
    ``name`` = sum of ``expr`` over the earlier rows of the same key in ``order_cols``
    order (0 on a key's first row). Expressions must be integral; NULL counts as 0.

    ``(keys, order_cols)`` must be unique. Rows are range-partitioned on the full sort
    key, summed per partition and key in a window that no hot key can outgrow, and the few
    keys that continue from an earlier partition get that partition's carried total added.
    """
    keys, order_cols = list(keys), list(order_cols)
    names = list(values)
    in_cols = [f"_rs_in_{n}" for n in names]
    staged = df.select("*", *[F.coalesce(e.cast("bigint"), F.lit(0)).alias(c) for c, e in zip(in_cols, values.values())])
    ranged = _ranged(staged, keys + order_cols, num_parts)
    before = Window.partitionBy(_PART, *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_rs_local_{n}")
                                 for c, n in zip(in_cols, names)])

    # Totals per (partition, key); only keys that also occur in an earlier partition need
    # an offset, and each partition has at most one such key (its first), so the offset
    # table has fewer rows than there are partitions.
    totals = ranged.groupBy(_PART, *keys).agg(*[F.sum(c).alias(c) for c in in_cols])
    # Window partitions group NULL keys together, as the local scan does.
    w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.select(
            F.col(_PART).alias("_rs_part"), *[F.col(k).alias(f"_rs_key_{k}") for k in keys],
            *[F.sum(c).over(w).alias(f"_rs_off_{n}") for c, n in zip(in_cols, names)])
        .where(F.col(f"_rs_off_{names[0]}").isNotNull())
    )
    cond = local[_PART] == offsets["_rs_part"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(offsets[f"_rs_key_{k}"])
    joined = local.join(F.broadcast(offsets), cond, "left")
    for n in names:
        joined = joined.withColumn(n, F.col(f"_rs_local_{n}") + F.coalesce(F.col(f"_rs_off_{n}"), F.lit(0)))
    helper = ["_rs_part", *[f"_rs_key_{k}" for k in keys], *[f"_rs_local_{n}" for n in names],
              *[f"_rs_off_{n}" for n in names]]
    return joined.drop(_PART, *in_cols, *helper)
