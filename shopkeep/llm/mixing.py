"""Interleaving the documents of several sources so that every stretch keeps the target weights.

Each source's documents are dealt, in random order, into blocks, and the mix places one block
after another. As in proportionate-fair scheduling, the n-th block of a source with weight w may
start no earlier than n / w and must end by (n + 1) / w; always taking the released block with the
earliest deadline keeps every source within one block of its share at any point of the mix.

Weights are whole parts of a period far longer than any mix, so that rounding them never adds up to
a block. The blocks are planned on one machine, a few microseconds each; documents look up the place
of their block. When a source runs out, the others go on with their weights scaled up; no document
is dropped or repeated.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.scan import dense_sequence
from shopkeep.llm.storage import work_dir, written

PERIOD = 1 << 60
BLOCK_DOCS = 8


def whole_parts(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Weights as whole numbers of at least 1 that add up to ``period``, by largest remainder."""
    total = sum(map(Fraction, weights.values()))
    free = period - len(weights)
    exact = {s: free * Fraction(w) / total for s, w in weights.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(weights, key=lambda s: (int(exact[s]) - exact[s], str(s)))
    for source in by_rest[:period - sum(parts.values())]:
        parts[source] += 1
    return parts


def fair_period(parts: Mapping[str | None, int], blocks: Mapping[str | None, int] | None = None) -> dict[str | None, array]:
    """The slots of each source: earliest deadline first among released blocks. They cover one
    period, or end where the first source has placed its number of ``blocks``."""
    period = sum(parts.values())
    names = sorted(parts, key=str)
    shares = [parts[s] for s in names]
    ends = [parts[s] if blocks is None else blocks[s] for s in names]
    slots = [array("q") for _ in names]
    waiting = [(0, i) for i in range(len(names))]  # release and source of each source's next block
    ready: list[tuple[int, int]] = []  # deadline and source
    slot = 0
    while slot < period:
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[i]) + 1) * period // shares[i]), i))
        i = heapq.heappop(ready)[1]
        slots[i].append(slot)
        slot += 1
        if len(slots[i]) < ends[i]:
            heapq.heappush(waiting, (len(slots[i]) * period // shares[i], i))
        elif blocks is not None:
            break
    return dict(zip(names, slots))


def plan_mix(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> dict[str | None, np.ndarray]:
    """The slot of every block of each source, for the given block counts."""
    left = {s: n for s, n in blocks.items() if n}
    planned: dict[str | None, list[np.ndarray]] = {s: [] for s in left}
    start = 0
    while left:
        slots = fair_period(whole_parts({s: weights[s] for s in left}, PERIOD), left)
        for source, found in slots.items():
            planned[source].append(np.frombuffer(found, np.int64) + start)
            left[source] -= len(found)
            if not left[source]:
                del left[source]
        start += sum(map(len, slots.values()))
    return {s: np.concatenate(found) for s, found in planned.items()}


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, flatten: float = 0.5,
                block_docs: int = BLOCK_DOCS, carried: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``source``): its ``slot`` (block number in the mix) and
    ``position``; ascending positions give the mix.

    ``weights`` holds the target weight of every source, above 0; by default it is the source's number of
    documents to the power ``flatten``, which lifts small sources. Sources are the names that the
    weights are set for, few enough to plan with on one machine. A NULL source is a source of its
    own; repeated rows each get a place; an empty table gives no rows. A source's last block may
    be short, so positions can have gaps. Columns named in ``carried`` are passed on.
    """
    order = F.xxhash64(F.lit("mix"), "doc_id", *carried)
    rows = docs.select("doc_id", "source", *carried).withColumn("_order", order)
    numbered = written(dense_sequence(rows, ["source", "_order", "doc_id"], out="_place"),
                       work_dir(docs.sparkSession, "mixing"), "numbered")
    sizes = {r.source: (r.first, r.n) for r in
             numbered.groupBy("source").agg(F.min("_place").alias("first"), F.count("*").alias("n")).collect()}
    chosen = {s: n ** flatten for s, (_, n) in sizes.items()} if weights is None else weights
    spark = docs.sparkSession
    plan = plan_mix({s: -(-n // block_docs) for s, (_, n) in sizes.items()}, chosen)
    slots = spark.createDataFrame(pa.table({
        "block_first": np.concatenate([np.full(len(found), sizes[s][0], np.int64) for s, found in plan.items()] or [np.empty(0, np.int64)]),
        "block": np.concatenate([np.arange(len(found)) for found in plan.values()] or [np.empty(0, np.int64)]),
        "slot": np.concatenate([*plan.values()] or [np.empty(0, np.int64)])}))
    firsts = spark.createDataFrame([(s, first) for s, (first, _) in sizes.items()], "first_source string, first long")
    # One row for each source.
    placed = numbered.join(F.broadcast(firsts), F.col("source").eqNullSafe(F.col("first_source")))
    index = F.col("_place") - F.col("first")
    placed = placed.withColumn("_index", index).withColumn("_block", F.floor(index / block_docs))
    placed = placed.join(slots, (placed["first"] == slots["block_first"]) & (placed["_block"] == slots["block"]))
    return placed.select("doc_id", "source", *[placed[c] for c in carried], slots["slot"],
                         (slots["slot"] * block_docs + F.col("_index") % block_docs).alias("position"))
