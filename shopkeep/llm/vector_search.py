"""Exact top-k search by inner product with a three-phase uniform threshold.

An inner product is the sum of the products over slices of the dimensions. Phase one takes, in
every block of candidates, the best of each slice's list and scores these fully; over all blocks
the k-th best of them is a safe cutoff for a query, since the true k-th best cannot be lower.
Phase two hands each query's cutoff to all blocks: a candidate that reaches it must reach an even
share of it in at least one slice, so all others are left out unseen. Phase three scores the
collected entries exactly.

Queries and candidates meet in a grid of blocks of bounded size, each block pair in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.llm.storage import work_dir, written
from shopkeep.session import ship_package

QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 65_536
SLICES = 4
STEP_QUERIES = 128
STEP_CANDIDATES = 8_192
LONG = np.iinfo(np.int64)


def exact(vectors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sets in a number type whose inner products are exact: doubles while every sum stays
    under 2^53, else Python's integers."""
    largest = [max(abs(int(v.max(initial=0))), abs(int(v.min(initial=0)))) for v in (vectors, others)]
    kind = np.float64 if largest[0] * largest[1] * max(1, vectors.shape[1]) < 1 << 53 else object
    return vectors.astype(kind), others.astype(kind)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, cutoffs: np.ndarray | None, block: np.ndarray,
                  block_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, candidate position, score) of at most ``k`` candidates for each query, best
    first, ties to the smaller id. Without ``cutoffs`` (phase one) only the heads of the slices'
    lists are scored; with them (phases two and three) the result is exact from the cutoff on.
    Candidates must be in ascending order of their ids."""
    parts = [slice(s[0], s[-1] + 1) for s in np.array_split(np.arange(queries.shape[1]), SLICES) if len(s)]
    products = np.stack([queries[:, p] @ block[:, p].T for p in parts]) if parts else np.zeros(
        (1, len(queries), len(block)))
    if cutoffs is None:
        head = min(k + 1, len(block))
        heads = np.argpartition(-products.astype(np.float64), head - 1, axis=2)[:, :, :head]
        chosen = np.zeros(products.shape[1:], bool)
        np.put_along_axis(chosen, heads.transpose(1, 0, 2).reshape(len(queries), -1), True, axis=1)
    else:
        lowest = products.min(axis=2)
        share = (cutoffs - lowest.sum(axis=0)) / len(products)
        # A small allowance covers the rounding of the shares; scores are compared exactly below.
        slack = 1 + np.abs(share.astype(np.float64)) * 1e-9
        chosen = (products >= (lowest + share - slack)[:, :, None]).any(axis=0)
    chosen &= query_ids[:, None] != block_ids[None, :]
    rows, columns = np.nonzero(chosen)
    scores = np.clip(products[:, rows, columns].sum(axis=0), LONG.min, LONG.max).astype(object).astype(np.int64)
    if cutoffs is not None:
        reached = scores >= cutoffs[rows]
        rows, columns, scores = rows[reached], columns[reached], scores[reached]
    order = np.lexsort((columns, ~scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    first = np.searchsorted(rows, rows)
    kept = np.arange(len(rows)) - first < k
    return rows[kept], columns[kept], scores[kept]


def cell_search(k: int, with_cutoffs: bool) -> Callable[[pa.Table], pa.Table]:
    """The search of one grid cell, in steps that bound the product matrices."""

    def search(cell: pa.Table) -> pa.Table:
        ids = cell["vec_id"].to_numpy()
        flat = cell["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = flat.reshape(len(ids), -1) if len(ids) and len(flat) else np.zeros((len(ids), 0), np.int64)
        asks = cell["is_query"].to_numpy(zero_copy_only=False).astype(bool)
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        queries, block = exact(vectors[asks], vectors[order])
        query_ids, block_ids = ids[asks], ids[order]
        cutoffs = cell["cutoff"].to_numpy(zero_copy_only=False)[asks] if with_cutoffs else None
        found = []
        for q in range(0, len(queries), STEP_QUERIES):
            for c in range(0, len(block), STEP_CANDIDATES):
                to = slice(q, q + STEP_QUERIES)
                rows, columns, scores = best_of_block(
                    queries[to], query_ids[to], None if cutoffs is None else cutoffs[to],
                    block[c:c + STEP_CANDIDATES], block_ids[c:c + STEP_CANDIDATES], k)
                found.append((query_ids[to][rows], block_ids[c:c + STEP_CANDIDATES][columns], scores))
        columns = [np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]).astype(np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every vector that meets ``is_query``, the ``k`` others with the highest inner product:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. Rows with a NULL id,
    vector or component take no part; vectors are compared only with vectors of their own length;
    of rows that share an id the smallest vector counts. A query with fewer than ``k`` candidates
    gets them all. Scores beyond 64 bits stop at the type's ends. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = (usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))
            .withColumn("is_query", F.coalesce(is_query, F.lit(False))))
    folder = work_dir(spark, "vector-search")
    rows = written(rows, folder, "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    query_blocks = max(1, math.ceil(asked / QUERY_BLOCK))
    blocks = max(math.ceil(total / CANDIDATE_BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def grid(queries: DataFrame) -> DataFrame:
        """Each query beside every block of candidates, each candidate beside every query block."""
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        asking = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
        candidates = rows.select(own.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("ask"),
                                 "vec_id", "vector", F.lit(False).alias("is_query"), F.lit(0).cast("long").alias("cutoff"))
        asks = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), asking.alias("ask"),
                              "vec_id", "vector", F.lit(True).alias("is_query"), "cutoff")
        return candidates.unionByName(asks).groupBy("block", "ask", F.size("vector").alias("length"))

    schema = "query_id long, vec_id long, score long"
    queries = rows.where("is_query").withColumn("cutoff", F.lit(LONG.min))
    heads = grid(queries).applyInArrow(cell_search(k, with_cutoffs=False), schema)
    ranked = F.sort_array(F.collect_list("score"), asc=False)
    cutoffs = heads.groupBy("query_id").agg(F.get(ranked, F.lit(k - 1)).alias("found"))
    informed = queries.drop("cutoff").join(cutoffs, queries["vec_id"] == cutoffs["query_id"], "left").withColumn(
        "cutoff", F.coalesce("found", F.lit(LONG.min)))
    entries = grid(informed).applyInArrow(cell_search(k, with_cutoffs=True), schema)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (entries.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down. Vectors that are NULL
    or hold a NULL or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))
