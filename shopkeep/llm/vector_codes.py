"""Product-quantisation codes of vectors, with codebooks trained by dual-tree Lloyd rounds.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry of its own
small codebook. A round of training needs, for every entry, the sum and number of the parts nearest to
it. Each block of vectors keeps a tree over each of its parts, with a box and a cached sum for every
node; the entries form a small tree, too. The least and greatest distances between two boxes rule out
most pairs of nodes. Where one entry is left, the whole node goes to it with its cached sum. Only
leaves that stay uncertain are compared vector by vector, in whole numbers, so all results are exact.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.storage import work_dir, written
from shopkeep.session import ship_package

LEAF = 24
# Squared distances of whole numbers below this fit 64 bits for parts of up to 512 components.
SMALL = 1 << 26
LONGEST = (1 << 63) - 1


def scaled(vectors: DataFrame, scale: int, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with every component of ``vector_col`` times ``scale``, rounded down. Rows whose vector
    is NULL or holds a NULL or non-finite component are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(finite).withColumn(
        vector_col, F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """``values`` as 64-bit numbers where their squares fit, else as Python's integers."""
    small = not values.size or max(abs(int(values.max())), abs(int(values.min()))) < SMALL
    return values.astype(np.int64 if small else object)


@dataclass
class BoxTree:
    """A binary tree over points; a node holds the points ``order[start:end]`` and their box."""
    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def box_tree(points: np.ndarray, leaf: int) -> BoxTree:
    """Halves the points along the widest side of their box until at most ``leaf`` are left. The
    children of a node are ``left`` and the next one; a leaf has -1 there."""
    order = np.arange(len(points))
    spans, left, lows, highs, sums = [(0, len(points))], [], [], [], []
    for start, end in spans:
        inside = points[order[start:end]]
        lows.append(inside.min(axis=0))
        highs.append(inside.max(axis=0))
        sums.append(inside.sum(axis=0))
        if end - start <= leaf:
            left.append(-1)
            continue
        widest = int(np.argmax(highs[-1] - lows[-1]))
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(inside[:, widest], middle)]
        left.append(len(spans))
        spans += [(start, start + middle), (start + middle, end)]
    start, end = np.array(spans).T
    return BoxTree(points, order, start, end, np.array(left), np.stack(lows), np.stack(highs), np.stack(sums))


def squared(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=-1)


def nearest_entries(parts: BoxTree, entries: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one part of a block of vectors: the nearest entry of each vector (ties to the first), and the
    sum and number of the parts that each entry got."""
    labels = np.empty(len(parts.points), np.int64)
    totals = np.zeros_like(entries.points)
    counts = np.zeros(len(entries.points), np.int64)
    nodes, groups = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(nodes):
        gap = np.maximum(np.maximum(parts.low[nodes] - entries.high[groups], entries.low[groups] - parts.high[nodes]), 0)
        reach = np.maximum(parts.high[nodes] - entries.low[groups], entries.high[groups] - parts.low[nodes])
        by_node = np.argsort(nodes, kind="stable")
        nodes, groups, least, most = nodes[by_node], groups[by_node], squared(gap)[by_node], squared(reach)[by_node]
        first = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
        bound = np.repeat(np.minimum.reduceat(most, first), np.diff(np.r_[first, len(nodes)]))
        kept = (least <= bound).astype(bool)
        nodes, groups = nodes[kept], groups[kept]

        single = entries.left[groups] < 0
        alone = np.bincount(nodes, minlength=len(parts.start))[nodes] == 1
        for node, group in zip(nodes[alone & single], groups[alone & single]):
            entry = entries.order[entries.start[group]]
            labels[parts.order[parts.start[node]:parts.end[node]]] = entry
            totals[entry] += parts.sums[node]
            counts[entry] += parts.end[node] - parts.start[node]
        nodes, groups, single = nodes[~(alone & single)], groups[~(alone & single)], single[~(alone & single)]

        # Leaves that no bound settles any more are compared in full.
        leaf = parts.left[nodes] < 0
        for node in np.unique(nodes[leaf]):
            inside = parts.order[parts.start[node]:parts.end[node]]
            points = parts.points[inside]
            found = np.argmin(squared(points[:, None, :] - entries.points[None, :, :]), axis=1)
            labels[inside] = found
            np.add.at(totals, found, points)
            np.add.at(counts, found, 1)
        nodes, groups, single = nodes[~leaf], groups[~leaf], single[~leaf]
        groups = np.concatenate([groups[single], entries.left[groups[~single]], entries.left[groups[~single]] + 1])
        nodes = np.concatenate([nodes[single], nodes[~single], nodes[~single]])
        nodes, groups = np.concatenate([parts.left[nodes], parts.left[nodes] + 1]), np.concatenate([groups, groups])
    return labels, totals, counts


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return whole_numbers(flat.reshape(len(column), -1))


def part_trees(batch: pa.RecordBatch, parts: int) -> list[BoxTree]:
    """A tree over each part of a block of vectors."""
    return [box_tree(points, LEAF) for points in np.split(matrix(batch["vector"]), parts, axis=1)]


def train_codebooks(rows: DataFrame, first: np.ndarray, parts: int, rounds: int, folder: str) -> list[np.ndarray]:
    """The codebook of each part after ``rounds`` rounds over all ``rows`` (``vector``). The trees of
    every block of vectors are written once and serve all rounds."""
    books = np.split(first, parts, axis=1)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(part_trees(batch, parts))], pa.binary())], names=["trees"])

    blocks = written(rows.select("vector").mapInArrow(plant, "trees binary"), folder, "trees")

    def sums_of(books: list[np.ndarray]) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees = [box_tree(book, 1) for book in books]
            totals, counts = [book.astype(object) * 0 for book in books], [np.zeros(len(first), np.int64) for _ in books]
            for block in (value for batch in batches for value in batch["trees"]):
                for part, tree in enumerate(pickle.loads(block.as_py())):
                    _, total, count = nearest_entries(tree, trees[part])
                    totals[part] += total
                    counts[part] += count
            found = [(part, entry, at, str(totals[part][entry][at]), int(counts[part][entry]))
                     for part in range(parts) for entry in np.flatnonzero(counts[part]).tolist() for at in range(books[part].shape[1])]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("part", "entry", "at", "total", "n"), row)) for row in found],
                pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("at", pa.int32()), ("total", pa.string()), ("n", pa.int64())]))

        return blocks.mapInArrow(add_up, "part int, entry int, at int, total string, n long").groupBy(
            "part", "entry", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))

    for _ in range(rounds):
        moved = [book.astype(object) for book in books]
        # One row for each component of the codebooks, however many vectors there are.
        for row in sums_of(books).collect():
            moved[row.part][row.entry][row.at] = int(row.total) // row.n
        books = [whole_numbers(book) for book in moved]
    return books


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                   vector_col: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` (``vec_id``, ``vector_col`` of whole numbers and any other columns) with the ``code`` (two
    hexadecimal digits for each part) and ``error`` (squared distance to the coded vector, or the largest
    long if that is less) in place of the vector, and the codebooks.

    Training starts from the vectors with the smallest ids and covers all rows; repeated rows count each
    time, rows that share an id start in the order of their vectors, and NULL ids come last. An entry is the
    mean of its parts, rounded down; an unused one stays. With fewer vectors than ``entries`` there are fewer
    entries. All vectors must have one length, a multiple of ``parts``; an empty table gives no rows and no
    codebooks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    others = [c for c in vectors.columns if c != vector_col]
    folder = work_dir(spark, "vector-codes")
    rows = written(vectors.select(F.struct(*others).alias("row"), F.col(vector_col).alias("vector")), folder, "vectors")
    start = rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector").limit(entries).select("vector").collect()
    lengths = {len(r.vector) for r in start} | {r[0] for r in rows.select(F.size("vector")).distinct().limit(2).collect()}
    if len(lengths) > 1 or any(n == 0 or n % parts for n in lengths):
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {sorted(lengths)}")
    first = whole_numbers(np.array([r.vector for r in start], object))
    books = train_codebooks(rows, first, parts, rounds, folder) if start else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [box_tree(book, 1) for book in books]
        for batch in batches:
            codes, errors = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), object)
            if len(batch):
                for part, tree in enumerate(part_trees(batch, parts)):
                    labels, _, _ = nearest_entries(tree, trees[part])
                    codes[:, part] = labels
                    errors += squared(tree.points - books[part][labels])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array([min(int(e), LONGEST) for e in errors], pa.int64())], names=["row", "code", "error"])

    coded = rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, code string, error long")
    return coded.select("row.*", "code", "error"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in the order of part, entry and place, as decimal numbers with commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
