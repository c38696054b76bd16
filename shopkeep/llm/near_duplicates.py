"""Near-duplicate documents: linked when their word shingles overlap enough, then grouped.

1. Every text becomes its shingle set and SetSketch registers. Texts with equal sets are one
   node from here on, so exact copies cost nothing further.
2. Bands of registers put similar nodes into common buckets. At the least similarity that
   counts as a link, two nodes share no bucket once in about 300,000 pairs at 0.8 and once in
   50 million at 0.85.
3. The best-connected node of a bucket is its hub. Hubs are checked against the members that the
   registers' joint likelihood does not rule out. Most members of a large group join it here.
4. Where members of one hub are still in different groups, those outside the hub's group are
   checked against all members, in blocks of bounded size that return no more links than it
   takes to join their nodes.

Links are always confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.functions.components import connected_components
from shopkeep.llm.shingles import REGISTERS, Shingler, joint_similarity, mixed, sketch
from shopkeep.llm.storage import work_dir, written
from shopkeep.session import ship_package

BAND = 4
BLOCK_SHINGLES = 200_000
COLUMN_STEP = 8_192
DOUBT = 6.0


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every left with every right set, as a product of 0/1 matrices over
    the shingles that both sides know."""
    left_all, right_all = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(left_all, right_all)
    sizes = np.zeros((len(left), len(right)), np.float32)

    def placed(values: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        known = np.isin(values, shared)
        columns = np.searchsorted(shared, values[known])
        order = np.argsort(columns, kind="stable")
        return owners[known][order], columns[order]

    (left_rows, left_columns), (right_rows, right_columns) = placed(left_all, left), placed(right_all, right)
    for at in range(0, len(shared), COLUMN_STEP):
        parts = []
        for rows, columns, sets in ((left_rows, left_columns, left), (right_rows, right_columns, right)):
            cut = slice(*np.searchsorted(columns, [at, at + COLUMN_STEP]))
            part = np.zeros((len(sets), min(COLUMN_STEP, len(shared) - at)), np.float32)
            part[rows[cut], columns[cut] - at] = 1
            parts.append(part)
        sizes += parts[0] @ parts[1].T
    return sizes


def spanning(rows: np.ndarray, columns: np.ndarray) -> list[int]:
    """Positions of the links that join something new when taken in order."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for i, (a, b) in enumerate(zip(rows.tolist(), columns.tolist())):
        a, b = root(a), root(b)
        if a != b:
            parent[a] = b
            kept.append(i)
    return kept


def confirm_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """For one block pair: links with 100 * intersection >= percent * union, as many as it takes to
    join the linked nodes."""

    def confirm(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        sets = [np.frombuffer(v.as_py(), "<u8") for v in cell["shingles"]]
        asks = cell["is_left"].to_numpy(zero_copy_only=False).astype(bool)
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(left) or not len(right):
            return pa.table({"a": nodes[:0], "b": nodes[:0]})
        common = overlaps([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(s) for s in sets])
        union = sizes[left][:, None] + sizes[right][None, :] - common
        rows, columns = np.nonzero(100 * common >= percent * union)
        a, b = nodes[left][rows], nodes[right][columns]
        kept = spanning(a, b)
        return pa.table({"a": a[kept], "b": b[kept]})

    return confirm


def block_links(left: DataFrame, right: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between the ``left`` and ``right`` nodes of each ``hub``. Both sides are dealt
    into blocks of about 200,000 shingles, and every pair of blocks is one unit of work."""

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(name))

    counts = blocks(left, "lefts").join(blocks(right, "rights"), "hub")

    def dealt(side: DataFrame, own: str, other: str, is_left: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(own[:-1])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        return side.join(counts, "hub").select("hub", "node", mine, every, F.lit(is_left).alias("is_left"))

    cells = dealt(left, "lefts", "rights", True).unionByName(dealt(right, "rights", "lefts", False))
    return (cells.join(shingles, "node").groupBy("hub", "left", "right")
            .applyInArrow(confirm_links(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, carried: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` (the smallest id that
    can be reached over links, its own included) and ``kept`` (whether that is its own id).

    Shingles are the distinct runs of ``words`` words of the whole text, or all its words when
    there are fewer. Two texts are linked when 100 * shared >= ``percent`` * all their shingles.
    A NULL text, or one without words, has no shingles and no links. Rows that share an id are
    judged by their own texts; a row with a NULL id is never the smallest and is not kept unless
    all ids of its group are NULL. Columns named in ``carried`` are passed on; others are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-duplicates")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for text in batch["_text"]:
                found = shingler(text.as_py())
                sizes.append(len(found))
                nodes.append(set_id(found) if len(found) else None)
                sketches.append(sketch(found).tobytes() if len(found) else None)
            columns = [*[batch[c] for c in kept_columns], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                       pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept_columns, "n_shingles", "node", "registers"])

    kept_columns = ["doc_id", *carried]
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("_text")
    source = docs.select(F.col("doc_id").cast("long"), *carried, body)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    rows = written(source.mapInArrow(describe, f"{schema}, n_shingles long, node long, registers binary"), folder, "rows")

    nodes = written(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("registers").alias("registers")),
        folder, "nodes")
    members = star_members(nodes, folder)
    shingles = written(full_sets(docs, members, nodes, words), folder, "shingles")
    sized = nodes.select("node", "n_shingles")

    close = members.where("node <> hub").join(nodes, "node").join(
        nodes.select(F.col("node").alias("hub"), F.col("n_shingles").alias("hub_size"), F.col("registers").alias("hub_registers")),
        "hub")
    margin = DOUBT * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    likely = close.where(similarity("registers", "hub_registers", "n_shingles", "hub_size") >= percent / 100 - margin)
    likely = written(likely.select("hub", "node", "n_shingles"), folder, "likely")
    hubs = likely.select("hub").distinct().select("hub", F.col("hub").alias("node")).join(sized, "node")
    first = written(block_links(hubs, likely, shingles, percent), folder, "hub-links")
    groups = connected_components(first, f"{folder}/first")

    # Hubs whose members are not yet in one group. A hub with a single member is settled.
    labelled = (members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).join(sized, "node"))
    of_hub = F.max(F.when(F.col("node") == F.col("hub"), F.col("component"))).alias("hub_component")
    apart = labelled.groupBy("hub").agg(of_hub, F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count("*").alias("size")).where("low <> high and size > 2")
    opened = written(labelled.join(apart.select("hub", "hub_component"), "hub"), folder, "open")
    outside = opened.where("component <> hub_component").select("hub", "node", "n_shingles")
    second = block_links(outside, opened.where("node <> hub").select("hub", "node", "n_shingles"), shingles, percent)
    links = first.unionByName(written(second, folder, "other-links"))
    groups = connected_components(links, f"{folder}/second")

    grouped = groups.join(nodes.select("node", "doc_id"), "node")
    least = written(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")), folder, "least")
    of_node = (nodes.select("node", "doc_id").join(groups, "node", "left").join(least, "component", "left")
               .select("node", F.coalesce("component_id", "doc_id").alias("component_id")))
    result = rows.drop("registers").join(written(of_node, folder, "components"), "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", *carried, "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingle hashes."""
    # Summed as arrays, where 64-bit values wrap around silently.
    return int(mixed(np.add.reduce(mixed(shingles), keepdims=True)).astype(np.int64)[0])


@F.pandas_udf(T.DoubleType())
def similarity(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    """The registers' joint estimate for pairs of nodes."""
    stacked = [np.stack([np.frombuffer(v, "<u2") for v in side]) if len(side) else np.zeros((0, REGISTERS)) for side in (a, b)]
    return pd.Series(joint_similarity(*stacked, size_a.to_numpy(float), size_b.to_numpy(float)))


def star_members(nodes: DataFrame, folder: str) -> DataFrame:
    """``hub`` and ``node`` for all nodes that share a bucket with another node; a hub is its own
    member. The hub of a bucket is the member that meets most others over all its buckets."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                        lambda i: F.xxhash64(i, F.substring("registers", i * 2 * BAND + 1, F.lit(2 * BAND))))
    entries = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = written(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), folder, "buckets")
    entries = written(entries.join(shared, "bucket"), folder, "entries")
    met = entries.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = written(entries.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("hub")),
                   folder, "hubs")
    return written(entries.join(hubs, "bucket").select("hub", "node").distinct(), folder, "members")


def full_sets(docs: DataFrame, members: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` of all members, from one document that stands for each node."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for text, nodes_of_id in zip(batch["text"], batch["nodes"].to_pylist()):
                found = shingler(text.as_py())
                if len(found) and (name := set_id(found)) in nodes_of_id:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name], pa.int64()), pa.array([found.tobytes()], pa.binary())], names=["node", "shingles"])

    wanted = (nodes.join(members.select("node").distinct(), "node", "left_semi").groupBy("doc_id")
              .agg(F.collect_set("node").alias("nodes")))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    chosen = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id"))).select("text", "nodes")
    # Repeated rows of one document give the same set twice.
    return chosen.mapInArrow(shingle, "node long, shingles binary").dropDuplicates(["node"])
