"""Passages that repeat across or within documents, found by a hash-compared suffix sort.

Every window of ``length`` bytes names its smallest seed: the stretch of half that length whose hash is
least. Equal windows name equal seeds, so windows need only be compared under the same seed.

1. Neighbouring windows with one seed form a site. Sites are dealt by seed. Of sites with equal
   bytes the first one stays and the others are repeated; a seed with one kind of site is settled.
2. Where kinds differ, their texts are fetched and the windows' suffixes are sorted (``suffixes``).
   Windows that agree over the whole length with an earlier one are repeated.
3. Everything that a repeated window covers is cut from the texts.

A seed that very many different sites share, such as a common line within ever other surroundings,
would fill one task. Its windows are dealt one by one, by their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.shingles import mixed
from shopkeep.llm.storage import work_dir, written
from shopkeep.llm.suffixes import PrefixHashes, repeats
from shopkeep.session import ship_package

PIECE = 1 << 20
PLACE_BITS = np.uint64((1 << 22) - 1)
BLOCK_BYTES = 4 << 20
HELD_SITES = 300_000
BLOCK_WINDOWS = 250_000
CROWD = 64
LAST = np.iinfo(np.int64).max

OPEN, REPEATED, CROWDED, MARK = range(4)
SITE = pa.schema([("seed", pa.int64()), ("doc", pa.int64()), ("text_key", pa.int64()),
                  ("start", pa.int32()), ("n", pa.int32()), ("ahead", pa.int32()), ("state", pa.int8())])
SITE_SQL = "seed long, doc long, text_key long, start int, n int, ahead int, state byte"
# Sites on their way to the blocks, in few and narrow columns: all texts have about one for every 25 bytes.
PACKED = pa.schema([("block", pa.int32()), ("seed", pa.int64()), ("kind", pa.int32()), ("doc", pa.int64()),
                    ("text_key", pa.int64()), ("place", pa.int64())])
PACKED_SQL = "block int, seed long, kind int, doc long, text_key long, place long"
SIZE_BITS = 14
COLUMNS = ("seed", "kind", "doc", "text_key", "start", "n", "ahead", "state")
EXCERPT_SQL = "seed long, doc long, text_key long, start int, n int, ahead int, excerpt binary"


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of ``width``."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def sites(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Seed, kind, start, number of windows and distance from the start to the seed of every site in texts
    that stand one after another in ``data`` and end at ``ends``."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes = PrefixHashes(data)
    half = length // 2
    # The place in the lower bits tells which seed was least, and lets the first of equal ones win.
    grams = mixed(hashes.every(half))
    least = least_of(grams & ~PLACE_BITS | np.arange(len(grams), dtype=np.uint64), length - half + 1) & PLACE_BITS
    text_end = np.repeat(ends, np.diff(np.r_[0, ends]))
    inside = np.flatnonzero(np.arange(len(least)) + length <= text_end[:len(least)])
    seeds = least[inside].astype(np.int64)
    first = np.flatnonzero(np.r_[True, (seeds[1:] != seeds[:-1]) | (np.diff(inside) > 1)])[:len(inside)]
    n = np.diff(np.r_[first, len(inside)])
    start = inside[first]
    kind = mixed(hashes.stretch(start, n + length - 1) + n.astype(np.uint64))
    return grams[seeds[first]].astype(np.int64), kind.astype(np.int32), start, n, seeds[first] - start


def pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts put together to about ``PIECE`` bytes, as (data, ends, text number, offset in the text). Longer
    texts are cut into pieces that share the bytes of the windows between them."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), PIECE):
            part = text[at:at + PIECE + length - 1]
            if parts and size + len(part) > 2 * PIECE:
                yield together(parts)
                parts, size = [], 0
            parts.append((part, number, at))
            size += len(part)
    if parts:
        yield together(parts)


def together(parts: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, numbers, offsets = zip(*parts)
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data]), np.array(numbers), np.array(offsets)


def settled(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Sites in the order of seed, kind and place, those after the first of a kind marked as repeated. A
    place that is listed twice counts once."""
    order = np.lexsort([rows[c] for c in ("start", "text_key", "doc", "kind", "seed")])
    rows = {name: column[order] for name, column in rows.items()}
    changed = {c: np.r_[True, rows[c][1:] != rows[c][:-1]][:len(order)] for c in ("seed", "kind", "doc", "text_key", "start")}
    rows["new_seed"] = changed["seed"]
    rows["new_kind"] = changed["seed"] | changed["kind"]
    rows["state"] = np.where(rows["new_kind"], rows["state"], REPEATED).astype(np.int8)
    listed = np.logical_or.reduce(list(changed.values()))
    return {name: column[listed] for name, column in rows.items()}


def kinds_by_seed(rows: dict[str, np.ndarray]) -> np.ndarray:
    """For each of the settled rows, how many kinds its seed has."""
    number = np.cumsum(rows["new_seed"]) - 1
    return np.bincount(number, weights=rows["new_kind"], minlength=1)[number] if len(number) else number


def table(rows: dict[str, np.ndarray]) -> pa.Table:
    return pa.table({f.name: pa.array(rows[f.name].astype(f.type.to_pandas_dtype()), f.type) for f in SITE}, SITE)


def packed(rows: dict[str, np.ndarray], blocks: int) -> pa.Table:
    """Sites with the block that settles them. What is settled already goes where its place falls."""
    done = np.isin(rows["state"], [REPEATED, CROWDED])
    key = np.where(done, mixed((rows["doc"] + rows["start"]).astype(np.uint64)), rows["seed"].astype(np.uint64))
    place = rows["start"].astype(np.int64)
    for name, bits in (("n", SIZE_BITS), ("ahead", SIZE_BITS), ("state", 2)):
        place = place << bits | rows[name]
    columns = rows | {"block": key % np.uint64(blocks), "place": place}
    return pa.table({f.name: pa.array(columns[f.name].astype(f.type.to_pandas_dtype()), f.type) for f in PACKED}, PACKED)


def unpacked(block: pa.Table) -> dict[str, np.ndarray]:
    rows = {name: block[name].to_numpy() for name in PACKED.names}
    place = rows.pop("place")
    for name, bits in (("state", 2), ("ahead", SIZE_BITS), ("n", SIZE_BITS)):
        rows[name] = place & (1 << bits) - 1
        place = place >> bits
    return {name: (rows | {"start": place})[name] for name in COLUMNS}


def find_sites(length: int, blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All sites of texts. Sites that repeat an earlier one of those at hand, and those of seeds
    with a crowd of kinds, are settled here, so that no seed sends many rows to one task."""

    def settled_here(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*found)]
        rows = settled(dict(zip(COLUMNS, [*columns, np.zeros(len(columns[0]), np.int8)])) | {"order": np.arange(len(columns[0]))})
        crowd = kinds_by_seed(rows) > CROWD
        marks = {name: column[crowd & rows["new_seed"]] for name, column in rows.items()}
        marks["state"] = np.full(len(marks["seed"]), MARK, np.int8)
        rows["state"] = np.where(crowd & (rows["state"] == OPEN), CROWDED, rows["state"]).astype(np.int8)
        # Back in the order of the texts, where neighbours share most of their bytes.
        order = np.argsort(rows["order"])
        yield from packed({name: column[order] for name, column in rows.items()}, blocks).to_batches()
        yield from packed(marks, blocks).to_batches()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, text_key = batch["doc"].to_numpy(), batch["text_key"].to_numpy()
            found, held = [], 0
            for data, ends, numbers, offsets in pieces(batch["body"].to_pylist(), length):
                seed, kind, start, n, ahead = sites(data, ends, length)
                part = np.searchsorted(ends, start, side="right")
                of = numbers[part]
                found.append((seed, kind, doc[of], text_key[of], start - np.r_[0, ends][part] + offsets[part], n, ahead))
                held += len(seed)
                if held > HELD_SITES:
                    yield from settled_here(found)
                    found, held = [], 0
            if found:
                yield from settled_here(found)

    return find


def settle(block: pa.Table) -> pa.Table:
    """The sites of one block of seeds that are repeated or must be compared further."""
    rows = unpacked(block)
    done = np.isin(rows["state"], [REPEATED, CROWDED])
    marked = rows["seed"][rows["state"] == MARK]
    judged = settled({name: column[rows["state"] == OPEN] for name, column in rows.items()})
    crowded = np.isin(judged["seed"], marked)
    judged["state"] = np.where(crowded & (judged["state"] == OPEN), CROWDED, judged["state"]).astype(np.int8)
    wanted = (judged["state"] != OPEN) | (kinds_by_seed(judged) > 1)
    found = {name: np.concatenate([column[done], judged[name][wanted]]) for name, column in rows.items()}
    # Only what is compared further needs its seed; without hashes, the many repeated sites take little space.
    found["seed"] = np.where(found["state"] == REPEATED, 0, found["seed"])
    order = np.lexsort((found["start"], found["doc"]))
    return table({name: column[order] for name, column in found.items()})


def fetch_excerpts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts of sites. Sites of crowded seeds fall into single windows, under their own hashes;
    windows that repeat an earlier one of the batch are returned without text."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, windows = [], []
            for doc, key, body, found in zip(*(batch[c].to_pylist() for c in ("doc", "text_key", "body", "sites"))):
                crowded = np.array([s["start"] + i for s in found if s["state"] == CROWDED for i in range(s["n"])], np.int64)
                if len(crowded):
                    low = int(crowded.min())
                    hashes = PrefixHashes(np.frombuffer(body, np.uint8)[low:int(crowded.max()) + length])
                    windows += [(seed, doc, key, start, body[start:start + length]) for seed, start in zip(
                        mixed(hashes.stretch(crowded - low, length)).astype(np.int64).tolist(), crowded.tolist())]
                rows += [(s["seed"], doc, key, s["start"], s["n"], s["ahead"], body[s["start"]:s["start"] + s["n"] + length - 1])
                         for s in found if s["state"] == OPEN]
            first: dict[bytes, tuple] = {}
            for seed, *place, window in sorted(windows, key=lambda w: w[1:4]):
                if first.setdefault(window, place) != place:
                    rows.append((seed, *place, 1, 0, None))
            windows = {(*place, window): seed for seed, *place, window in windows if first[window] == place}
            rows += [(seed, *place, 1, 0, window) for (*place, window), seed in windows.items()]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["seed", "doc", "text_key", "start", "n", "ahead", "excerpt"])

    return fetch


def compare_excerpts(length: int) -> Callable[[pa.Table], pa.Table]:
    """The repeated windows of one block of seeds, from sorting the suffixes of its sites."""

    def compare(block: pa.Table) -> pa.Table:
        columns = {c: block[c].to_numpy() for c in ("seed", "doc", "text_key", "start", "n", "ahead")}
        order = np.lexsort([columns[c] for c in ("start", "text_key", "doc", "seed")])
        # A text that is listed twice stands for one document.
        again = np.logical_and.reduce([columns[c][order][1:] == columns[c][order][:-1] for c in ("seed", "doc", "text_key", "start")])
        order = order[np.r_[True, ~again]]
        columns = {name: column[order] for name, column in columns.items()}
        texts = block["excerpt"].take(pa.array(order)).to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        site = np.repeat(np.arange(len(texts)), columns["n"])
        offset = np.arange(len(site)) - np.repeat(np.cumsum(columns["n"]) - columns["n"], columns["n"])
        begins = np.cumsum([0, *map(len, texts)])[:-1]
        # Equal windows lie equally far before their seed.
        ahead = columns["ahead"][site] - offset
        by_group = np.lexsort((ahead, columns["seed"][site]))
        new = np.r_[True, (np.diff(ahead[by_group]) != 0) | (np.diff(columns["seed"][site][by_group]) != 0)][:len(site)]
        found = np.sort(by_group[repeats(data, (begins[site] + offset)[by_group], np.cumsum(new), length)])
        # Neighbouring windows of a site in one row.
        first = np.flatnonzero(np.r_[True, (np.diff(found) > 1) | (np.diff(site[found]) > 0)])[:len(found)]
        of = site[found[first]]
        return pa.table({"doc": columns["doc"][of], "text_key": columns["text_key"][of],
                         "start": pa.array(columns["start"][of] + offset[found[first]], pa.int32()),
                         "n": pa.array(np.diff(np.r_[first, len(found)]), pa.int32())})

    return compare


def cut_texts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_spans, kept = [], []
            for body, found in zip(batch["body"].to_pylist(), batch["found"].to_pylist()):
                spans: list[list[int]] = []
                for start, end in sorted((w["start"], w["start"] + w["n"] + length - 1) for w in found or []):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(edge for span in spans for edge in span), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                all_spans.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(b) for b in batch["body"].to_pylist()], pa.int64()),
                 pa.array(all_spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    return cut


def dealt(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int").alias("block")


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_bytes`` of its UTF-8 text, the ``spans`` (``start``, ``end``) of
    bytes that lie in a string of ``length`` bytes which also starts earlier, and the ``kept`` bytes.

    Earlier means in a document with a smaller id or before in the same text. Strings never cross
    documents and are judged on the texts as given. A NULL text counts as empty. Rows equal in id and text
    are one document; other rows that share an id are ordered by a hash of their texts, and NULL ids come
    last. Other columns are ignored.
    """
    if not 2 <= length < 1 << SIZE_BITS:
        raise ValueError(f"length must be from 2 to {(1 << SIZE_BITS) - 1}")
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "repeated-passages")
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                        F.xxhash64(body).alias("text_key"), body.alias("body"))
    keys = ["doc", "text_key"]

    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = texts.select(*keys, "body").mapInArrow(find_sites(length, n_bytes // BLOCK_BYTES + 1), PACKED_SQL)
    judged = written(found.groupBy("block").applyInArrow(settle, SITE_SQL), folder, "sites")

    site = F.struct("seed", "start", "n", "ahead", "state")
    compared = judged.where(F.col("state") != REPEATED).groupBy(*keys).agg(F.collect_list(site).alias("sites"))
    excerpts = written(texts.select(*keys, "body").join(compared, keys).mapInArrow(
        fetch_excerpts(length), EXCERPT_SQL), folder, "excerpts")
    open_ = excerpts.where("excerpt is not null")
    windows = open_.agg(F.sum("n")).first()[0] or 0
    place = "doc long, text_key long, start int, n int"
    sorted_out = open_.groupBy(dealt(F.col("seed"), windows // BLOCK_WINDOWS + 1)).applyInArrow(compare_excerpts(length), place)

    columns = [*keys, "start", "n"]
    repeated = (judged.where(F.col("state") == REPEATED).select(columns)
                .unionByName(excerpts.where("excerpt is null").select(columns)).unionByName(sorted_out))
    by_text = written(repeated.groupBy(*keys).agg(F.collect_list(F.struct("start", "n")).alias("found")), folder, "repeated")
    return texts.join(by_text, keys, "left").select("doc_id", "body", "found").mapInArrow(
        cut_texts(length), "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
