"""Token-id files: one compressed frame per document, random access by document.

Layout of a corpus folder, all written by Spark and therefore on any file system:

- ``dictionary``: the shared zstandard dictionary and its hash (one row);
- ``chunks``: neighbouring documents, one row for about 4 MB of frames: the document ids,
  their token counts, where each frame ends, the frames, the dictionary's hash, and the
  position of the first token within the part;
- ``parts``: the position of each part's first token in the corpus.

Short documents compress badly on their own; the dictionary, trained on serialized id
arrays, gives each of them the statistics of the corpus while every frame stays readable
alone. Ids are stored as 16-bit numbers when the vocabulary allows, else as 32-bit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.llm.tokenizer import PieceEncoder, read_tokenizer, shared_encoder
from shopkeep.session import ship_package

CHUNK_SCHEMA = ("part int, chunk int, start long, dictionary string, id_bytes int, first_doc long, last_doc long, "
                "doc_ids array<long>, token_counts array<long>, frame_ends array<long>, frames binary")
CHUNK_ARROW = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("dictionary", pa.string()),
    ("id_bytes", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("token_counts", pa.list_(pa.int64())), ("frame_ends", pa.list_(pa.int64())), ("frames", pa.binary())])
DOCUMENT_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
CHUNK_BYTES = 4_000_000
CHUNK_DOCS = 20_000
DICTIONARY_BYTES = 64_000
DICTIONARY_DOCS = 1_000
SLICE_CHARS = 16_000


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of the samples; their joined content when they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def sample_slices(texts: DataFrame) -> list[str]:
    """Slices of about ``DICTIONARY_DOCS`` different texts with low hashes, each from a place that its hash
    gives. The number of rows tells which hashes are low enough, so one pass finds them, and no more
    than these slices reach the driver, however many partitions there are."""
    share = min(1.0, DICTIONARY_DOCS / max(1, texts.count()))
    highest = min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)
    hashed = texts.select(F.xxhash64("text").alias("hash"), "text").where((F.col("hash") <= highest) & (F.col("text") != ""))
    places = F.greatest(F.length("text") - SLICE_CHARS + 1, F.lit(1))
    piece = F.substring("text", F.pmod("hash", places).cast("int") + 1, F.lit(SLICE_CHARS))
    found = hashed.select("hash", piece.alias("piece")).groupBy("hash").agg(F.min("piece").alias("piece"))
    return [r.piece for r in found.orderBy("hash").collect()]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                      order_cols: Sequence[str] = ("doc_id",)) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) into a new corpus folder.

    Documents are stored in the order of ``order_cols`` (ties by text), each closed by
    ``end_id``. A NULL or empty text is stored as the end id alone; repeated rows are
    stored repeatedly; a NULL id comes first and is kept. Other columns are ignored. The
    dictionary is trained on slices of at most 16,000 characters of about 1,000 different texts,
    those with the lowest hashes; every document is encoded and stored whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, content = read_tokenizer(tokenizer_path)
    encoder = PieceEncoder(kind, content)
    id_type = "<u2" if encoder.vocabulary_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")

    serialized = [np.frombuffer(encoder.encode(piece), "<u4").astype(id_type).tobytes() for piece in sample_slices(docs.select(text))]
    dictionary = train_dictionary([s for s in serialized if s])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "dictionary string, content binary").coalesce(1).write.parquet(
        f"{folder}/dictionary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(kind, content)
        end = np.array([end_id], "<u4").tobytes()
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part = TaskContext.get().partitionId()
        chunk, start = 0, 0
        ids: list[int | None] = []
        counts: list[int] = []
        frames: list[bytes] = []
        size = 0

        def packed() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pylist([{
                "part": part, "chunk": chunk, "start": start, "dictionary": digest,
                "id_bytes": int(id_type[-1]), "first_doc": min(known, default=None),
                "last_doc": max(known, default=None), "doc_ids": ids, "token_counts": counts,
                "frame_ends": np.cumsum([len(f) for f in frames]).tolist(), "frames": b"".join(frames)}], CHUNK_ARROW)

        for batch in batches:
            for doc_id, doc in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = np.frombuffer(encoder.encode(doc.as_py()) + end, "<u4").astype(id_type)
                ids.append(doc_id)
                counts.append(len(tokens))
                frames.append(packer.compress(tokens.tobytes()))
                size += len(frames[-1])
                if size >= CHUNK_BYTES or len(ids) >= CHUNK_DOCS:
                    yield packed()
                    chunk, start, size = chunk + 1, start + sum(counts), 0
                    ids, counts, frames = [], [], []
        if ids:
            yield packed()

    order = [f"_order{i}" for i in range(len(order_cols))]
    ordered = (docs.select(*[F.col(c).alias(o) for c, o in zip(order_cols, order)], F.col("doc_id").cast("long"), text)
               .repartitionByRange(*order).sortWithinPartitions(*order, "text").select("doc_id", "text"))
    ordered.mapInArrow(encode, CHUNK_SCHEMA).write.parquet(f"{folder}/chunks")

    # One row for each written part: few enough for a single window.
    sizes = (spark.read.schema(CHUNK_SCHEMA).parquet(f"{folder}/chunks")
             .select("part", F.aggregate("token_counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """The documents of a corpus folder: ``doc_id``, ``start`` (tokens before the document)
    and ``ids`` (little-endian unsigned 32-bit, end id included).

    With ``doc_id``, only that document; chunks that cannot hold it are skipped, and only
    its own frame is decompressed. Raises ValueError when the dictionary is not the one that
    the chunks were written with.
    """
    ship_package(spark)
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{folder}/chunks")
    if doc_id is not None:
        chunks = chunks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    parts = spark.read.parquet(f"{folder}/parts")
    placed = chunks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("base"))
    digest, content = stored["dictionary"], bytes(stored["content"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            if chunk["dictionary"] != digest:
                raise ValueError("the chunks were written with another dictionary")
            start, begin, found = chunk["start"], 0, []
            for key, count, end in zip(chunk["doc_ids"], chunk["token_counts"], chunk["frame_ends"]):
                if doc_id is None or key == doc_id:
                    tokens = np.frombuffer(reader.decompress(chunk["frames"][begin:end]), f"<u{chunk['id_bytes']}")
                    found.append({"doc_id": key, "start": start, "ids": tokens.astype("<u4").tobytes()})
                start, begin = start + count, end
            for at in range(0, len(found), 1_000):
                yield pa.RecordBatch.from_pylist(found[at:at + 1_000], DOCUMENT_ARROW)

    return placed.drop("part", "chunk", "base", "first_doc", "last_doc").mapInArrow(
        decode, "doc_id long, start long, ids binary")


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document, read back from a corpus folder: ``doc_id``, ``start``, ``n_tokens`` and
    ``ids_crc32``, both with the end id."""
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
