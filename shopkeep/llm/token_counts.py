"""Token counts of whole texts, kept in a cache that only grows by new texts.

The cache is a table of (tokenizer digest, text digest, count). Counting joins the texts'
digests to it, encodes one copy of every text it does not hold yet, and appends the new
counts. Copies of a text, and texts counted by an earlier run, cost no encoding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.storage import committed_table
from shopkeep.llm.tokenizer import read_tokenizer, shared_encoder
from shopkeep.session import ship_package

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Texts are encoded whole, without begin, end or added special tokens. White-space runs
    are never folded: a NULL text counts as empty, and an empty text has 0 tokens. Repeated
    rows each get a row; an empty table gives no rows. Other columns are ignored. The cache
    at ``cache_path`` is made when missing; it must lie where all executors can reach it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, content = read_tokenizer(tokenizer_path)
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("digest"))

    digests = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    known = committed_table(spark, cache_path, CACHE_SCHEMA).where(F.col("tokenizer") == version)
    misses = (digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .join(known.select("digest"), "digest", "left_anti"))
    # The id picks one copy of each missing text; the digest tells apart rows that share an id.
    same = texts["doc_id"].eqNullSafe(misses["doc_id"]) & (texts["digest"] == misses["digest"])
    chosen = texts.join(misses, same, "left_semi")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(kind, content)
        for batch in batches:
            counts = [len(encoder.encode(t)) // 4 for t in batch["text"]]
            yield pd.DataFrame({"tokenizer": version, "digest": batch["digest"], "n_tokens": counts})

    encoded = chosen.select("digest", "text").mapInPandas(encode, CACHE_SCHEMA)
    encoded.dropDuplicates(["digest"]).write.mode("append").parquet(cache_path)

    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
