"""From raw documents to token files: the corpus operators as one pipeline.

Low-quality documents go, one document of each near-duplicate group stays, documents that hold
benchmark passages go, the rest is put in the order of a balanced mix of sources, and the texts
are written as token files in that order. Every stage is written as Parquet before the next one
reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm import decontamination, mixing, near_duplicates, quality, token_files
from shopkeep.llm.storage import work_dir, written
from shopkeep.llm.tokenizer import default_folder


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the text; a row is known by its id and text, as ids may repeat."""
    return docs.withColumn("_text_key", F.xxhash64("text"))


def same_row(docs: DataFrame, other: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(other["doc_id"]) & (docs["_text_key"] == other["_text_key"])


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier rejects."""
    rated = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rated.where("selected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of repeated rows."""
    rows = keyed(docs)
    kept = near_duplicates.near_duplicates(rows, carried=["_text_key"]).where("kept").select("doc_id", "_text_key")
    return rows.join(kept, same_row(rows, kept), "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    rows = keyed(docs)
    leaks = decontamination.find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), carried=["_text_key"])
    return rows.join(leaks, same_row(rows, leaks), "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the mix; the rows of the written files keep it."""
    rows = keyed(docs)
    places = mixing.mix_sources(rows, carried=["_text_key"]).select("doc_id", "_text_key", "position")
    return rows.join(places, same_row(rows, places)).orderBy("position").select([rows[c] for c in docs.columns])


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of the rows in ``docs``' files and return the place, length
    and checksum of every document, read back from them."""
    folder = work_dir(spark, "corpus-tokens")
    ordered = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    token_files.write_token_files(
        ordered, os.path.join(default_folder(), "byte_bpe_50k.json"), folder, order_cols=["_file", "_row"])
    return token_files.document_digests(spark, folder)


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
