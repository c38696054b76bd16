"""The corpus operators as jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm import (
    decontamination,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    repeated_passages,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
    vector_search,
)
from shopkeep.llm.storage import work_dir, written
from shopkeep.llm.tokenizer import default_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth vector."""
    vectors = vector_search.quantized(table(spark, root, "embeddings"))
    return vector_search.top_matches(vectors, F.col("vec_id") % 50 == 0, k=5)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    return mixing.mix_sources(table(spark, root, "documents"))


def quality_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and selection of every document."""
    rated = quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return rated.select("doc_id", "expected_grade", "p_wanted", "selected")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(
        table(spark, root, "documents"), os.path.join(default_folder(), "byte_bpe_50k.json"), folder)
    return token_files.document_digests(spark, folder)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, on three-word shingles at 85 percent."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), words=3, percent=85)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"), usable=~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, through a fresh cache."""
    return token_counts.count_tokens(
        table(spark, root, "documents"), os.path.join(default_folder(), "word_bpe_49k.json"),
        f"{work_dir(spark, 'token-counts')}/cache")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern matches, all spans."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Eight-part codes of all vectors, with their errors, also summed for each label."""
    vectors = vector_codes.scaled(table(spark, root, "embeddings").select("vec_id", "embedding", "label"), 4096)
    codes, books = vector_codes.encode_vectors(vectors)
    folder = work_dir(spark, "vector-code-errors")
    codes = written(codes, folder, "codes")
    by_label = written(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), folder, "labels")
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text when 100-byte strings that occur earlier are cut out."""
    cut = repeated_passages.cut_repeats(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
