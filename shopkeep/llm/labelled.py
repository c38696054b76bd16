"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 8_000
SAMPLE_CHARS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS,
                    usable: Column | None = None) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents of up to 20,000 characters.

    Labelled ids are picked by hash, so the sample does not depend on the order of the rows;
    at most ``rows`` ids are sent to the scan of the texts. ``usable`` restricts the ids.
    Rows without id or label are skipped; of repeated labels for one id the highest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known if usable is None else known.where(usable)
    picked = (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    short = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    # Repeated document ids can make the join longer than the picked ids: the limit holds again.
    found = short.join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows)
    pairs = found.select("text", "label").collect()
    return [p.text for p in pairs], [p.label for p in pairs]
