"""Training documents that hold passages of a benchmark, changed words included.

A spaced seed is a hash of five words within a run of nine; the other four may be anything. The
two masks below were chosen so that a passage of 15 words with any three of them replaced still
agrees with its original under at least one mask somewhere. Seeds of all documents are joined to
those of the benchmark, and around every hit the two texts are compared word by word.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.storage import work_dir, written

# Word positions that a seed reads, counted from its first word.
MASKS = ((0, 1, 2, 4, 8), (0, 1, 5, 7, 8))
SPAN = 9
LEAST_WORDS = 5
MARGIN = 10
AROUND = range(-MARGIN, SPAN + MARGIN)
PASS_SEEDS = 100_000


def word_hashes(text: str) -> Column:
    """Hashes of the words of a column: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def seeds(words: str, at: str, short_lengths: Sequence[int] = ()) -> Column:
    """The seeds that start at word ``at`` (from 0), one for each mask, NULL where the text ends
    too early. A benchmark item shorter than a seed is its own mask, all words in a row."""
    masks = [*MASKS, *(tuple(range(n)) for n in short_lengths)]
    return F.array(*[
        F.when(F.col(at) + mask[-1] < F.size(words),
               F.xxhash64(F.lit(i if i < len(MASKS) else -len(mask)), *[F.get(words, F.col(at) + o) for o in mask]))
        for i, mask in enumerate(masks)])


def stretch_share(equal: str, length: str) -> Column:
    """The highest share of set bits in any stretch of ``equal`` that holds the seed."""
    shares = []
    for before in range(MARGIN + 1):
        for after in range(MARGIN + 1):
            size = before + SPAN + after
            stretch = ((1 << size) - 1) << (MARGIN - before)
            shares.append(F.bit_count(F.col(equal).bitwiseAND(F.lit(stretch))) / F.lit(size))
    whole = F.bit_count(F.col(equal)) / F.col(length)
    return F.when(F.col(length) < SPAN, whole).otherwise(F.greatest(*shares))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, carried: Sequence[str] = ()) -> DataFrame:
    """One row for each document of ``docs`` (``doc_id``, ``text``) and benchmark item (``item_id``,
    ``text``) that it holds: ``doc_id``, ``item_id`` and ``share``, the highest share of equal words in
    any stretch around a hit. A stretch holds the nine words of the seed and up to ten on each side,
    so an excerpt from anywhere in an item counts; an item shorter than a seed is compared whole.

    Items of fewer than five words name nothing in particular and are not searched; those of five
    to eight must occur word for word. NULL and empty texts hold nothing. Documents or items that
    share an id share a row; a NULL id is kept. Columns of ``docs`` named in ``carried`` are part of
    the document's key; others are ignored.
    """
    items = benchmark.select("item_id", word_hashes("text").alias("item")).where(F.size("item") >= LEAST_WORDS).distinct()
    short = items.where(F.size("item") < SPAN).select(F.size("item").alias("n")).distinct().orderBy("n")
    lengths = [r.n for r in short.collect()]  # at most four
    places = items.withColumn("item_at", F.explode(F.sequence(F.lit(0), F.size("item") - 1)))
    own_short = [F.when((F.size("item") == n) & (F.col("item_at") == 0),
                        F.xxhash64(F.lit(-n), *[F.get("item", F.lit(o)) for o in range(n)])) for n in lengths]
    around = F.array(*[F.when(F.col("item_at") + o >= 0, F.get("item", F.col("item_at") + o)) for o in AROUND])
    own_seeds = F.concat(seeds("item", "item_at"), F.array(*own_short).cast("array<bigint>"))
    item_seeds = places.select("item_id", around.alias("around"), F.size("item").alias("length"), F.explode(own_seeds).alias("seed"))
    item_seeds = written(item_seeds.where("seed is not null").distinct(), work_dir(docs.sparkSession, "decontamination"), "seeds")
    passes = max(1, -(-item_seeds.count() // PASS_SEEDS))

    texts = docs.select("doc_id", *carried, word_hashes("text").alias("words")).where(F.size("words") >= LEAST_WORDS)
    windows = texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - LEAST_WORDS)))
    windows = windows.withColumn("seed", F.explode(seeds("words", "at", lengths)))
    # One bit for each word around the seed that is equal.
    equal = F.aggregate(F.sequence(F.lit(0), F.lit(len(AROUND) - 1)), F.lit(0), lambda bits, i: bits + F.when(
        F.get("around", i) == F.get("words", F.col("at") + i - MARGIN), F.get(F.array(*[F.lit(1 << n) for n in range(len(AROUND))]), i)).otherwise(0))
    found = None
    for number in range(passes):
        # Each pass sends at most about 100,000 seeds, under 30 MB, to all tasks.
        part = F.broadcast(item_seeds.where(F.pmod("seed", F.lit(passes)) == number))
        shares = windows.join(part, "seed").select("doc_id", *carried, "item_id", "length", equal.alias("equal"))
        found = shares if found is None else found.unionByName(shares)
    # The least share is asked of the highest one, after grouping. As a condition of the join it would
    # keep the join from being compiled together with the windows.
    found = found.distinct().withColumn("share", stretch_share("equal", "length"))
    highest = found.groupBy("doc_id", *carried, "item_id").agg(F.max("share").alias("share"))
    return highest.where(F.col("share") >= least_share)
