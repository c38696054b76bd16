"""Spelling variants: words one letter apart, each led to its more frequent form.

Near words are found in a frequency-vector trie. A word's letters are counted by letter group, and
the trie branches on these counts, one group after another. A replaced letter moves one count up and
one down, an added or missing letter moves one count, so a depth-first search that may spend one
surplus and one deficit reaches every near word, and only the leaves' words are compared letter by
letter.

Words meet in the same trie when they agree outside a stretch of letters: first each half of the
word, and where too many words agree, each half of that stretch again, down to a single letter. So
no trie outgrows a task, however common a beginning or an ending is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.storage import work_dir, written
from shopkeep.session import ship_package

# In Latin-1, letters as they are but for A-Z, which are lowered, and all else blank.
LETTERS = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalpha() else i if i >= 0xC0 else 32 for i in range(256))
TEXTS = 500
LETTER_GROUPS = 12
TRIE_WORDS = 2_000
PLACE = ["length", "low", "high", "head", "tail"]


def words_of(text: str) -> list[str]:
    return text.encode("latin-1", "replace").translate(LETTERS).decode("latin-1").split()


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``word`` and ``n`` for every distinct word of each text: its runs of the letters A-Z, a-z
    and U+00C0 to U+00FF, with A-Z lowered. Texts are read whole; NULL and empty ones have no words, and
    other columns are ignored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                counts = [Counter(words_of(text.as_py())) for text in part["text"]]
                owners = pa.array([i for i, found in enumerate(counts) for _ in found], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(owners), pa.array([w for found in counts for w in found], pa.string()),
                     pa.array([n for found in counts for n in found.values()], pa.int64())], names=["doc_id", "word", "n"])

    texts = docs.where("text is not null").select("doc_id", "text")
    ship_package(docs.sparkSession)
    return texts.mapInArrow(count, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, word string, n long")


def counts_by_group(word: str) -> list[int]:
    counts = [0] * LETTER_GROUPS
    for letter in word:
        counts[ord(letter) % LETTER_GROUPS] += 1
    return counts


def one_letter_apart(word: str, other: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one into the other."""
    if len(word) > len(other):
        word, other = other, word
    if word == other or len(other) - len(word) > 1:
        return False
    same = next((i for i, (a, b) in enumerate(zip(word, other)) if a != b), len(word))
    return word[same + (len(word) == len(other)):] == other[same + 1:]


class CountTrie:
    """Words arranged by their successive letter-group counts."""

    def __init__(self, words: list[str]):
        self.root: dict = {}
        for word in words:
            node = self.root
            *path, last = counts_by_group(word)
            for count in path:
                node = node.setdefault(count, {})
            node.setdefault(last, []).append(word)

    def near(self, word: str) -> Iterator[str]:
        """All words that are one letter apart from ``word``."""
        counts = counts_by_group(word)
        open_nodes = [(self.root, 0, 1, 1)]
        while open_nodes:
            node, depth, surplus, deficit = open_nodes.pop()
            if depth == LETTER_GROUPS:
                yield from (other for other in node if one_letter_apart(word, other))
                continue
            count = counts[depth]
            if count in node:
                open_nodes.append((node[count], depth + 1, surplus, deficit))
            if surplus and count + 1 in node:
                open_nodes.append((node[count + 1], depth + 1, 0, deficit))
            if deficit and count - 1 in node:
                open_nodes.append((node[count - 1], depth + 1, surplus, 0))


def search_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair among the words of each place."""
    for batch in batches:
        pairs = []
        for length, entries in zip(batch["length"].to_pylist(), batch["entries"].to_pylist()):
            counts = {entry["word"]: entry["n"] for entry in entries}
            trie = CountTrie(list(counts))
            for word in counts:
                if len(word) == length:
                    for other in trie.near(word):
                        # Shorter neighbours meet this word at the place of their own length.
                        pairs.append((word, other, counts[other]))
                        if len(other) > length:
                            pairs.append((other, word, counts[word]))
        columns = list(zip(*pairs)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])


def placed(words: DataFrame, length: Column, low: Column, high: Column) -> DataFrame:
    """Words beside what they hold outside the letters ``low`` to ``high`` of words of ``length``."""
    return words.select("word", "n", length.alias("length"), low.alias("low"), high.alias("high")).select(
        "word", "n", "length", "low", "high", F.left("word", F.col("low")).alias("head"),
        F.right("word", F.col("length") - F.col("high")).alias("tail"))


def halved(words: DataFrame) -> DataFrame:
    """Every word at both halves of its stretch."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    half = F.explode(F.array(F.struct(F.col("low").alias("from"), middle.alias("to")),
                             F.struct(middle.alias("from"), F.col("high").alias("to")))).alias("half")
    return placed(words.select("word", "n", "length", half), F.col("length"), F.col("half.from"), F.col("half.to"))


def near_words(words: DataFrame, shortest: int, folder: str) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (``word``, ``n``) one letter apart."""
    size = F.char_length("word")
    lengths = F.explode(F.filter(F.array(size, size - 1), lambda x: x >= shortest)).alias("length")
    whole = words.select("word", "n", lengths, F.lit(0).alias("low")).withColumn("high", F.col("length"))
    entries, found, step = written(halved(whole), folder, "places-0"), [], 0
    while True:
        shared = entries.groupBy(PLACE).agg(F.count("*").alias("size")).where("size > 1")
        shared = written(shared, folder, f"shared-{step}")
        crowded = (F.col("size") > TRIE_WORDS) & (F.col("high") - F.col("low") > 1)
        small = entries.join(shared.where(~crowded), PLACE, "left_semi")
        # At most TRIE_WORDS words, or those that differ in one or two letters of one place.
        tries = small.groupBy(PLACE).agg(F.collect_list(F.struct("word", "n")).alias("entries")).select("length", "entries")
        found.append(written(tries.mapInArrow(search_tries, "word string, near string, near_n long"), folder, f"pairs-{step}"))
        if shared.where(crowded).isEmpty():
            break
        step += 1
        entries = written(halved(entries.join(shared.where(crowded), PLACE, "left_semi")), folder, f"places-{step}")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.dropDuplicates(["word", "near"])


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends. Forms are ever more
    frequent, so there are no circles, and every round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), folder, "roots-0")
    step = 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        step += 1
        moved = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("last", "root").alias("root"), F.col("last").isNotNull().alias("moved")), folder, f"roots-{step}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """One row for each distinct ``word`` of at least ``shortest`` letters and ``least`` occurrences.

    ``words`` has a ``word`` and its occurrences ``n`` in each row, such as one for each document; NULL
    words are ignored, as are other columns, and an empty table gives no rows. ``n`` is the sum of the occurrences and ``n_near`` the number of words
    one letter apart. ``form`` is the most frequent of these (ties: the first in code-point order) if
    it occurs at least ``ratio`` times as often, with its count ``form_n``, else both are NULL. ``root``
    is where following the forms ends, the word itself without one.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    spark = words.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "spelling-variants")
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
    counted = written(counted.where(F.col("n") >= least), folder, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted, shortest, folder).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    judged = written(counted.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), folder, "judged")
    roots = last_forms(judged.where("form is not null"), folder)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
