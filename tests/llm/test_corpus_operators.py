"""Operators that compare or arrange documents. All texts here are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopkeep.llm import decontamination, mixing, near_duplicates, vector_search
from shopkeep.functions.components import connected_components


def words(random, n, size=400):
    return [f"w{i}" for i in random.integers(0, size, n)]


def test_top_matches_equal_a_full_comparison(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-3, 4, (150, 6))
    vectors[100:130] = vectors[100]
    rows = [(i * 10, v.tolist(), "x") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "x"), (None, [1] * 6, "x"),
            (5_000, None, "x"), (5_050, [1, None, 1, 1, 1, 1], "x"), (6_000, [1, 2], "x"), (6_050, [], "x")]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, vector array<long>, score string"),
                                      F.col("vec_id") % 50 == 0, k=4).collect()
    expected = {}
    for i in range(0, 150, 5):
        scores = sorted((-int(vectors[i] @ vectors[j]), j * 10) for j in range(150) if j != i)
        expected |= {(i * 10, r): (v, -s) for r, (s, v) in enumerate(scores[:4], 1)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == expected


def test_top_matches_with_large_numbers_and_empty_tables(spark):
    schema = "vec_id long, vector array<long>"
    large = (1 << 31) + 1
    rows = [(0, [large, 1]), (1, [large, 0]), (2, [large, 1])]
    found = vector_search.top_matches(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, large * large + 1), (1, large * large)]
    assert vector_search.top_matches(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def reference_groups(docs, width, percent):
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = set(zip(*(w[k:] for k in range(width)))) if len(w) >= width else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_a_full_comparison(spark, width, percent):
    random = np.random.default_rng(width)
    docs = []
    for group in range(6):
        base = words(random, 120)
        for copy in range(10):
            text = list(base)
            for at in random.integers(0, 120, copy // 2):
                text[at] = f"x{random.integers(1_000_000)}"
            docs.append((len(docs) * 7, " ".join(text)))
    docs += [(900, None), (901, ""), (902, " \n"), (903, "Two Words"), (904, "two words"), (905, "two"), (906, docs[0][1].upper())]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, node int")
    found = near_duplicates.near_duplicates(frame, words=width, percent=percent).collect()
    assert set(map(tuple, found)) == reference_groups(docs, width, percent)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark, tmp_path):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(5, i) for i in range(6, 30)] + [(7, 5), (5, 5)]
    found = connected_components(spark.createDataFrame(chain + star, "a long, b long"), str(tmp_path)).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(100, 141), 100) | dict.fromkeys(range(5, 30), 5)


def test_leaks_survive_changed_words(spark):
    random = np.random.default_rng(5)
    items = [(i, " ".join(words(random, 15 + 10 * i, 10_000))) for i in range(8)]
    items += [(50, "seven words that stand in a row"), (51, "yes no"), (52, None), (None, "an item without any id at all here")]
    docs, expected = [], set()
    for i, text in items[:8]:
        passage = text.split()
        for at in random.choice(len(passage), len(passage) // 6, replace=False):
            passage[at] = "changed"
        docs.append((i, " ".join(words(random, 60) + passage + words(random, 60)), 0))
        docs.append((100 + i, " ".join(words(random, 200)), 0))
        expected.add((i, i))
    docs += [(200, "So SEVEN words, that stand in a row!", 0), (201, "seven words that stand in one row", 0), (202, None, 0),
             (203, "", 0), (None, "an item without any id at all here", 0)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, seed int"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(200, 50), (None, None)}


def test_excerpts_from_anywhere_in_a_long_item_are_found(spark):
    random = np.random.default_rng(8)
    item = words(random, 80, 10_000)
    docs = []
    for start in (0, 30, 71):
        for length in (9, 13, 23):
            docs.append((len(docs), " ".join(words(random, 40) + item[start:start + length] + words(random, 40))))
    changed = item[30:43]
    changed[4] = changed[8] = "changed"
    docs.append((len(docs), " ".join(words(random, 40) + changed + words(random, 40))))
    docs.append((100, " ".join(words(random, 40) + item[30:36] + words(random, 40))))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(10))


def test_no_benchmark_or_no_documents(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), "item_id long, text string"
    assert decontamination.find_leaks(docs, spark.createDataFrame([], items)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), spark.createDataFrame([(1, "a b c d e f")], items)).count() == 0


def test_mix_keeps_every_source_within_one_block(spark):
    sizes = {"large": 400, "middle": 90, None: 30, "small": 5}
    rows = [(i, s, "x") for s, n in sizes.items() for i in range(n)] + [(0, "large", "x")]
    weights = {"large": 0.4, "middle": 0.3, None: 0.2, "small": 0.1}
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, turns string"), weights, block_docs=2)
    found = found.orderBy("position").collect()
    assert Counter(r.source for r in found) == Counter(s for _, s, _ in rows)
    assert len({r.position for r in found}) == len(rows)
    blocks = [s for _, s in sorted({(r.slot, r.source) for r in found}, key=lambda x: x[0])]
    assert len({r.slot for r in found}) == len(blocks)
    placed = Counter()
    for slot, source in enumerate(blocks, 1):
        placed[source] += 1
        if "small" in blocks[slot - 1:]:  # until a source runs out
            assert all(abs(placed[s] - w * slot) < 1.01 for s, w in weights.items()), slot
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string")).count() == 0


def test_fair_period_never_misses_a_deadline():
    random = np.random.default_rng(6)
    for _ in range(30):
        parts = mixing.whole_parts({str(i): w for i, w in enumerate(random.random(9) ** 4 + 1e-4)}, 200)
        assert sum(parts.values()) == 200
        for source, slots in mixing.fair_period(parts).items():
            assert all(i * 200 // parts[source] <= s < -(-(i + 1) * 200 // parts[source]) for i, s in enumerate(slots))


@pytest.mark.parametrize("weights", [{"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1}, {"a": 0.9999, "b": 0.0001}])
def test_a_long_mix_stays_within_one_block_of_unequal_weights(weights):
    plan = mixing.plan_mix({s: int(300_000 * w) for s, w in weights.items()}, weights)
    slots = np.sort(np.concatenate(list(plan.values())))
    assert (slots == np.arange(len(slots))).all()
    end = min(found[-1] for found in plan.values())  # until a source runs out
    for source, found in plan.items():
        placed = np.cumsum(np.isin(np.arange(end + 1), found))
        assert np.abs(placed - weights[source] * np.arange(1, end + 2)).max() < 1.01
