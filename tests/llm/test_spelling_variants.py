"""Near words and forms against a full comparison. All words are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from shopkeep.llm import spelling_variants
from shopkeep.llm.spelling_variants import CountTrie, one_letter_apart, words_in


def apart(a, b):
    """One replaced, missing or added letter, tried at every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, shortest=5, least=3):
    counts = {w: n for w, n in words.items() if len(w) >= shortest and n >= least}
    near = {w: sorted((-counts[o], o) for o in counts if apart(w, o)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * counts[w] else None for w in counts}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def words():
    random = np.random.default_rng(4)
    made = {"".join(random.choice(list("abé"), random.integers(4, 9))): int(random.integers(1, 60)) for _ in range(700)}
    return made | {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "ties1": 9}


@pytest.mark.parametrize("trie_words", [2_000, 10])
def test_variants_equal_a_full_comparison(spark, words, monkeypatch, trie_words):
    monkeypatch.setattr(spelling_variants, "TRIE_WORDS", trie_words)
    rows = [(w, n, 1) for w, n in words.items()] + [("aaaaa", 2, 1), (None, 5, 1)]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n long, root int")).collect()
    assert set(map(tuple, found)) == expected(Counter(words) + Counter({"aaaaa": 2}))
    assert len(found) == len(set(found))


def test_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_trie_search_and_comparison(words):
    some = sorted(words)[:250]
    trie = CountTrie(some)
    for word in some[::5]:
        assert sorted(trie.near(word)) == [o for o in some if apart(word, o)]
        assert all(one_letter_apart(word, o) == apart(word, o) for o in some)


def test_words_of_texts(spark):
    rows = [(1, "Ça va, ça VA! naïve—naïve ½x Ωmega", "x"), (2, None, "x"), (3, "", "x"), (None, "word " * 30_000, "x")]
    found = words_in(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()
    assert {tuple(r) for r in found} == {(1, "Ça", 1), (1, "va", 2), (1, "ça", 1), (1, "naïve", 2), (1, "x", 1), (1, "mega", 1),
                                         (None, "word", 30_000)}
