"""Repeated passages against a look at every window. All texts are made up for the tests."""

import numpy as np
import pytest

from shopkeep.llm import repeated_passages, suffixes


def letters(random, n):
    return "".join(random.choice(list("abcdefgh "), n))


def expected(docs, length):
    seen, found = {}, {}
    for doc, text in sorted({(d if d is not None else 1 << 62, t or "") for d, t in docs}):
        data = text.encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at:at + length], (doc, text, at)) != (doc, text, at):
                covered[at:at + length] = True
        found[doc, len(data)] = bytes(b for b, c in zip(data, covered) if not c), int(covered.sum())
    return found


@pytest.mark.parametrize("length, crowd, piece", [(20, 64, 1 << 20), (20, 0, 1 << 20), (33, 2, 300)])
def test_cut_texts_equal_a_look_at_every_window(spark, monkeypatch, length, crowd, piece):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    random = np.random.default_rng(length)
    shared = [letters(random, n) for n in (19, 20, 25, 60, 400)]
    docs = [(i * 3, letters(random, 50) + shared[i % 5] + letters(random, int(random.integers(0, 60))) + shared[(i * 7) % 5])
            for i in range(60)]
    docs += [(1, "a" * 500), (2, "ab" * 300), (4, docs[7][1]), (5, docs[7][1][:-1] + "é"), (7, None), (8, ""), (10, "short"),
             (None, shared[3]), (11, letters(random, 5_000) + shared[4]), (11, "other text of the same id " + shared[4])]
    rows = [(*d, 1) for d in [*docs, docs[3], docs[3]]]
    found = repeated_passages.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, seed int"), length).collect()
    assert len(found) == len(rows)
    got = {(r.doc_id if r.doc_id is not None else 1 << 62, r.n_bytes): (bytes(r.kept), sum(s.end - s.start for s in r.spans)) for r in found}
    assert got == expected(docs, length)


def test_an_empty_table(spark):
    assert repeated_passages.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_are_sorted_and_collisions_found(monkeypatch):
    random = np.random.default_rng(5)
    data = random.integers(97, 99, 600).astype(np.uint8)
    starts, groups = random.permutation(580), np.sort(random.integers(0, 9, 580))
    order = suffixes.merge_sorted(suffixes.PrefixHashes(data), data, starts, groups, 12)
    keys = [(groups[i], data[starts[i]:starts[i] + 12].tobytes(), i) for i in order]
    assert keys == sorted(keys)

    sound = suffixes.PrefixHashes

    class Colliding(sound):
        """Hashes that are all equal at first."""
        def __init__(self, data, seed=1):
            super().__init__(data, seed)
            if seed == 1:
                self.sums[:] = 0

    right = suffixes.repeats(data, starts, groups, 12)
    monkeypatch.setattr(suffixes, "PrefixHashes", Colliding)
    assert (suffixes.repeats(data, starts, groups, 12) == right).all()
