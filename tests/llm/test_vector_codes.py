"""Vector codes against plain Lloyd rounds in whole numbers."""

import math

import numpy as np
import pytest

from shopkeep.llm.vector_codes import box_tree, codebook_digest, encode_vectors, nearest_entries, scaled


def plain_codes(vectors, parts, entries, rounds):
    books, codes, errors = [], [], np.zeros(len(vectors), object)
    for points in np.split(vectors, parts, axis=1):
        book = points[:entries].copy()
        for step in range(rounds + 1):
            distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = np.array([min(range(len(book)), key=lambda e: (row[e], e)) for row in distances])
            if step < rounds:
                for entry in set(nearest.tolist()):
                    mine = points[nearest == entry]
                    book[entry] = [int(s) // len(mine) for s in mine.sum(axis=0)]
        books.append(book)
        codes.append(nearest)
        errors = errors + distances[np.arange(len(points)), nearest]
    return ["".join(f"{c:02x}" for c in code) for code in zip(*codes)], errors.tolist(), books


@pytest.mark.parametrize("factor", [1, 1 << 22])
def test_codes_equal_plain_rounds(spark, factor):
    random = np.random.default_rng(2)
    vectors = random.integers(-40, 40, (400, 6)).astype(object)
    vectors[50:120] = vectors[3]
    vectors[:5] = vectors[0]
    vectors = vectors * factor
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    random.shuffle(rows)
    found, books = encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<long>, code_of string"), 3, 7, 4)
    codes, errors, expected_books = plain_codes(vectors, 3, 7, 4)
    assert [(r.code, r.error, r.code_of) for r in found.orderBy("vec_id").collect()] == [(c, e, "x") for c, e in zip(codes, errors)]
    assert codebook_digest(books) == codebook_digest(expected_books)


def test_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<long>"
    found, books = encode_vectors(spark.createDataFrame([(None, [5, 5]), (4, [1, 2]), (4, [1, 2])], schema), 2, 16, 2)
    assert sorted((str(r.vec_id), r.error) for r in found.collect()) == [("4", 0), ("4", 0), ("None", 0)]
    assert [b.tolist() for b in books] == [[[1], [1], [5]], [[2], [2], [5]]]
    found, books = encode_vectors(spark.createDataFrame([], schema))
    assert found.count() == 0 and books == []
    with pytest.raises(ValueError, match="one length"):
        encode_vectors(spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3, 4])], schema), 2)


def test_scaling_drops_incomplete_vectors(spark):
    rows = [(1, [0.5, -0.1]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0])]
    found = scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 10).collect()
    assert [tuple(r) for r in found] == [(1, [5, -1])]


def test_whole_nodes_are_assigned_with_their_sums():
    """Far groups need no comparison of single vectors, and give the same sums."""
    random = np.random.default_rng(1)
    points = np.concatenate([random.integers(0, 9, (100, 2)) + c for c in (0, 1_000, 5_000)])
    labels, totals, counts = nearest_entries(box_tree(points, 8), box_tree(points[[0, 150, 250]], 1))
    assert counts.tolist() == [100, 100, 100] and labels.tolist() == [0] * 100 + [1] * 100 + [2] * 100
    assert totals.tolist() == [points[i:i + 100].sum(axis=0).tolist() for i in (0, 100, 200)]
