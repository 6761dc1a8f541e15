"""Approximate neighbours against the exact ones.  The vectors are random."""

from __future__ import annotations

import numpy as np
import pytest

from skein.llm.neighbours import Forest, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"
K = 20


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """3,000 directions, a third of them one vector and its near copies."""
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((3000, 32))
    rows[::6] = rows[0]
    rows[3::6] = rows[0] + rng.standard_normal((500, 32)) / 20
    return (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32).astype(float)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "s") for i, v in rows], SCHEMA).repartition(4)


def test_nine_in_ten_neighbours_are_found(spark, vectors):
    rows = frame(spark, enumerate(vectors.tolist()))
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), K).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append(r)
    assert sorted(by_query) == list(range(0, 3000, 20))
    recall = []
    for query, hits in by_query.items():
        exact = (vectors * vectors[query]).sum(axis=1)
        assert [h["rank"] for h in hits] == list(range(1, K + 1))
        assert [(-h["score"], h["vec_id"]) for h in hits] == sorted((-h["score"], h["vec_id"]) for h in hits)
        assert np.allclose([h["score"] for h in hits], exact[[h["vec_id"] for h in hits]], rtol=0, atol=1e-12)
        exact[query] = -np.inf
        best = np.lexsort((np.arange(3000), -exact.round(12)))[:K]
        recall.append(len({h["vec_id"] for h in hits} & set(best.tolist())) / K)
    assert np.mean(recall) >= 0.9
    # All copies of a query's own vector are equally near, so the smallest ids win.
    assert [h["vec_id"] for h in by_query[0]] == list(range(6, 6 * K + 6, 6))


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, -1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
        (7, [None, 1.0]), (8, []), (9, [1.0, 1.0, 1.0]), (None, [9.0, 9.0]), (1, [3.0, 0.0]), (1, [3.0, 0.0]), (0, [1.0, 0.0]),
    ]
    table = frame(spark, rows)
    got = nearest_neighbours(table, table.where("vec_id in (0, 3, 4, 5, 6, 7, 8, 9)")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3.0), (0, 2, 2, 0.0)]
    none = table.where("false")
    assert nearest_neighbours(none, table).count() == nearest_neighbours(table, none).count() == 0


@pytest.mark.parametrize("length", [1e-6, 1.0, 1e6])
def test_rows_too_close_for_single_precision_are_told_apart(length):
    """A small forest meets every row; the best k + 1 vectors count, and then a query's own id is left out."""
    rng, k = np.random.default_rng(8), 5
    vectors = length * np.concatenate([rng.standard_normal((30, 16)), 1 + 2e-8 * np.arange(40)[:, None] * np.ones(16)])
    ids = rng.permutation(np.repeat(np.arange(35), 2))
    forest = Forest(ids, vectors, k)
    assert 2 * forest.rough.nbytes == vectors.nbytes
    for own, query, (found, scores) in zip(ids[30:], vectors[30:], forest.search(ids[30:], vectors[30:])):
        exact = (vectors * query).sum(axis=1)
        best = [i for i in np.argsort(-exact)[: k + 1] if ids[i] != own][:k]
        assert found.tolist() == ids[best].tolist() and scores.tolist() == exact[best].tolist()
