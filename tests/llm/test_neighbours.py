import numpy as np
import pytest

from parley.llm import neighbours
from parley.llm.neighbours import nearest_neighbours


def _brute(vectors, query_id, k):
    query = vectors[query_id]
    scored = sorted((-float(np.dot(v, query)), i) for i, v in vectors.items() if i != query_id)
    return [i for _, i in scored[:k]]


@pytest.mark.parametrize("scale", [0.0, 0.5])
def test_recall_against_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", 1500)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 60)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24))
    rows = centres[rng.integers(0, 6, 3000)] + 0.6 * rng.normal(size=(3000, 24))
    rows *= (np.exp(scale * rng.normal(size=3000)) / np.linalg.norm(rows, axis=1))[:, None]
    vectors = {i: v for i, v in enumerate(rows)}
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert len(found) == 150
    hits = 0
    for q, got in found.items():
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert all(abs(s - float(np.dot(vectors[q], vectors[v]))) < 1e-12 for _, v, s in got)
        hits += len(set(_brute(vectors, q, 20)) & {v for _, v, _ in got})
    assert hits / (20 * len(found)) >= 0.9


def test_recall_where_the_nearest_are_barely_nearer():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(64, 64))[rng.integers(0, 64, 10_000)] * 0.6 + rng.normal(size=(10_000, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    index, hits = neighbours.CollisionIndex(rows, 1.0), 0
    for query in range(100):
        near = index.candidates(rows[query], 100 + int(neighbours.MIN_CANDIDATES * len(rows)))
        assert len(near) < len(rows) * 0.6, "hardly any vector is pruned"
        hits += len(np.intersect1d(np.argsort(-(rows @ rows[query]))[:20], near))
    assert hits / 2000 >= 0.9


@pytest.mark.parametrize("times", [10, 100])
def test_recall_beside_a_much_longer_vector(spark, times):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(64, 64))[rng.integers(0, 64, 10_000)] * 0.6 + rng.normal(size=(10_000, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    rows[1] *= times
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 200 = 0"), 20).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert len(found) == 50
    hits = 0
    for q, got in found.items():
        order = np.argsort(-(rows @ rows[q]))
        hits += len(got & set(order[order != q][:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9


def test_odd_rows_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(1, 8)] + [(20, [2.0, 0.0]), (20, [2.0, 0.0]), (40, None), (41, [0.0, 0.0]), (42, [nan, 1.0]),
            (43, [1.0, inf]), (44, [None, 1.0]), (None, [1.0, 1.0]), (45, [1.0]), (60, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(20, k, k, 2.0) for k in range(1, 6)]
    assert len(nearest_neighbours(table, table.where("vec_id = 20"), 50).collect()) == 7
    assert nearest_neighbours(table.limit(0), table, 5).count() == 0
