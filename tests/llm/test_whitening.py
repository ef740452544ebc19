import numpy as np
import pytest

from parley.llm import whitening
from parley.llm.whitening import fit_whitening, squared_deviation, usable_vectors, whiten


def _table(spark, points):
    return spark.createDataFrame([(i, [int(v) for v in p], 0) for i, p in enumerate(points)], "vec_id long, x array<long>, row int").drop("row")


def test_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)  # many blocks, so that products are cut
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(1500, 6)) * [90, 40, 20, 10, 5, 0] + 7).astype(int)
    table = _table(spark, points)
    learned = fit_whitening(table, 6)
    centred = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(points))
    assert learned.variances == pytest.approx(values[::-1][:5])  # the constant direction is left out
    assert learned.identity_error < 1e-9
    rows = sorted(whiten(table, learned).withColumn("deviation", squared_deviation("x", learned)).collect())
    found = np.array([r["whitened"] for r in rows])
    want = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert [r["deviation"] for r in rows] == [sum((len(points) * int(v) - int(s)) ** 2 for v, s in zip(p, points.sum(axis=0))) for p in points]


def test_little_to_learn(spark):
    assert fit_whitening(_table(spark, []), 4) is None
    same = _table(spark, [[1, 2], [1, 2]])
    learned = fit_whitening(same, 4)
    assert len(learned.variances) == 0 and [r["whitened"] for r in whiten(same, learned).collect()] == [[], []]


def test_unusable_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 0.0]), (4, [float("-inf"), 0.0]), (5, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r["vec_id"] for r in usable_vectors(table, "embedding").collect()] == [0]
