import numpy as np
import pytest
from pyspark.sql import functions as F

from subfunnel.llm import curve_search, exact_search, vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


def plain_top_k(rows, k, step):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = set()
    for q in np.flatnonzero(ids % step == 0):
        others = np.flatnonzero(ids != ids[q])
        order = sorted(others, key=lambda j: (-round(float(x[j] @ x[q]), 9), ids[j]))
        found |= {(int(ids[q]), rank, int(ids[j])) for rank, j in enumerate(order[:k], 1)}
    return found


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(vectors, "DATA_PER_CELL", 100)
    monkeypatch.setattr(vectors, "QUERIES_PER_CELL", 20)


def test_exact_search_with_copies_ties_and_odd_rows(spark, small_cells):
    rng = np.random.default_rng(3)
    rows = [(i, [float(v) for v in rng.integers(-4, 5, 8) * (1 + i % 3)]) for i in range(400)]
    rows += [(i, rows[5][1]) for i in range(400, 600)] + [(600, [0.0] * 8)]
    odd = [(700, None), (720, [1.0, None, *[0.0] * 6]), (740, [float("nan")] * 8), (760, [float("inf")] + [0.0] * 7), (780, []), (None, [1.0] * 8), (800, [1.0])]
    got = exact_search.exact_top_k(spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA), F.col("vec_id") % 20 == 0, 15).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == plain_top_k(rows, 15, 20)
    by_id = dict(rows)
    assert all(r["score"] == np.dot(by_id[r["query_id"]], by_id[r["vec_id"]]) for r in got)


def test_few_and_no_rows(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(5)]
    for search in (exact_search.exact_top_k, curve_search.approximate_top_k):
        got = search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0, 20).collect()
        assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == plain_top_k([r[:2] for r in rows], 20, 2)
        assert search(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0, 20).count() == 0


def test_approximate_search_recall(spark, small_cells):
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.normal(size=32) * rng.uniform(0.5, 1)]) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3200)] + [(3300, [0.0] * 32)]
    got = curve_search.approximate_top_k(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 20 == 0, 20).collect()
    want = {(q, i) for q, _, i in plain_top_k(rows[:-1], 20, 20)}
    assert len(got) == len(want)
    assert len({(r["query_id"], r["vec_id"]) for r in got} & want) / len(want) >= 0.9
    by_id = dict(rows)
    assert all(r["query_id"] != r["vec_id"] and r["score"] == pytest.approx(np.dot(by_id[r["query_id"]], by_id[r["vec_id"]])) for r in got)


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    points = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    positions = curve_search.hilbert_positions(points, 3)
    path = points[np.argsort(positions)]
    assert sorted(positions) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
