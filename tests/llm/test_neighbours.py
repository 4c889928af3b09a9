"""Approximate search against brute force; all vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockwise.llm import neighbours
from blockwise.llm.neighbours import CellHasher, exact_cosine, fit_layout, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(vectors, asked, k=5):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], dtype=np.float64)
    out = {}
    for q in asked:
        score = exact_cosine(np.array(vectors[q], dtype=np.float64), matrix)
        out[q] = [int(ids[i]) for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
    return out


def test_recall_ties_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(7)
    points = rng.standard_normal((1500, 16)).astype(np.float32)
    points[::3] = points[0]  # a third of all rows are copies
    vectors = {i: p.tolist() for i, p in enumerate(points)}
    odd = [(9000, None, "x"), (9001, [0.0] * 16, "x"), (9002, [float("nan")] * 16, "x"), (9003, [None] * 16, "x"), (9004, [1.0], "x"), (None, [1.0] * 16, "x")]
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()] + odd, SCHEMA)
    rows = nearest(frame, F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == exact_cosine(np.float64(points[r.query_id]), np.float64(points[[r.vec_id]]))[0]
    want = brute(vectors, range(0, 1500, 20))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)
    assert got[0] == want[0] == [3, 6, 9, 12, 15]


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 0.1], ""), (1, [1.0, 0.1], "")], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_doubles_keep_their_precision_and_range(spark):
    rows = [(0, [1e200, 0.0]), (1, [1.0, 1e-5 + 1e-14]), (2, [1e-200, 1e-203]), (3, [1.0, 0.1 + 1e-12])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == [1, 2, 3]
    assert {r.vec_id: r.score for r in found}[3] == exact_cosine(np.array([1.0, 0.0]), np.array([rows[3][1]]))[0]


def test_first_visit_is_the_own_cell():
    points = np.random.default_rng(1).standard_normal((50, 8))
    hasher = CellHasher(8, 3, 4, 1.0)
    visits = hasher.visited(points)
    assert (visits[:, :, 0] == hasher.cells(points)).all()
    assert all(len(set(v)) == 81 for row in visits for v in row)


@pytest.mark.parametrize("rows, dimensions", [(5, 3), (5, 64), (7, 2), (2, 64)])
def test_small_tables_return_every_candidate(spark, rows, dimensions):
    points = np.random.default_rng(rows).standard_normal((rows, dimensions))
    points[1] = -points[0]
    frame = spark.createDataFrame([(i, p.tolist(), "") for i, p in enumerate(points)], SCHEMA)
    out = nearest(frame, F.lit(True)).collect()
    want = brute({i: np.float32(p) for i, p in enumerate(points)}, range(rows))
    assert {q: [r.vec_id for r in sorted(out, key=lambda r: r.rank) if r.query_id == q] for q in range(rows)} == want


def test_queries_far_from_all_rows_are_compared_with_every_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    rng = np.random.default_rng(3)
    points = np.array([1.0] + [0.0] * 15) + 0.01 * rng.standard_normal((400, 16))
    points[0] *= -1
    out = nearest(spark.createDataFrame([(i, p.tolist(), "") for i, p in enumerate(points)], SCHEMA), F.col("vec_id") == 0).collect()
    want = brute({i: np.float32(p) for i, p in enumerate(points)}, [0])
    assert [r.vec_id for r in sorted(out, key=lambda r: r.rank)] == want[0]


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((200, 32))
    clustered = centres[rng.integers(200, size=4000)] + 0.2 * rng.standard_normal((4000, 32))
    layout, share = fit_layout(clustered, 0.97, 5)
    assert share < 0.2 and layout.functions > 1
    _, share = fit_layout(rng.standard_normal((2000, 64)), 0.97, 5)
    assert share <= 1
