"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcensus.llm import projection_forest

VECTORS = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, k):
    usable = [(i, np.array(v, float)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    usable = [(i, v) for i, v in usable if len(v) == len(usable[0][1])]
    ids, matrix = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    out = {}
    for i, v in usable:
        if i % 5 == 0:
            scores = (matrix * v).sum(axis=1)
            order = np.lexsort((ids, -scores))
            out[i] = [(int(ids[j]), float(scores[j])) for j in order if ids[j] != i][:k]
    return out


def found(spark, rows, k):
    got = projection_forest.nearest(spark.createDataFrame(rows, VECTORS).repartition(4), F.col("vec_id") % 5 == 0, k)
    out = {}
    for r in got.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_odd_rows_ties_and_copies(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist(), "x") for i in range(200)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, 1.0, 1.0], "copy") for i in range(200, 400)]
    rows += [(400, None, "x"), (405, [], "x"), (410, [0.0] * 6, "x"), (415, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (420, [float("nan")] * 6, "x"), (425, [float("inf")] * 6, "x"), (430, [1.0, 2.0], "x"), (None, [9.0] * 6, "x")]
    assert found(spark, rows, 7) == brute_force(rows, 7)


def test_few_and_no_rows(spark):
    assert found(spark, [], 3) == {}
    assert found(spark, [(5, [1.0], "x")], 3) == {}
    assert found(spark, [(5, [1.0], "x"), (6, [-2.0], "x")], 3) == {5: [(6, -2.0)]}


@pytest.mark.parametrize("lengths", ["equal", "mixed"])
def test_recall_when_leaves_are_small(spark, monkeypatch, lengths):
    monkeypatch.setattr(projection_forest, "LEAF_VECTORS", 100)
    monkeypatch.setattr(projection_forest, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    matrix = centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    if lengths == "mixed":
        matrix *= rng.uniform(0.7, 1.3, 3000)[:, None]
    rows = [(i, v.astype(np.float32).tolist(), "x") for i, v in enumerate(matrix)]
    expected, got = brute_force(rows, 10), found(spark, rows, 10)
    shared = [len(dict(expected[q]).keys() & dict(got[q]).keys()) / 10 for q in expected]
    assert np.mean(shared) >= 0.9


def test_a_tree_opens_every_leaf_once():
    rng = np.random.default_rng(3)
    forest = projection_forest.Forest(np.stack([np.linalg.qr(rng.normal(size=(5, 5)))[0][:3] for _ in range(2)]), rng.normal(size=(2, 8)), 1.0, 16)
    visits = list(forest.visits(rng.normal(size=(2, 3))))
    assert sorted(visits) == list(range(16))
