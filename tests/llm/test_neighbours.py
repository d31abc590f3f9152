"""Neighbours against an exact search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rentwise.llm import neighbours


def exact(rows, count=20):
    usable = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    return {
        i: sorted((-float(q @ v), j) for j, v in usable if j != i)[:count]
        for i, q in usable if i % 20 == 0
    }


@pytest.mark.parametrize("part", [neighbours.PART, 100])
def test_recall_and_scores(spark, monkeypatch, part):
    """With one cell, and with many cells of several parts."""
    monkeypatch.setattr(neighbours, "PART", part)
    rng = np.random.default_rng(4)
    rows = [(i, (v * rng.uniform(0.2, 3)).tolist()) for i, v in enumerate(rng.normal(size=(900, 12)))]
    rows += [(i, [1.0] * 12) for i in range(900, 1200)]
    rows += [(1200, None), (1201, [0.0] * 12), (1220, [math.nan] * 12), (1240, [math.inf] + [1.0] * 11), (1260, [None] + [1.0] * 11)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = {}
    for r in neighbours.nearest(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    best = exact(rows)
    assert got.keys() == best.keys() and all(len(found) == 20 and found == sorted(found) for found in got.values())
    vectors = dict(rows)
    for i, found in got.items():
        assert all(math.isclose(-s, np.float32(vectors[i]).astype(float) @ np.float32(vectors[j]).astype(float), rel_tol=1e-9, abs_tol=1e-9) for s, j in found)
    recall = np.mean([len({j for _, j in got[i]} & {j for _, j in best[i]}) / 20 for i in best])
    assert recall >= 0.95


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = neighbours.nearest(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (0, [1.0, 0.0])], schema), "vec_id % 20 = 0")
    assert sorted((r["rank"], r.vec_id, r.score) for r in few.collect()) == [(1, 2, 1.0), (2, 2, 1.0), (3, 1, 0.5)]
    assert neighbours.nearest(spark.createDataFrame([], schema), "vec_id % 20 = 0").count() == 0
