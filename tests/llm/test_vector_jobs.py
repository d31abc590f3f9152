"""Searches, hard negatives and clusters of whole-number vectors against plain versions over all pairs."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from rentwise.llm import clusters, exact_search, jobs, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


@pytest.fixture(scope="module")
def table(spark):
    """Vectors in clusters, a third of them equal, and odd rows: (folder, rows that take part)."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64)) / 8
    rows = [(i, (centres[i % 6] * rng.uniform(0.5, 1.5) + rng.normal(size=64) / 40).astype(np.float32).tolist(), i % 10, "clash") for i in range(900)]
    rows += [(i, rows[3][1], 3, None) for i in range(900, 1300)]
    good = list(rows)
    rows += [(1300, None, 1, None), (1350, [math.nan] * 64, 1, None), (1400, [math.inf] + [0.1] * 63, 1, None), (1450, [None] + [0.1] * 63, 1, None)]
    good += [(1500, [0.0] * 64, 2, None), (1501, rows[7][1], None, None)]
    return rows + good[-2:], good


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(table[0], SCHEMA).repartition(5).write.parquet(os.path.join(folder, "embeddings.parquet"))
    return folder


@pytest.fixture(params=["one group", "many groups"])
def groups(request, monkeypatch):
    if request.param == "many groups":
        for module in (whole_vectors, exact_search):
            monkeypatch.setattr(module, "HELD", 100)
            monkeypatch.setattr(module, "ASKED", 7)


def whole(rows, scale):
    return {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows}


def dot(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


def test_exact_search(spark, table, folder, groups):
    vectors = whole(table[1], 64)
    expected = []
    for q in (i for i in vectors if i % 20 == 0):
        best = sorted((-dot(vectors[q], v), i) for i, v in vectors.items() if i != q)[:20]
        expected += [(q, place, i, -s) for place, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.search_exactly(spark, folder).collect())) == expected


@pytest.mark.parametrize("greatest, size", [(127, 1), (128, 2), (2**20, 4), (2**31, 8)])
def test_packed_vectors(greatest, size):
    """Vectors travel in as few bytes as their greatest component needs."""
    rows = np.array([[greatest, 0, -5], [-greatest, 1, 2]])
    number = whole_vectors.least_type(greatest)
    column = whole_vectors.packed(rows, number)
    assert [len(v) for v in column.to_pylist()] == [3 * size] * 2
    assert (whole_vectors.unpacked(column, number) == rows).all()


def test_search_skips_what_bounds_rule_out():
    """In clustered vectors most are never evaluated, and the result is still exact."""
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(20, 1, 16)) * 60 + rng.normal(size=(20, 200, 16))).reshape(-1, 16)
    rows = np.rint(1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.int64)
    pivots = exact_search.PivotTable(rows[::10], math.sqrt((rows**2).sum(axis=1).max()))
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            found = super().__getitem__(at)
            seen.append(len(found) if np.ndim(found) else 0)
            return found

    away, ids = np.ascontiguousarray(pivots.of_vectors(rows).T), np.arange(len(rows))
    found = exact_search.best_in_part(pivots, away, ids, rows.view(Counted), 5, rows[5], pivots.of_queries(rows[5:6])[0], -math.inf, 10)
    assert found == [(i, -s) for s, i in sorted((-int(rows[5] @ row), i) for i, row in enumerate(rows) if i != 5)[:10]]
    assert sum(seen) < len(rows) / 2


def test_hard_negatives(spark, table, folder, groups):
    vectors = whole(table[1], 256)
    labels = {i: (label + 1) % 10 if i % 7 == 0 else label for i, _, label, _ in table[1] if label is not None}
    expected = []
    for a in (i for i in labels if i % 50 == 0):
        scores = {i: dot(vectors[a], vectors[i]) for i in labels if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected += [(a, p, place, i, scores[p], scores[i]) for place, i in enumerate(fit[:3], 1)]
    assert len(expected) > 50
    assert sorted(map(tuple, jobs.find_hard_negatives(spark, folder).collect())) == sorted(expected)


def test_clusters(spark, table, folder):
    vectors = {i: np.array(v) for i, v in whole(table[1], 64).items()}
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]

    def nearest():
        return {i: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(3):
        members = nearest()
        for k in range(16):
            own = [vectors[i] for i, (_, cluster) in members.items() if cluster == k]
            centroids[k] = sum(own) // len(own) if own else centroids[k]
    members = nearest()
    sums = [sum(d for d, cluster in members.values() if cluster == k) for k in range(16)]
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    expected = sorted((i, k, d, sums[k], sum(sums), digests[k]) for i, (d, k) in members.items())
    assert sorted(map(tuple, jobs.cluster_vectors(spark, folder).collect())) == expected


def test_bounds_hold_over_many_rounds():
    """Centroids that wander: assignments stay exact while most distances are never measured."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-500, 500, size=(300, 8)) + rng.integers(-5000, 5000, size=(6, 1, 8)).repeat(50, axis=1).reshape(-1, 8)
    history = vectors[::50][None].copy()
    measured = np.stack([clusters.squared_distances(vectors, c) for c in history[0]], axis=1)
    cluster, at, spared = measured.argmin(axis=1), np.zeros(measured.shape, dtype=np.int64), 0
    for now in range(1, 12):
        history = np.concatenate([history, (history[-1] + rng.integers(-400, 400, size=(6, 8)))[None]])
        cluster, measured, at = clusters.reassign(vectors, cluster, measured, at, history)
        exact = np.stack([clusters.squared_distances(vectors, c) for c in history[-1]], axis=1)
        assert (cluster == exact.argmin(axis=1)).all()
        spared += (at != now).mean()
    assert spared > 5


def test_empty_few_and_repeated_rows(spark, tmp_path):
    def run(rows, name):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(path, "embeddings.parquet"))
        return [[tuple(r) for r in job(spark, path).collect()] for job in (jobs.search_exactly, jobs.find_hard_negatives, jobs.cluster_vectors)]

    assert run([], "empty") == [[], [], []]
    one = [1 / 8] * 64
    found, negatives, groups = run([(0, one, 0, None), (0, one, 0, None), (1, one, 1, None), (None, one, 1, None), (2, [1.0, 1.0], 1, None)], "few")
    assert found == [(0, 1, 1, 64 * 64), (0, 2, 2, 2 * 8 * 64)]
    assert negatives == []
    assert len(groups) == 3 and {g[2] for g in groups} == {0}
