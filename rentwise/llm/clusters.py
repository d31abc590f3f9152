"""Centroid clustering of whole-number vectors, with bounds that spare most distances.

Every vector keeps its squared distance to each centroid, and the round in which it
was measured. All earlier centroids are kept too. A centroid that has since moved by
some total displacement can be nearer by that much at most, and its own centroid
farther by that much at most. Only centroids that these bounds don't rule out are
measured again. A centroid that wanders back has a small displacement, while the
sum of its moves would only grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.frames import stored
from rentwise.llm.whole_vectors import matrix

#: Share by which rounding might falsify a bound, generously.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to a centroid."""
    return ((vectors - centroid) ** 2).sum(axis=1)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, measured: np.ndarray, at: np.ndarray, history: np.ndarray, measure_own: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest newest centroid of each vector, with the squared distances and rounds of what was measured last.

    ``measured`` and ``at`` hold for each vector and centroid the last squared distance
    and its round. ``history`` has the centroids of every round, the newest last. A vector
    whose bounds hold keeps its cluster unmeasured, unless ``measure_own`` asks for the distance.
    """
    now, rows = len(history) - 1, np.arange(len(vectors))
    moved = np.sqrt(((history[-1] - history).astype(float) ** 2).sum(axis=2))
    drift = moved[at, np.arange(history.shape[1])]
    distance = np.sqrt(measured)
    lower = distance - drift - SLACK * (distance + drift)
    upper = (distance + drift)[rows, cluster] * (1 + SLACK)
    cluster, measured, at = cluster.copy(), measured.copy(), at.copy()

    def measure(wanted: np.ndarray) -> None:
        for k in np.flatnonzero(wanted.any(axis=0)):
            chosen = np.flatnonzero(wanted[:, k])
            measured[chosen, k], at[chosen, k] = squared_distances(vectors[chosen], history[-1][k]), now

    own = np.arange(history.shape[1]) == cluster[:, None]
    failed = ((lower <= upper[:, None]) & ~own).any(axis=1)
    measure(own & (failed | measure_own)[:, None])
    # With the own distance known, fewer of the others can still be as near.
    exact = np.sqrt(measured[rows, cluster]) * (1 + SLACK)
    measure((lower <= exact[:, None]) & ~own & failed[:, None])
    current = np.where(at == now, measured, np.iinfo(np.int64).max)
    cluster[failed] = current[failed].argmin(axis=1)
    return cluster, measured, at


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(rows.ravel(), kind))


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Cluster number and squared distance of every vector, and the final centroids.

    ``vectors`` has vec_id and ``vector``, equally long lists of whole numbers. The
    centroids start as the vectors with the smallest SHA-256 of ``seed:vec_id``. In
    each round every vector goes to its nearest centroid (ties: the smaller number),
    and each centroid becomes the mean of its vectors, rounded down by component; one
    without vectors stays. Then vectors are assigned once more.

    Every row is returned, repeated ones too. Fewer vectors than ``clusters`` make fewer
    centroids. The driver sees the centroids and their sums only.
    """
    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(clusters).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    history = np.array([[row.vector for row in first]], dtype=np.int64)
    state = vectors.select("vec_id", "vector")
    schema = "vec_id long, vector array<long>, cluster int, measured array<long>, measured_at array<int>"

    def assign(history: np.ndarray, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = matrix(batch.column(1))
                if len(history) == 1:
                    measured = np.stack([squared_distances(rows, c) for c in history[0]], axis=1)
                    cluster, at = measured.argmin(axis=1), np.zeros(measured.shape, dtype=np.int64)
                else:
                    cluster, measured, at = reassign(rows, batch.column(2).to_numpy(), matrix(batch.column(3)), matrix(batch.column(4)), history, measure_own=last)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array(cluster, pa.int32()), _lists(measured, pa.int64()), _lists(at, pa.int32())],
                    names=["vec_id", "vector", "cluster", "measured", "measured_at"],
                )

        return run

    for done in range(rounds + 1):
        state = stored(state.mapInArrow(assign(history, last=done == rounds), schema), f"clusters-{done}")
        if done < rounds:
            sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(history.shape[2])]
            newest = history[-1].copy()
            for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
                newest[row.cluster] = [total // row.n for total in row[2:]]
            history = np.concatenate([history, newest[None]])
    return state.select("vec_id", "cluster", F.get("measured", "cluster").alias("distance")), history[-1].tolist()
