"""Approximate nearest neighbours by inner product, through stable random projections.

A further coordinate gives all vectors the same length, so that the largest inner
product is the least distance. PROJECTED random normal projections keep distances
in this sense: the squared projected distance over the squared true one follows
the chi-square distribution. A kd-tree divides the projected space into cells.

A query first searches its own cell, then every cell that the stopping test can't
rule out. In a cell its neighbours are verified on the original vectors, nearest
projections first, until the test holds: had a vector ahead been nearer than the
neighbours found, its projection would with CONFIDENCE have come before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.frames import stored

#: Number of projections (even) and least confidence at which a search stops.
PROJECTED, CONFIDENCE = 16, 0.97
#: Vectors that the tree's planes are chosen from, and vectors in a task's part of a cell.
SAMPLE, PART = 20_000, 4096

_FOUND = "query_id long, query_key long, vec_id long, score double"


def chance(ratio: np.ndarray | float) -> np.ndarray | float:
    """Chi-square distribution function with PROJECTED degrees of freedom."""
    half = np.minimum(np.asarray(ratio, dtype=float) / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(PROJECTED // 2))


def _farthest_ratio() -> float:
    """The ratio of squared distances from which on the stopping test holds."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chance(middle) < CONFIDENCE else (low, middle)
    return high


STOP = _farthest_ratio()


class Projection:
    """Projections of vectors, and of queries, of one dimension and greatest length."""

    def __init__(self, dimension: int, longest: float):
        self.longest = longest
        self.matrix = np.random.default_rng(11).normal(size=(dimension + 1, PROJECTED))

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        scaled = rows / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.hstack([scaled, rest[:, None]]) @ self.matrix

    def queries(self, rows: np.ndarray) -> np.ndarray:
        return (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ self.matrix[:-1]


class Tree:
    """A kd-tree over projections; its leaves are cells, numbered from left to right."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.planes: list[tuple[int, float]] = []
        groups = [sample]
        for _ in range(depth):
            split = []
            for rows in groups:
                axis = int(np.argmax(np.ptp(rows, axis=0))) if len(rows) else 0
                at = float(np.median(rows[:, axis])) if len(rows) else 0.0
                self.planes.append((axis, at))
                split += [rows[rows[:, axis] < at], rows[rows[:, axis] >= at]]
            groups = split
        self.depth = depth

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Cell of each projection."""
        at = np.zeros(len(rows), dtype=np.int64)
        axes, planes = np.array([a for a, _ in self.planes] or [0]), np.array([p for _, p in self.planes] or [0.0])
        for _ in range(self.depth):
            at = 2 * at + 1 + (rows[np.arange(len(rows)), axes[at]] >= planes[at])
        return at - ((1 << self.depth) - 1)

    def near(self, query: np.ndarray, limit: float) -> list[int]:
        """Cells within a squared projected distance of the query."""
        found, open_nodes = [], [(0, np.zeros(PROJECTED))]
        while open_nodes:
            node, gaps = open_nodes.pop()
            if node >= len(self.planes):
                found.append(node - len(self.planes))
                continue
            axis, at = self.planes[node]
            own = int(query[axis] >= at)
            open_nodes.append((2 * node + 1 + own, gaps))
            beyond = gaps.copy()
            beyond[axis] = max(beyond[axis], abs(query[axis] - at))
            if (beyond**2).sum() <= limit:
                open_nodes.append((2 * node + 2 - own, beyond))
        return found


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_part(ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray, query_id: int, query: np.ndarray, place: np.ndarray, worst: float, count: int, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best ``count`` vectors of a part, other than the query's own, with scores of ``worst`` or more."""
    ahead = ((projected - place) ** 2).sum(axis=1)
    order = np.argsort(ahead, kind="stable")
    order = order[ids[order] != query_id]
    length = np.linalg.norm(query)
    places, scores, done, step = order[:0], np.array([]), 0, 4 * count
    while done < len(order):
        distance = max(0.0, 2 - 2 * worst / (length * longest)) if worst > -math.inf else math.inf
        if ahead[order[done]] > STOP * distance:
            break
        new = order[done : done + step]
        places, scores = np.append(places, new), np.append(scores, vectors[new] @ query)
        best = np.lexsort((ids[places], -scores))[:count]
        places, scores = places[best], scores[best]
        if len(scores) == count:
            worst = max(worst, float(scores[-1]))
        done, step = done + step, 2 * step
    keep = scores >= worst if worst > -math.inf else slice(None)
    return places[keep], scores[keep]


def _search(visits: DataFrame, cells: DataFrame, projection: Projection, count: int) -> DataFrame:
    """Neighbours found for visits (cell, query_id, query_key, query, worst) among the cells' vectors (cell, part, vec_id, vector)."""
    parts = cells.groupBy("cell").agg((F.max("part") + 1).alias("parts"))
    asked = visits.join(parts, "cell").select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"), F.col("query_id").alias("id"), F.col("query").alias("vector"), "query_key", "worst")
    held = cells.join(visits.select("cell").distinct(), "cell", "left_semi").select(
        "cell", "part", F.lit(0).alias("asks"), F.col("vec_id").alias("id"), "vector", F.lit(None).cast("long").alias("query_key"), F.lit(None).cast("double").alias("worst")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, vectors, held, projected = None, [], [], None, None
        for batch in batches:
            found = []
            rows = _rows(batch.column(4))
            places = projection.queries(rows)
            for i, (cell, number, asks, vec_id, key, worst) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 2, 3, 5, 6)), strict=True)):
                if (cell, number) != part:
                    part, ids, vectors, held = (cell, number), [], [], None
                if not asks:
                    ids.append(vec_id)
                    vectors.append(rows[i])
                elif ids:
                    if held is None:
                        held, known = np.array(vectors), np.array([np.iinfo(np.int64).max if x is None else x for x in ids])
                        projected = projection.vectors(held)
                    at, scores = search_part(known, held, projected, vec_id, rows[i], places[i], -math.inf if worst is None else worst, count, projection.longest)
                    found += [(vec_id, key, ids[a], float(s)) for a, s in zip(at, scores, strict=True)]
            columns = zip(*found, strict=True) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()], strict=True)], names=["query_id", "query_key", "vec_id", "score"])

    return held.unionByName(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks").mapInArrow(run, _FOUND)


def nearest(embeddings: DataFrame, is_query: str, count: int = 20) -> DataFrame:
    """For each query its ``count`` nearest other vectors: query_id, rank (from 1), vec_id and score.

    ``embeddings`` has vec_id and embedding; ``is_query`` is an SQL condition
    that chooses the queries. The score is the inner product of the original
    vectors in double precision; ties go to the smaller vec_id. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those of
    another length than most. Rows with a query's own vec_id aren't its neighbours;
    a repeated query row is answered once, other repeated rows each count.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
    clean = embeddings.select("vec_id", vector.alias("vector")).filter(F.col("vector").isNotNull()).filter(finite)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = clean.groupBy(F.size("vector").alias("dimension")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "dimension").first()
    if most is None:
        return clean.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.filter(F.size("vector") == most.dimension)
    projection = Projection(most.dimension, most.longest)
    # The planes need only a bounded sample; every vector goes into the tree.
    sample = clean.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE).select("vector").collect() if most.n > PART else []
    depth = max(0, min(math.ceil(math.log2(most.n / PART)), int(math.log2(SAMPLE / 16))))
    tree = Tree(projection.vectors(np.array([row.vector for row in sample]).reshape(-1, most.dimension)), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.cells(projection.vectors(_rows(batch.column(1))))
            yield pa.RecordBatch.from_arrays([pa.array(cells), *batch.columns], names=["cell", "vec_id", "vector"])

    cells = stored(clean.mapInArrow(place, "cell long, vec_id long, vector array<double>"), "neighbour-cells")
    # Equal vectors share a cell however many there are, so large cells are dealt over tasks.
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    cells = cells.join(sizes, "cell").select("cell", F.pmod(F.xxhash64("vec_id", "vector"), F.col("parts")).cast("int").alias("part"), "vec_id", "vector")
    queries = clean.filter(is_query).select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query_key"), F.col("vector").alias("query")).distinct()

    def visit(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _rows(batch.column(2))
                places = projection.queries(rows)
                own = tree.cells(places).tolist()
                if first:
                    wanted = [[cell] for cell in own]
                else:
                    lengths, worst = np.linalg.norm(rows, axis=1), batch.column(3).to_pylist()
                    limits = [math.inf if w is None else STOP * max(0.0, 2 - 2 * w / (n * most.longest)) for w, n in zip(worst, lengths, strict=True)]
                    wanted = [[cell for cell in tree.near(at, limit) if cell != home] for at, limit, home in zip(places, limits, own, strict=True)]
                rows_of = pa.array(np.repeat(np.arange(len(wanted)), list(map(len, wanted))), type=pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([c for cells in wanted for c in cells], type=pa.int64()), *(c.take(rows_of) for c in batch.columns)], names=["cell", "query_id", "query_key", "query", "worst"])

        return run

    schema = "cell long, query_id long, query_key long, query array<double>, worst double"
    at_home = queries.withColumn("worst", F.lit(None).cast("double")).mapInArrow(visit(first=True), schema)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    home = stored(best(_search(at_home, cells, projection, count)), "neighbours-at-home")
    known = home.filter(F.col("rank") == count).select("query_id", "query_key", F.col("score").alias("worst"))
    beyond = stored(queries.join(known, ["query_id", "query_key"], "left").mapInArrow(visit(first=False), schema), "neighbour-visits")
    found = home.drop("rank").unionByName(_search(beyond, cells, projection, count))
    return best(found).select("query_id", "rank", "vec_id", "score")
