"""Exact search for the largest inner products, with candidates eliminated by a table of distances to pivots.

A further coordinate gives all vectors the same length, and queries are brought to that
length too, so that the largest inner product is the least distance. By the triangle
inequality a vector is at least as far from a query as their distances to any pivot
differ. The greatest difference over many pivots is a close bound. Vectors are
evaluated in the order of their bounds, until the next bound exceeds the distance of
the last result so far: nothing behind can belong to the result.

Each vector belongs to the cell of its nearest pivot. A query first searches its own
cell, and then those cells that what it found there doesn't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.frames import stored
from rentwise.llm.whole_vectors import least_type, matrix, meet, one_per_id, packed, unpacked

#: Number of pivots, and of vectors that they are chosen from.
PIVOTS, SAMPLE = 32, 2000
#: Share by which rounding might falsify a bound, generously.
SLACK = 1e-9
#: Most vectors and queries, about, that are searched together. Packed vectors are small, and
#: every vector is sent once for each group of queries that visits its cell.
HELD, ASKED = 65_536, 8192


class PivotTable:
    """Distances of vectors and queries to pivots, after all were given one length."""

    def __init__(self, sample: np.ndarray, longest: float):
        """Chooses as pivots vectors of the sample that lie far from each other."""
        self.longest = longest
        rows = self.lengthened(sample)
        chosen = [0]
        gaps = np.linalg.norm(rows - rows[0], axis=1)
        while len(chosen) < min(PIVOTS, len(rows)) and gaps.max() > 0:
            chosen.append(int(gaps.argmax()))
            gaps = np.minimum(gaps, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
        self.pivots = rows[chosen]

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rows = vectors.astype(float)
        rest = np.sqrt(np.maximum(0, self.longest**2 - (rows**2).sum(axis=1)))
        return np.hstack([rows, rest[:, None]])

    def factors(self, queries: np.ndarray) -> np.ndarray:
        """What brings each query to the common length; a zero query stays as it is."""
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        return np.divide(self.longest, lengths, out=np.ones(len(queries)), where=lengths > 0)

    def _distances(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.linalg.norm(rows - pivot, axis=1) for pivot in self.pivots], axis=1)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        return self._distances(self.lengthened(vectors))

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        rows = queries.astype(float) * self.factors(queries)[:, None]
        return self._distances(np.hstack([rows, np.zeros((len(rows), 1))]))

    def reach(self, query_length: float, factor: float, score: float) -> float:
        """Distance of a vector that has this score with a query, and a little more."""
        squared = (query_length * factor) ** 2 + self.longest**2 - 2 * factor * score
        return math.sqrt(max(0.0, squared) + SLACK * 4 * self.longest**2)


def best_in_part(table: PivotTable, away: np.ndarray, ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, query_away: np.ndarray, worst: float, count: int) -> list[tuple[int, int]]:
    """The ``count`` best (vec_id, score) of a part, without the query itself and scores below ``worst``."""
    bounds = np.zeros(len(ids))
    for distances, own in zip(away, query_away, strict=True):
        np.maximum(bounds, np.abs(distances - own), out=bounds)
    length = math.sqrt(float(query @ query))
    factor = table.longest / length if length else 1.0
    limit = table.reach(length, factor, worst)
    order = np.flatnonzero(bounds <= limit)
    order = order[ids[order] != query_id]
    order = order[np.argsort(bounds[order], kind="stable")]
    places, scores, done, step = order[:0], np.zeros(0, vectors.dtype), 0, 8 * count
    while done < len(order) and bounds[order[done]] <= limit:
        new = order[done : done + step]
        places, scores = np.append(places, new), np.append(scores, vectors[new] @ query)
        best = np.lexsort((ids[places], -scores))[:count]
        places, scores = places[best], scores[best]
        if len(scores) == count:
            limit = min(limit, table.reach(length, factor, float(scores[-1])))
        done, step = done + step, 2 * step
    return [(int(ids[p]), int(s)) for p, s in zip(places, scores, strict=True) if s >= worst]


def top_scores(vectors: DataFrame, is_query: str, count: int = 20) -> DataFrame:
    """For each query the ``count`` other vectors with the highest scores: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and ``vector`` (whole numbers); ``is_query`` is an SQL
    condition that chooses the queries. The score is the inner product; ties go to the
    smaller vec_id. Zero vectors take part and score 0. Of rows that share a vec_id one
    takes part. With fewer vectors than ``count``, all are returned.
    """
    rows = one_per_id(vectors.select("vec_id", "vector"))
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    rows = stored(rows, "search-vectors")
    most, greatest = rows.agg(F.max(squares), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    longest, component = math.sqrt(most or 0), least_type(greatest or 0)
    # Any pivots give right results, so that a bounded sample is enough for them.
    sample = matrix(pa.array([row.vector for row in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()], pa.list_(pa.int64())))
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    table = PivotTable(sample, longest)
    # Products of doubles are exact as long as no sum can reach 2**53.
    number = np.float64 if longest**2 < 2**52 else np.int64

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1))
            away = table.of_vectors(vectors) if batch.num_rows else np.zeros((0, 1))
            columns = [pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1)), batch.column(0), packed(vectors, component)]
            yield pa.RecordBatch.from_arrays(columns, names=["cell", "away", "vec_id", "vector"])

    cells = stored(rows.mapInArrow(place, "cell int, away double, vec_id long, vector binary"), "search-cells")
    rings = {r.cell: (r.inner, r.outer) for r in cells.groupBy("cell").agg(F.min("away").alias("inner"), F.max("away").alias("outer")).collect()}
    held = cells.drop("away")

    def visit(own_cell: bool):
        """Cells to search for queries (vec_id, vector, worst): their own, or the others that may hold results."""
        numbers = np.array(sorted(rings))
        inner, outer = np.array([rings[c] for c in numbers]).T

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                queries = unpacked(batch.column(1), component)
                away = table.of_queries(queries)[:, numbers]
                wanted = np.arange(len(numbers)) == away.argmin(axis=1)[:, None]
                if not own_cell:
                    lengths, factors = np.sqrt((queries.astype(float) ** 2).sum(axis=1)), table.factors(queries)
                    reach = np.array([math.inf if w is None else table.reach(n, f, w) for n, f, w in zip(lengths, factors, batch.column(2).to_pylist(), strict=True)])
                    wanted = ~wanted & (np.maximum(away - outer, inner - away) <= reach[:, None])
                query, cell = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(numbers[cell], pa.int32()), *(c.take(pa.array(query)) for c in batch.columns)], names=["cell", "vec_id", "vector", "worst"])

        return run

    def search(asked: pa.Table, part: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and part.num_rows:
            ids, own = part["vec_id"].to_numpy(), unpacked(part["vector"], component)
            away, own = np.ascontiguousarray(table.of_vectors(own).T), own.astype(number)
            queries = unpacked(asked["vector"], component)
            for query_id, query, query_away, worst in zip(asked["vec_id"].to_pylist(), queries.astype(number), table.of_queries(queries), asked["worst"].to_pylist(), strict=True):
                least = -math.inf if worst is None else worst
                found += [(query_id, *one) for one in best_in_part(table, away, ids, own, query_id, query, query_away, least, count)]
        columns = zip(*found, strict=True) if found else [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    asked_schema, found_schema = "cell int, vec_id long, vector binary, worst long", "query_id long, vec_id long, score long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    queries = held.filter(is_query).select("vec_id", "vector")
    at_home = queries.withColumn("worst", F.lit(None).cast("long")).mapInArrow(visit(own_cell=True), asked_schema)
    home = stored(best(meet(at_home, held, "cell", HELD, ASKED).applyInArrow(search, found_schema)), "search-own-cells")
    known = home.filter(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("worst"))
    beyond = stored(queries.join(known, "vec_id", "left").select("vec_id", "vector", "worst").mapInArrow(visit(own_cell=False), asked_schema), "search-visits")
    found = home.drop("rank").unionByName(meet(beyond, held, "cell", HELD, ASKED).applyInArrow(search, found_schema))
    return best(found).select("query_id", "rank", "vec_id", "score")
