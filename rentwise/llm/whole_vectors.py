"""Vectors as whole numbers, and searches of many of them by many queries in blocks.

Whole numbers make scores and distances exact: they don't depend on the order in
which products are added, so a result is the same however the work is divided.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

#: Most vectors and queries, about, that meet in one group.
HELD, ASKED = 8192, 1024


def whole_vectors(embeddings: DataFrame, scale: int, *columns: str) -> DataFrame:
    """vec_id, ``columns`` and ``vector``: each component x of ``embedding`` as floor(scale * x).

    Left out are vectors that are null or hold null or non-finite components, those
    so long that scores of theirs might not fit 64 bits, and rows without vec_id.
    """
    components = F.transform(F.col("embedding"), lambda x: x.cast("double") * scale)
    usable = embeddings.select("vec_id", *columns, components.alias("scaled")).filter(
        F.col("vec_id").isNotNull() & F.col("scaled").isNotNull()
        # Comparisons with null count as false here, and NaN is greater than any number.
        & F.forall("scaled", lambda x: F.coalesce(x * x * F.greatest(F.size("scaled"), F.lit(1)) < 2.0**60, F.lit(False)))
    )
    return usable.select("vec_id", *columns, F.transform("scaled", lambda x: F.floor(x)).alias("vector"))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """Of rows that share a vec_id, the one with the greatest vector (then other columns); shorter vectors end in zeros."""
    dimension = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    others = [c for c in vectors.columns if c not in ("vec_id", "vector")]
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dimension) - F.size("vector"))).alias("vector")
    rows = vectors.groupBy("vec_id").agg(F.max(F.struct(filled, *others)).alias("row"))
    return rows.select("vec_id", *[F.col(f"row.{c}").alias(c) for c in [*others, "vector"]])


def meet(asked: DataFrame, held: DataFrame, key: str | None = None, most_held: int | None = None, most_asked: int | None = None) -> PandasCogroupedOps:
    """Both frames, grouped so that each query meets each vector of its ``key`` in exactly one group.

    A group has about ``most_held`` (``HELD``) vectors and ``most_asked`` (``ASKED``) queries
    at most. The larger groups may be, the fewer copies of rows are sent to them.

    Without a key it meets all of them. A key with many vectors or queries is dealt over
    several groups by vec_id. So no group grows with the tables, and a key that most
    rows share is no burden.
    """
    # Queries are often rows of the other frame; new columns tell the two apart.
    asked = asked.toDF(*asked.columns)
    most_held, most_asked = most_held or HELD, most_asked or ASKED

    def groups(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    if key is None:
        parts, blocks = max(1, math.ceil(held.count() / most_held)), max(1, math.ceil(asked.count() / most_asked))
        gridded = lambda rows: rows.select("*", F.lit(parts).alias("parts"), F.lit(blocks).alias("blocks"))
    else:
        grid = groups(held, most_held, "parts").join(groups(asked, most_asked, "blocks"), key)
        gridded = lambda rows: rows.join(grid, key)

    def dealt(rows: DataFrame, own: str, other: str) -> GroupedData:
        place = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        return gridded(rows).select(*rows.columns, place, copies).groupBy(*[key] * bool(key), "part", "block")

    return dealt(asked, "block", "part").cogroup(dealt(held, "part", "block"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with one row each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def least_type(greatest: int) -> np.dtype:
    """The smallest type of whole numbers that holds every number up to ``greatest`` and its negative."""
    return np.dtype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if greatest <= np.iinfo(t).max))


def packed(rows: np.ndarray, number: np.dtype) -> pa.Array:
    """The rows of a matrix as bytes, a fraction of the size of lists."""
    return pa.array([row.tobytes() for row in rows.astype(number)], pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, number: np.dtype) -> np.ndarray:
    """The matrix whose rows were :func:`packed`."""
    return np.frombuffer(b"".join(column.to_pylist()), number).reshape(len(column), -1) if len(column) else np.zeros((0, 0), number)
