"""Statistics over distributed rows: correlation, least squares, coverage."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.metrics import round_div


def pearson_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson coefficient over rows where both values are present.

    NULL when fewer than two points or either variable is constant (Spark's
    ``corr`` raises on a zero variance under ANSI mode).
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc.cast("double"))
    ys = F.when(both, yc.cast("double"))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def threshold_coverage(df: DataFrame, keys: Sequence[str], value: str, threshold: str, weight: str | None = None) -> DataFrame:
    """Per group: rows, rows with ``value >= threshold`` and their rounded share.

    NULL on either side is not covered. ``weight`` counts a row that many
    times, so a pre-aggregated row can stand for several identical rows.
    """
    w = F.col(weight) if weight else F.lit(1)
    covered = F.coalesce(F.col(value) >= F.col(threshold), F.lit(False))
    grouped = df.groupBy(*keys).agg(
        F.sum(w).cast("bigint").alias("total"),
        F.sum(F.when(covered, w).otherwise(0)).cast("bigint").alias("covered"),
    )
    return grouped.withColumn("pct_covered", round_div(F.lit(100) * F.col("covered"), F.col("total")))


def least_squares(points: DataFrame, y: str, features: Sequence[str]) -> tuple[list[float | None], int]:
    """Ordinary least squares with an intercept, from aggregated moments.

    Spark computes the means and covariances of all columns in one aggregate of a
    fixed size, and the small ``p x p`` system is solved locally. Covariances are kept
    about the running means, so large values lose no digits. Returns the coefficients (intercept
    first) and the number of points; every coefficient is None when the
    points do not determine the fit uniquely.
    """
    names = [f"_x{i}" for i in range(len(features))]
    frame = points.select(*[F.col(f).cast("double").alias(n) for f, n in zip(features, names)], F.col(y).cast("double").alias("_y"))
    p = len(names)
    columns = [*names, "_y"]
    pairs = [(i, j) for i in range(p) for j in range(i, p + 1)]
    moments = frame.agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in columns], *[F.covar_pop(columns[i], columns[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    ).first()
    n = int(moments["n"])
    if n == 0:
        return [None] * (p + 1), 0
    sxx, sxy = np.zeros((p, p)), np.zeros(p)
    for i, j in pairs:
        if j == p:
            sxy[i] = moments[f"c_{i}_{j}"]
        else:
            sxx[i, j] = sxx[j, i] = moments[f"c_{i}_{j}"]
    scale = np.sqrt(np.diag(sxx))
    if n <= p or np.any(scale == 0):
        return [None] * (p + 1), n
    corr = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < p:
        return [None] * (p + 1), n
    beta = np.linalg.solve(sxx, sxy)
    intercept = moments["_y"] - float(np.dot(beta, [moments[c] for c in names]))
    return [float(intercept), *[float(b) for b in beta]], n
