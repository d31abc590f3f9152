"""Ranking, top-k with ties, and top-and-bottom-k selections.

These rank small, already aggregated inputs (one row per area or per group
of a report). Unpartitioned ranks gather their input into one task, which is
only ever used on inputs bounded by the number of areas; per-group ranks
partition by the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(value: str, descending: bool = True, nulls_first: bool | None = None, partition_by: Sequence[str] = ()) -> Column:
    """Rank with gaps (ties share a rank) by one measure.

    By default NULL sorts as the largest value: first when descending, last
    when ascending.
    """
    c = F.col(value)
    if nulls_first is None:
        nulls_first = descending
    if descending:
        order = c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    else:
        order = c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    window = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    return F.rank().over(window)


def top_k_with_ties(df: DataFrame, value: str, k: int, descending: bool = True, nulls_first: bool | None = None, partition_by: Sequence[str] = (), rank_col: str = "_rank") -> DataFrame:
    """Rows ranked ``k`` or better; ties at rank ``k`` all stay, so more than ``k`` may return."""
    ranked = df.withColumn(rank_col, rank_by(value, descending, nulls_first, partition_by))
    return ranked.where(F.col(rank_col) <= k)


def top_bottom_k(df: DataFrame, value: str, k: int, label_col: str = "revenue_rank", drop_nulls: bool = False) -> DataFrame:
    """Both ends of a ranking, labelled ``TOP k`` or ``BOTTOM k``.

    Descending ranks put NULL first and ascending ones put it last. A row in
    both ends appears once, as top. ``drop_nulls`` leaves rows without a
    value out before ranking.
    """
    src = df.where(F.col(value).isNotNull()) if drop_nulls else df
    ranked = src.select(
        "*",
        rank_by(value, descending=True, nulls_first=True).alias("_top"),
        rank_by(value, descending=False, nulls_first=False).alias("_bottom"),
    )
    kept = ranked.where((F.col("_top") <= k) | (F.col("_bottom") <= k))
    label = F.when(F.col("_top") <= k, F.lit(f"TOP {k}")).otherwise(F.lit(f"BOTTOM {k}"))
    return kept.withColumn(label_col, label).drop("_top", "_bottom")
