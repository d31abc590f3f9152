"""Type-2 histories and point-in-time (as-of) joins.

A history holds one version per key and change date with a half-open
validity interval ``[valid_from, valid_to)``; a NULL ``valid_to`` marks the
version still open.

Every operator here first reduces rows to one per ``(key, date)`` with a
partial (map-side) aggregate, so a key that owns a third of all rows still
shuffles only its distinct dates, and windows then run over those few rows
per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def latest_version_per_date(rows: DataFrame, key: str, date_col: str, attrs: Sequence[str]) -> DataFrame:
    """One row per ``(key, date)`` with the greatest attribute tuple.

    Tuples compare column by column in the given order, NULL lowest and text
    by code point, so same-day conflicts resolve the same way wherever and
    in whatever order the rows arrive.
    """
    return (
        rows.groupBy(key, date_col)
        .agg(F.max(F.struct(*[F.col(a) for a in attrs])).alias("_version"))
        .select(key, date_col, *[F.col(f"_version.{a}").alias(a) for a in attrs])
    )


def scd2_versions(rows: DataFrame, key: str, date_col: str, attrs: Sequence[str]) -> DataFrame:
    """Type-2 history with a new version on every date a key was seen.

    Each version is valid from its date until the key's next date; the last
    one stays open. Intervals of one key neither overlap nor leave gaps.
    """
    per_date = latest_version_per_date(rows, key, date_col, attrs)
    chain = Window.partitionBy(key).orderBy(date_col)
    return per_date.select(
        key,
        *attrs,
        F.col(date_col).alias(VALID_FROM),
        F.lead(date_col).over(chain).alias(VALID_TO),
    )


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    date_col: str,
    attrs: Sequence[str],
    load: str | None = None,
) -> DataFrame:
    """Merge rows into a stored history (timestamp strategy).

    A date becomes a version only when it is later than every date that its key
    had before (any date for a new key); equal or older dates are late data and
    are ignored. Accepted dates chain among themselves and the key's open
    version closes at the earliest of them. Closed versions are unchanged and
    keys absent from the batch stay open.

    The batch is one load, or several when ``load`` names an integer column that
    numbers them in order: dates are then late if an earlier load had one as
    recent, and the result is that of merging one load after another.

    ``history`` may be the open versions alone, as only they decide and change.
    One shuffle of it plus the pre-aggregated batch by key; both windows reuse
    that partitioning.
    """
    order = F.lit(0) if load is None else F.col(load).cast("int")
    stored = history.select(key, *attrs, VALID_FROM, VALID_TO, F.lit(None).cast("int").alias("_load"))
    candidates = (
        batch.withColumn("_load", order)
        .groupBy(key, date_col, "_load")
        .agg(F.max(F.struct(*attrs)).alias("_version"))
        .select(key, *[f"_version.{a}" for a in attrs], F.col(date_col).alias(VALID_FROM), F.lit(None).cast(history.schema[VALID_TO].dataType).alias(VALID_TO), "_load")
    )
    # Stored versions sort first, as loads before all others.
    loads_before = Window.partitionBy(key).orderBy(F.coalesce("_load", F.lit(-1))).rangeBetween(Window.unboundedPreceding, -1)
    both = stored.unionByName(candidates).withColumn("_latest", F.max(VALID_FROM).over(loads_before))
    kept = both.where(F.col("_load").isNull() | F.col("_latest").isNull() | (F.col(VALID_FROM) > F.col("_latest")))
    next_from = F.lead(VALID_FROM).over(Window.partitionBy(key).orderBy(VALID_FROM))
    return kept.select(key, *attrs, VALID_FROM, F.coalesce(VALID_TO, next_from).alias(VALID_TO))


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    attrs: Sequence[str],
    valid_from: str = VALID_FROM,
    valid_to: str = VALID_TO,
    version_key: str | None = None,
) -> DataFrame:
    """Left as-of join: each fact gets the version of its key in force at ``at``.

    In force means ``valid_from <= at < valid_to`` (a NULL ``valid_to`` is
    open). Facts with no version in force keep NULL attributes; the fact's
    row count never changes.

    Plan: resolve the version once per distinct ``(key, at)`` by sorting
    those probes together with the versions of their key and carrying the
    last started version forward (linear, with no facts x versions product),
    then attach it to the facts with an equi-join on ``(key, at)``. The
    equi-join spreads a hot key over its dates, and adaptive execution may
    split a skewed date further or broadcast the resolved side when its
    measured size is small.
    """
    vkey = version_key or key
    order_type = versions.schema[valid_from].dataType
    payload = F.struct(F.col(valid_to).alias("_to"), *[F.col(a) for a in attrs])
    starts = versions.select(
        F.col(vkey).alias(key),
        F.col(valid_from).alias("_t"),
        F.lit(0).alias("_probe"),
        payload.alias("_v"),
    )
    probes = facts.select(key, at).distinct()
    probe_rows = probes.select(
        key,
        F.col(at).cast(order_type).alias("_t"),
        F.lit(1).alias("_probe"),
        F.lit(None).cast(starts.schema["_v"].dataType).alias("_v"),
        F.col(at).alias("_at"),
    )
    timeline = starts.withColumn("_at", F.lit(None).cast(facts.schema[at].dataType)).unionByName(probe_rows)
    upto = Window.partitionBy(key).orderBy("_t", "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.withColumn("_cur", F.last("_v", ignorenulls=True).over(upto)).where(F.col("_probe") == 1)
    in_force = F.col("_cur").isNotNull() & (F.col("_cur._to").isNull() | (F.col("_t") < F.col("_cur._to")))
    resolved = carried.select(
        key,
        F.col("_at").alias(at),
        *[F.when(in_force, F.col(f"_cur.{a}")).alias(a) for a in attrs],
    )
    return facts.join(resolved, on=[key, at], how="left")
