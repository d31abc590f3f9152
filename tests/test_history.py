"""History operators: versions, merges and as-of joins against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from rentwise.operators.history import point_in_time_join, scd2_merge, scd2_versions

D = dt.date


def test_versions_chain_without_gaps_and_pick_greatest_tuple(spark):
    rows = [
        (1, D(2020, 1, 1), "a", None),
        (1, D(2020, 1, 1), "a", "x"),  # same-day conflict: the greater tuple wins
        (1, D(2020, 1, 1), None, "z"),
        (1, D(2020, 2, 1), "b", "y"),
        (1, D(2020, 2, 1), "b", "y"),  # repeated row
        (2, D(2020, 1, 5), "c", None),
    ]
    df = spark.createDataFrame(rows, "k long, d date, a string, b string")
    got = sorted(tuple(r) for r in scd2_versions(df, "k", "d", ["a", "b"]).collect())
    assert got == [
        (1, "a", "x", D(2020, 1, 1), D(2020, 2, 1)),
        (1, "b", "y", D(2020, 2, 1), None),
        (2, "c", None, D(2020, 1, 5), None),
    ]


def brute_force_as_of(facts, versions):
    out = []
    for key, day in facts:
        match = [v for v in versions if v[0] == key and v[1] <= day and (v[2] is None or day < v[2])]
        assert len(match) <= 1
        out.append((key, day, match[0][3] if match else None))
    return sorted(out, key=lambda r: (r[0], r[1], r[2] or ""))


def test_point_in_time_join_matches_brute_force(spark):
    rng = random.Random(7)
    versions = []
    for key in range(6):
        starts = sorted(rng.sample(range(1, 60), rng.randint(1, 5)))
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else (None if rng.random() < 0.7 else s + 3)
            versions.append((key, D(2020, 1, 1) + dt.timedelta(s), None if end is None else D(2020, 1, 1) + dt.timedelta(end), f"v{key}-{s}"))
    facts = [(rng.randint(0, 6), D(2020, 1, 1) + dt.timedelta(rng.randint(0, 70))) for _ in range(300)]
    # Odd rows: a fact exactly at a version end and one before any version.
    facts += [(versions[0][0], versions[0][2] or versions[0][1]), (versions[0][0], D(2019, 12, 1))]
    fdf = spark.createDataFrame(facts, "k long, d date")
    vdf = spark.createDataFrame(versions, "k long, valid_from date, valid_to date, attr string")
    joined = point_in_time_join(fdf, vdf, "k", "d", ["attr"])
    assert joined.count() == len(facts)
    got = sorted((tuple(r) for r in joined.collect()), key=lambda r: (r[0], r[1], r[2] or ""))
    assert got == brute_force_as_of(facts, versions)


def test_point_in_time_join_with_timestamp_bounds(spark):
    versions = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), None, "x")], "k long, valid_from timestamp_ntz, valid_to timestamp_ntz, attr string")
    facts = spark.createDataFrame([(1, D(2020, 1, 1)), (1, D(2019, 12, 31))], "k long, d date")
    got = {r["d"]: r["attr"] for r in point_in_time_join(facts, versions, "k", "d", ["attr"]).collect()}
    assert got == {D(2020, 1, 1): "x", D(2019, 12, 31): None}


def test_merge_ignores_late_dates_and_closes_open_versions(spark):
    history = spark.createDataFrame(
        [(1, "a", D(2020, 1, 1), D(2020, 2, 1)), (1, "b", D(2020, 2, 1), None), (2, "c", D(2020, 1, 10), None)],
        "k long, a string, valid_from date, valid_to date",
    )
    batch = spark.createDataFrame(
        [(1, "late", D(2020, 1, 15)), (1, "same", D(2020, 2, 1)), (1, "new", D(2020, 3, 1)), (1, "newer", D(2020, 3, 9)), (3, "n", D(2020, 3, 2))],
        "k long, a string, d date",
    )
    got = sorted(tuple(r) for r in scd2_merge(history, batch, "k", "d", ["a"]).collect())
    assert got == [
        (1, "a", D(2020, 1, 1), D(2020, 2, 1)),
        (1, "b", D(2020, 2, 1), D(2020, 3, 1)),
        (1, "new", D(2020, 3, 1), D(2020, 3, 9)),
        (1, "newer", D(2020, 3, 9), None),
        (2, "c", D(2020, 1, 10), None),
        (3, "n", D(2020, 3, 2), None),
    ]


def test_merging_months_in_order_equals_one_pass(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 5), D(2020, m, rng.randint(1, 28)), rng.choice(["x", "y", None])) for m in range(1, 7) for _ in range(20)]
    df = spark.createDataFrame(rows, "k long, d date, a string")
    history = spark.createDataFrame([], "k long, a string, valid_from date, valid_to date")
    for month in range(1, 7):
        batch = df.where(F.month("d") == month)
        history = spark.createDataFrame(scd2_merge(history, batch, "k", "d", ["a"]).collect(), history.schema)
    once = scd2_versions(df, "k", "d", ["a"])
    assert Counter(tuple(r) for r in history.collect()) == Counter(tuple(r) for r in once.select("k", "a", "valid_from", "valid_to").collect())


def test_each_key_has_one_open_version_and_no_overlap(spark, small_dir):
    from rentwise import jobs

    history = jobs.host_history(spark, small_dir)
    open_per_key = history.groupBy("host_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
    assert open_per_key.where("n != 1").count() == 0
    assert history.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
    assert history.groupBy("host_id", "valid_from").count().where("count > 1").count() == 0
