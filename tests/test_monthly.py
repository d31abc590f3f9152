"""The lasting warehouse: however months are added, the stored tables are the same, and a month touches only what it must."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import LISTING_ROWS, write_fixture
from rentwise import jobs
from rentwise.plans import bronze, marts, silver, star
from rentwise.plans.monthly import LAYERS, MonthlyWarehouse
from rentwise.sources.tables import read_raw_listings, read_table

MONTHS = ["11_2020", "12_2020", "01_2021"]

# Made up for the tests: a row scraped in November that arrives in the December file,
# earlier than the host's and after the listing's stored version of that month.
LATE = (105, "2020-11-05", 3, "t", "Late Suburb", "Birch-Vale", "Entire home/apt", "10", "t", 1.0, 90.0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The fixture tables with one late row."""
    made = write_fixture(spark, str(tmp_path_factory.mktemp("made")), LISTING_ROWS + [LATE])
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("data")), LISTING_ROWS)
    landed = read_table(spark, made, "listing_scrapes")
    late = F.when(F.col("scraped_date") == "2020-11-05", "12_2020.csv").otherwise(F.col("source_file"))
    landed.withColumn("source_file", late).write.mode("overwrite").parquet(os.path.join(folder, "listing_scrapes.parquet"))
    return folder


def rows(df):
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.collect())


def contents(warehouse):
    return {name: rows(warehouse.table(name)) for name in LAYERS}


@pytest.fixture(scope="module")
def straight(spark, folder, tmp_path_factory):
    """(location, report, contents) of a warehouse that one run built."""
    location = str(tmp_path_factory.mktemp("straight"))
    report = rows(jobs.run_monthly_warehouse(spark, folder, location))
    return location, report, contents(MonthlyWarehouse(spark, location))


def test_every_table_after_every_month(spark, folder, straight):
    """Counts are those of the single queries over the rows loaded by then."""
    _, report, tables = straight
    counted = {(month, name): n for month, name, _, n in report}
    assert counted.keys() == {(m, name) for m in MONTHS for name in LAYERS}
    raw = read_raw_listings(spark, folder)
    for last, month in enumerate(MONTHS, 1):
        assert counted[month, "silver_host"] == raw.where(F.col("load_month").isin(MONTHS[:last])).count()
    assert {name: counted["01_2021", name] for name in LAYERS} == {name: sum(found.values()) for name, found in tables.items()}
    for name in ("bronze_listings", "silver_listings", "silver_host", "silver_property", "fact_listings", "dim_lga_suburb", "dim_census"):
        assert tables[name] == rows(getattr(jobs, name)(spark, folder))


def test_marts_equal_a_rebuild_from_the_histories(spark, folder, straight):
    warehouse = MonthlyWarehouse(spark, straight[0])
    fact = star.fact_listings(silver.silver_listings(bronze.bronze_listings(read_raw_listings(spark, folder))))
    hosts, listings = (warehouse.table(name) for name in ("dim_host", "dim_property"))
    enriched = star.enriched_fact(fact, hosts, listings, histories_from_same_rows=False)
    assert straight[2]["mart_listing_neighbourhood"] == rows(marts.mart_listing_neighbourhood(enriched))
    assert straight[2]["mart_property_type"] == rows(marts.mart_property_type(enriched))
    assert straight[2]["mart_host_neighbourhood"] == rows(marts.mart_host_neighbourhood(enriched, warehouse.table("silver_lga_suburbs")))
    assert rows(jobs.refresh_month_incremental(spark, folder, "01_2021")) == rows(marts.mart_listing_neighbourhood(enriched, marts.CORRECTED))


def test_late_rows_open_no_versions(spark, straight):
    starts = [str(v[5]) for v in straight[2]["host_history"] if v[0] == 3]
    assert sorted(starts) == ["2020-11-10", "2020-12-10"]


def test_repeated_run_writes_nothing(spark, folder, straight):
    location, report, _ = straight
    files = {os.path.join(base, f) for base, _, names in os.walk(location) for f in names}
    assert rows(jobs.run_monthly_warehouse(spark, folder, location)) == report
    assert {os.path.join(base, f) for base, _, names in os.walk(location) for f in names} == files
    assert rows(spark.sql("SELECT * FROM mart_property_type")) == straight[2]["mart_property_type"]


def test_month_rewrites_only_the_buckets_it_touches(spark, folder, scratch):
    raw = read_raw_listings(spark, folder)
    warehouse = MonthlyWarehouse(spark, scratch, mart_names=(), buckets=64)
    warehouse.add_months(raw, MONTHS[:2], at_once=True)
    before = warehouse.pieces("host_history")
    warehouse.add_months(raw.where("host_id = 1"), ["01_2021"])
    after = warehouse.pieces("host_history")
    bucket = spark.range(1).select(F.pmod(F.hash(F.lit(1).cast("long")), F.lit(64))).first()[0]
    changed = {name for name in after if before.get(name) != after[name]}
    assert changed == {f"open-{bucket}", "closed-01_2021"} and len(before) > 3


def test_months_at_once_and_one_by_one(spark, folder, straight):
    assert rows(jobs.scd2_merge_month(spark, folder, "01_2021")) == straight[2]["host_history"]


def test_reload_replaces_a_month(spark, folder, scratch):
    raw = read_raw_listings(spark, folder)
    warehouse = MonthlyWarehouse(spark, scratch, mart_names=())
    warehouse.add_months(raw, MONTHS, at_once=True)
    warehouse.add_months(raw.where("load_month = '12_2020' AND host_id = 1"), ["12_2020"], reload=["12_2020"])
    left = raw.where("load_month != '12_2020' OR host_id = 1")
    assert warehouse.table("bronze_listings").count() == left.count()
    assert warehouse.table("host_history").where("host_id = 2").count() == 2
    assert warehouse.months() == MONTHS


def test_no_rows_and_unknown_file_names(spark, folder, scratch):
    landed = read_table(spark, folder, "listing_scrapes")
    empty, odd = os.path.join(scratch, "empty"), os.path.join(scratch, "odd")
    landed.limit(0).write.parquet(os.path.join(empty, "listing_scrapes.parquet"))
    assert jobs.scd2_merge_month(spark, empty).count() == jobs.refresh_month_incremental(spark, empty).count() == 0
    landed.withColumn("source_file", F.lit("extract.txt")).write.parquet(os.path.join(odd, "listing_scrapes.parquet"))
    with pytest.raises(ValueError, match="extract.txt"):
        jobs.scd2_merge_month(spark, odd)
