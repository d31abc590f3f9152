"""Physical plan shape: no Python in the hot path, no pair-producing joins, pruned scans."""

from __future__ import annotations

import pytest

from rentwise import jobs

PLANNED = [
    "enriched_fact",
    "mart_listing_neighbourhood",
    "mart_listing_neighbourhood_corrected",
    "mart_property_type",
    "mart_host_neighbourhood_corrected",
    "revenue_extremes_demographics",
    "best_listing_types",
    "host_lga_concentration",
    "mortgage_coverage",
    "mortgage_coverage_corrected",
    "host_portfolio",
    "top_hosts_by_revenue",
    "price_outliers_by_area_month",
    "listing_churn_by_area_month",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_pair_joins(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for operator in FORBIDDEN:
        assert operator not in text, f"{name} plans {operator}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.mart_host_neighbourhood(spark, small_dir))
    listing_scan = [line for line in text.splitlines() if "listing_scrapes" in line and "ReadSchema" in line]
    assert listing_scan
    for line in listing_scan:
        read = line.split("ReadSchema:")[1]
        assert "review_scores_value" not in read and "property_type" not in read


def test_top_hosts_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.top_hosts_by_revenue(spark, small_dir))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["host_portfolio", "area_monthly_revenue_trend", "occupancy_by_area_month", "price_band_mix_by_area", "age_revenue_correlation", "best_listing_types_corrected"])
def test_reports_without_host_attributes_join_no_hosts(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not [line for line in text.splitlines() if "Join" in line and "host_id" in line]


@pytest.mark.parametrize("name", ["mart_listing_neighbourhood_corrected", "mart_property_type"])
def test_marts_copy_no_rows_and_keep_no_median_per_host(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "Expand" not in text
    assert not [line for line in text.splitlines() if "percentile" in line and "keys=" in line and "host_id" in line.split("functions=")[0]]


@pytest.mark.parametrize(("name", "shuffles"), [("enriched_fact", 4), ("mart_property_type", 7), ("mart_property_type_corrected", 7)])
def test_versions_and_hosts_are_shuffled_once(spark, small_dir, name, shuffles):
    """As on tables that are too large to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert text.count("Exchange hashpartitioning") == shuffles


def test_suggested_prices_keep_the_learned_combinations(spark, small_dir):
    assert "InMemoryTableScan" in plan_text(jobs.suggest_nightly_price(spark, small_dir))


def test_drift_copies_no_row_for_each_column(spark, small_dir):
    assert "Generate" not in plan_text(jobs.extract_column_drift(spark, small_dir))


def test_revenue_divides_rows_by_listing_once(spark, small_dir):
    assert plan_text(jobs.listing_revenue(spark, small_dir)).count("Exchange hashpartitioning") == 1


def test_portfolio_counts_after_versions_are_joined(spark, small_dir):
    """The groups of its distinct counts aren't made in the tasks that join versions."""
    text = plan_text(jobs.host_portfolio(spark, small_dir))
    assert "REPARTITION_BY_COL" in text[text.index("Expand") : text.index("Join")]
