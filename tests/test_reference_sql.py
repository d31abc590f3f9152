"""Spark jobs against the reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from comparison import diff, duckdb_rows
from rentwise import jobs
from rentwise.plans import reference_sql

CHECKED = [
    "bronze_listings",
    "silver_listings",
    "silver_host",
    "silver_property",
    "silver_lga_suburbs",
    "dim_lga_suburb",
    "host_history",
    "property_history",
    "fact_listings",
    "dim_host",
    "dim_property",
    "enriched_fact",
    "mart_listing_neighbourhood",
    "mart_listing_neighbourhood_corrected",
    "mart_property_type",
    "mart_property_type_corrected",
    "mart_host_neighbourhood",
    "mart_host_neighbourhood_corrected",
    "listing_revenue",
    "host_portfolio",
    "late_scrape_rows",
    "top_hosts_by_revenue",
    "superhost_transitions",
    "room_type_mix_by_area",
    "suburb_area_ambiguity",
    "listing_lifecycle",
    "host_lga_concentration",
    "host_lga_concentration_corrected",
    "duplicate_and_conflicting_scrapes",
    "area_demographic_profile",
    "revenue_extremes_demographics",
    "best_listing_types",
    "mortgage_coverage",
    "mortgage_coverage_corrected",
    "host_listing_area_crossmap",
    "superhost_performance_by_month",
    "host_since_cohorts",
    "price_outliers_by_area_month",
    "landing_file_quality_report",
    "review_activity_by_area_month",
    "listing_state_as_of",
    "unmapped_areas_report",
    "occupancy_by_area_month",
    "price_band_mix_by_area",
    "host_tenure_revenue",
    "revenue_extremes_demographics_corrected",
    "age_revenue_correlation",
    "age_revenue_correlation_corrected",
    "best_listing_types_corrected",
    "like_for_like_price_index",
    "published_kpi_restatements",
    "short_stay_versus_rent",
    "check_warehouse_models",
    "homes_over_night_cap",
    "extract_column_drift",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    names, rows = duckdb_rows(data_dir, getattr(reference_sql, f"{name.upper()}_SQL"))
    assert set(df.columns) <= set(names)
    problem = diff(df.collect(), df.columns, names, rows)
    assert problem == "", problem
