"""Marts and analyses on the twelve-row fixture, against values worked out by hand."""

from __future__ import annotations

import pytest

from fixtures import write_fixture
from rentwise import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_histories(spark, folder):
    hosts = jobs.host_history(spark, folder).collect()
    listings = jobs.property_history(spark, folder).collect()
    assert len(hosts) == 10 and sum(r["valid_to"] is None for r in hosts) == 4
    assert len(listings) == 12 and sum(r["valid_to"] is None for r in listings) == 6
    assert jobs.enriched_fact(spark, folder).count() == 12


LITERAL = {
    ("Alder", "11/2020"): (50.0, 100, 100, 100.0, 100.0, 2, 50.0, 90.0, -50.0, None, 40, 1000.0),
    ("Alder", "12/2020"): (100.0, 50, 200, 100.0, 116.67, 2, 50.0, 85.0, 200.0, -100.0, 65, 2166.67),
    ("Alder", "01/2021"): (100.0, 120, 120, 120.0, 120.0, 2, 50.0, 92.0, None, None, 50, 3600.0),
    ("Birch-Vale", "11/2020"): (100.0, 1200, 1200, 1200.0, 1200.0, 1, 0.0, 100.0, None, -100.0, 5, 6000.0),
    ("Birch-Vale", "12/2020"): (100.0, 300, 1200, 750.0, 750.0, 2, 50.0, 85.0, 100.0, None, 2, 1200.0),
    ("Birch-Vale", "01/2021"): (None, None, None, None, None, 1, 100.0, None, None, None, 25, None),
    ("Nowhere", "01/2021"): (None, None, None, None, None, 1, 0.0, None, None, None, 30, None),
}

CORRECTED_CHANGES = {
    ("Alder", "11/2020"): dict(percentage_change_active_listings=None, total_stays=10),
    ("Alder", "12/2020"): dict(superhost_rate=100.0),
    ("Alder", "01/2021"): dict(superhost_rate=100.0, percentage_change_active_listings=-33.33),
    ("Birch-Vale", "11/2020"): dict(percentage_change_inactive_listings=None),
    # Stays are summed over active rows only; with none, the sum is NULL.
    ("Birch-Vale", "01/2021"): dict(active_listing_rate=0.0, percentage_change_active_listings=-100.0, total_stays=None),
    ("Nowhere", "01/2021"): dict(active_listing_rate=0.0, total_stays=None),
}

KPI = [
    "active_listing_rate",
    "min_active_price",
    "max_active_price",
    "median_active_price",
    "avg_active_price",
    "distinct_hosts",
    "superhost_rate",
    "avg_active_review_score",
    "percentage_change_active_listings",
    "percentage_change_inactive_listings",
    "total_stays",
    "avg_estimated_revenue_per_active_listing",
]


def _as_floats(row):
    return {k: (float(v) if v is not None and not isinstance(v, str) else v) for k, v in row.items()}


@pytest.mark.parametrize("corrected", [False, True])
def test_area_mart(spark, folder, corrected):
    job = jobs.mart_listing_neighbourhood_corrected if corrected else jobs.mart_listing_neighbourhood
    got = by_key(job(spark, folder), "listing_neighbourhood", "month_year")
    assert set(got) == set(LITERAL)
    for key, values in LITERAL.items():
        expected = dict(zip(KPI, values))
        if corrected:
            expected.update(CORRECTED_CHANGES.get(key, {}))
        actual = {k: got[key][k] for k in KPI}
        assert _as_floats(actual) == _as_floats(expected), key


HOST_MART = {
    ("Alder", "11/2020"): (1000.0, 1000.0, False),
    ("Alder", "12/2020"): (2500.0, 5000.0, False),
    ("Alder", "01/2021"): (3600.0, 3600.0, False),
    ("Birch-Vale", "11/2020"): (1500.0, 1500.0, True),
    ("Birch-Vale", "12/2020"): (750.0, 1500.0, False),
    ("Birch-Vale", "01/2021"): (7500.0, 7500.0, True),
    (None, "11/2020"): (6000.0, 6000.0, False),
    (None, "12/2020"): (2400.0, 2400.0, False),
    (None, "01/2021"): (2400.0, 2400.0, True),
}


@pytest.mark.parametrize("corrected", [False, True])
def test_host_mart(spark, folder, corrected):
    job = jobs.mart_host_neighbourhood_corrected if corrected else jobs.mart_host_neighbourhood
    got = by_key(job(spark, folder), "host_neighbourhood_lga", "month_year")
    assert set(got) == set(HOST_MART)
    for key, (mean, per_host, null_when_corrected) in HOST_MART.items():
        if corrected and null_when_corrected:
            mean = per_host = None
        assert (got[key]["avg_estimated_revenue"], got[key]["estimated_revenue_per_host"]) == (mean, per_host), key


def test_revenue_extremes(spark, folder):
    got = by_key(jobs.revenue_extremes_demographics(spark, folder), "listing_neighbourhood")
    assert {k: (v["revenue_rank"], v["revenue_per_active_listing"]) for k, v in got.items()} == {
        ("Birch-Vale",): ("TOP 3", 2400.0),
        ("Alder",): ("TOP 3", 2255.56),
    }
    assert got[("Alder",)]["median_age_persons"] == 30
    assert got[("Birch-Vale",)]["total_population"] == 30000


def test_age_revenue_correlation(spark, folder):
    assert jobs.age_revenue_correlation(spark, folder).first()["correlation_coefficient"] == pytest.approx(1.0)


@pytest.mark.parametrize("corrected, expected", [(False, {"SAME LGA": 2, "DIFFERENT LGA": 1}), (True, {"SAME LGA": 1, "DIFFERENT LGA": 1})])
def test_host_concentration(spark, folder, corrected, expected):
    job = jobs.host_lga_concentration_corrected if corrected else jobs.host_lga_concentration
    assert {r["lga_distribution"]: r["num_hosts"] for r in job(spark, folder).collect()} == expected


@pytest.mark.parametrize(
    "corrected, expected",
    [
        (False, {("10002", "Birch-Vale"): (2, 2, 100.0), ("UNMAPPED", "UNMAPPED"): (1, 0, 0.0)}),
        (True, {("10002", "Birch-Vale"): (1, 0, 0.0), ("UNMAPPED", "UNMAPPED"): (1, 0, 0.0)}),
    ],
)
def test_mortgage_coverage(spark, folder, corrected, expected):
    job = jobs.mortgage_coverage_corrected if corrected else jobs.mortgage_coverage
    rows = job(spark, folder).collect()
    got = {(r["lga_code"], r["lga_name"]): (r["total_single_hosts"], r["covered_hosts"], r["pct_covered"]) for r in rows}
    assert got == expected
    assert [r["pct_covered"] for r in rows] == sorted([r["pct_covered"] for r in rows], reverse=True)


def test_best_listing_types(spark, folder):
    rows = jobs.best_listing_types(spark, folder).collect()
    assert {r["listing_neighbourhood"] for r in rows} == {"Alder", "Birch-Vale", "Nowhere"}
    assert [r["listing_neighbourhood"] for r in rows] == sorted(r["listing_neighbourhood"] for r in rows)
