"""Reports without reference SQL, against brute-force pandas versions on small data.

The brute force starts from layers already checked against SQL (the
enriched fact, silver tables, histories), collected to pandas.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal, ROUND_HALF_UP
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise import jobs
from rentwise.plans import quality, revenue
from rentwise.sources import tables
from rentwise.sources.schemas import EXTRACT_COLUMNS


def r2(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def enriched(spark, odd_dir):
    pdf = jobs.enriched_fact(spark, odd_dir).toPandas()
    pdf["revenue"] = [
        (Decimal(30 - a) * p) if (h == 1 and a is not None and not pd.isna(a) and p is not None) else None
        for a, p, h in zip(pdf["availability_30"], pdf["price"], pdf["has_availability"])
    ]
    pdf["month"] = pd.to_datetime(pdf["scraped_date"]).dt.strftime("%Y-%m")
    return pdf


def test_host_revenue_concentration(spark, odd_dir, enriched):
    got = {r["area"]: r for r in jobs.host_revenue_concentration(spark, odd_dir).collect()}
    rows = enriched[enriched["revenue"].notna()]
    expected = {}
    for area, g in rows.groupby(rows["listing_neighbourhood"].fillna("<null-area>"), dropna=False):
        per_host = g.groupby("host_id")["revenue"].sum()
        per_host = per_host[per_host > 0]
        if per_host.empty:
            continue
        total = sum(per_host)
        top = max(per_host.items(), key=lambda kv: (kv[1], -kv[0]))
        expected[None if area == "<null-area>" else area] = (len(per_host), float(total), top[0], r2(100 * top[1] / total), float(sum((v / total) ** 2 for v in per_host)))
    assert set(got) == set(expected)
    for area, (hosts, total, top, share, hhi) in expected.items():
        row = got[area]
        assert (row["hosts"], row["top_host_id"], row["top_host_share"]) == (hosts, top, share)
        assert row["total_revenue"] == pytest.approx(total) and row["hhi"] == pytest.approx(hhi)


def test_area_monthly_revenue_trend(spark, odd_dir, enriched):
    got = {(r["area"], r["month"]): r for r in jobs.area_monthly_revenue_trend(spark, odd_dir).collect()}
    e = enriched.assign(area=enriched["listing_neighbourhood"])
    groups = {}
    for (area, month), g in e.groupby([e["area"].fillna("<null-area>"), "month"]):
        revenue = sum((v for v in g["revenue"] if v is not None), Decimal(0))
        active = g.loc[g["has_availability"] == 1, "listing_id"].nunique()
        groups[(None if area == "<null-area>" else area, month)] = (revenue, active)
    assert set(got) == set(groups)

    def index(month):
        y, m = month.split("-")
        return int(y) * 12 + int(m)

    for (area, month), (revenue, active) in groups.items():
        row = got[(area, month)]
        assert row["revenue"] == pytest.approx(float(revenue))
        assert row["active_listings"] == active
        assert row["revenue_per_active_listing"] == (r2(revenue / active) if active else None)
        window = [v[0] for (a, m), v in groups.items() if a == area and 0 <= index(month) - index(m) <= 2]
        assert row["trailing_3m_revenue"] == r2(sum(window) / len(window))
        prev = [v[0] for (a, m), v in groups.items() if a == area and index(month) - index(m) == 1]
        expected_change = r2(100 * (revenue - prev[0]) / prev[0]) if prev and prev[0] != 0 else None
        assert row["mom_change_pct"] == expected_change


def test_price_change_by_listing_month(spark, odd_dir):
    silver = jobs.silver_listings(spark, odd_dir).toPandas()
    silver = silver[silver["price"].notna()]
    silver["m"] = [d.year * 12 + d.month for d in silver["scraped_date"]]
    latest = {}
    for key, g in silver.groupby(["listing_id", "m"]):
        best = max(zip(g["scraped_date"], g["price"]))
        latest[key] = best[1]
    got = {(r["listing_id"], r["month"]): r for r in jobs.price_change_by_listing_month(spark, odd_dir).collect()}
    assert len(got) == len(latest)
    for (listing, m), price in latest.items():
        month = f"{(m - 1) // 12:04d}-{(m - 1) % 12 + 1:02d}"
        row = got[(listing, month)]
        prev = latest.get((listing, m - 1))
        assert row["price"] == price and row["prev_price"] == prev
        assert row["pct_change"] == (r2(100 * (price - prev) / prev) if prev else None)


def test_attribute_change_log(spark, odd_dir):
    hosts = jobs.host_history(spark, odd_dir).toPandas().sort_values(["host_id", "valid_from"])
    expected = set()
    attrs = ["host_name", "host_since", "host_is_superhost", "host_neighbourhood"]
    for host, g in hosts.groupby("host_id"):
        rows = g.to_dict("records")
        for before, after in zip(rows, rows[1:]):
            for a in attrs:
                old, new = before[a], after[a]
                old = None if old is None or (isinstance(old, float) and math.isnan(old)) else str(old)
                new = None if new is None or (isinstance(new, float) and math.isnan(new)) else str(new)
                if old != new:
                    expected.add((host, str(after["valid_from"]), a, old, new))
    log = jobs.attribute_change_log(spark, odd_dir).where("entity = 'host'").collect()
    got = {(r["entity_id"], str(r["changed_on"]), r["attribute"], r["old_value"], r["new_value"]) for r in log}
    assert got == expected and len(log) == len(expected)


def test_listing_churn(spark, odd_dir):
    prop = jobs.silver_property(spark, odd_dir).toPandas()
    prop["m"] = [d.year * 12 + d.month - 1 for d in prop["scraped_date"]]
    present = set(zip(prop["listing_id"], prop["listing_neighbourhood"].fillna("<null-area>"), prop["m"]))
    months_of = {}
    for listing, _, m in present:
        months_of.setdefault(listing, set()).add(m)
    latest = max(prop["m"])
    expected = {}
    for listing, area, m in present:
        key = (area, m)
        listings, new, gone = expected.get(key, (0, 0, 0))
        expected[key] = (listings + 1, new + (m == min(months_of[listing])), gone)
        if m + 1 <= latest and (m + 1) not in months_of[listing]:
            k2 = (area, m + 1)
            a, b, c = expected.get(k2, (0, 0, 0))
            expected[k2] = (a, b, c + 1)
    got = {
        (r["area"] if r["area"] is not None else "<null-area>", int(r["month"][:4]) * 12 + int(r["month"][5:]) - 1): (r["listings"], r["new_listings"], r["gone_listings"])
        for r in jobs.listing_churn_by_area_month(spark, odd_dir).collect()
    }
    assert got == expected


def test_approximate_reports_within_bounds(spark, odd_dir, enriched):
    approx = {(r["listing_neighbourhood"], r["month_year"]): r for r in jobs.approx_mart_listing_neighbourhood(spark, odd_dir).collect()}
    e = enriched.assign(month_year=pd.to_datetime(enriched["scraped_date"]).dt.strftime("%m/%Y"))
    for (area, month), g in e.groupby([e["listing_neighbourhood"].fillna("<null-area>"), "month_year"]):
        row = approx[(None if area == "<null-area>" else area, month)]
        assert row["row_count"] == len(g)
        exact = g["host_id"].nunique()
        assert abs(row["approx_distinct_hosts"] - exact) <= 0.05 * exact
        prices = sorted(p for p, h in zip(g["price"], g["has_availability"]) if h == 1 and p is not None)
        if not prices:
            assert row["approx_median_active_price"] is None
            continue
        ranks = [i + 1 for i, p in enumerate(prices) if p == row["approx_median_active_price"]]
        assert ranks and min(abs(r - len(prices) / 2) for r in ranks) <= max(1, 0.01 * len(prices)) + 1
    months = {r["month"]: r for r in jobs.approx_distinct_hosts_by_month(spark, odd_dir).collect()}
    for month, g in enriched.groupby("month"):
        pass
    landed = spark.read.parquet(os.path.join(odd_dir, "listing_scrapes.parquet")).toPandas()
    landed["month"] = landed["scraped_date"].str[:7]
    for month, g in landed.groupby("month"):
        row = months[month]
        assert row["row_count"] == len(g)
        assert abs(row["approx_hosts"] - g["host_id"].nunique()) <= 0.02 * g["host_id"].nunique()
        assert abs(row["approx_listings"] - g["listing_id"].nunique()) <= 0.02 * g["listing_id"].nunique()


def test_linear_fit_matches_numpy(spark, small_dir):
    from rentwise.plans import analyses, marts
    from rentwise.plans.warehouse import Warehouse

    wh = Warehouse.from_folder(spark, small_dir)
    points = analyses.revenue_age_points(marts.mart_listing_neighbourhood(wh.enriched_fact), wh.dim_lga_suburb, wh.dim_census).toPandas()
    features = ["median_age_persons", "average_household_size", "median_total_household_income_weekly"]
    points = points.dropna(subset=["mean_revenue", *features])
    x = np.column_stack([np.ones(len(points)), points[features].astype(float).to_numpy()])
    beta = np.linalg.lstsq(x, points["mean_revenue"].astype(float).to_numpy(), rcond=None)[0]
    got = {r["term"]: r for r in jobs.revenue_census_linear_fit(spark, small_dir).collect()}
    assert [got[t]["coefficient"] for t in ["intercept", *features]] == pytest.approx(list(beta), rel=1e-6, abs=1e-6)
    assert all(r["n_points"] == len(points) for r in got.values())


def test_quarantine_reasons(spark):
    base = dict(zip(EXTRACT_COLUMNS, [1, 1, "2020-05-10", 1, "A", "3/9/2015", "t", "S", "Area", "House", "Private room", 2, "$10", "t", 3.0, 1.0, 90.0, 9.0, 9.0, 9.0, 9.0, 9.0]))
    # Rows made up for the test, each breaking one rule (the first one wins).
    cases = [
        ({}, None),
        ({"scraped_date": "2020-02-30"}, "bad_scraped_date"),
        ({"host_since": "31/2/2015"}, "bad_host_since"),
        ({"host_since": "NaN", "price": "ask"}, "bad_price"),
        ({"price": "NaN", "has_availability": None}, "bad_flag"),
        ({"availability_30": 31.0}, "bad_availability"),
        ({"availability_30": 2.5}, "bad_availability"),
        ({"availability_30": float("nan")}, "bad_availability"),
        ({"scraped_date": "bad", "price": "ask"}, "bad_scraped_date"),
    ]
    rows = [tuple({**base, **change}[c] for c in EXTRACT_COLUMNS) + ("01_2020.csv",) for change, _ in cases]
    from fixtures import LISTING_EXTRACT

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_EXTRACT.fields) + ", source_file string"
    df = spark.createDataFrame(rows, schema)
    got = [r["reason"] for r in df.select(quality.quarantine_reason(df).alias("reason")).collect()]
    assert got == [reason for _, reason in cases]


def test_price_of_exactly_five_medians_is_no_outlier(spark):
    """Prices 10.02 twice and 50.10, five times the median; 50.11 is above."""
    rows = [(i, dt.date(2020, 5, 1), Decimal(p), "Alder", 1) for i, p in enumerate(["10.02", "10.02", "10.02", "50.10", "50.11"])]
    facts = spark.createDataFrame(rows, "listing_id long, scraped_date date, price decimal(32,2), listing_neighbourhood string, has_availability int")
    assert [r.listing_id for r in revenue.price_outliers_by_area_month(facts).collect()] == [4]


def test_active_months_of_a_listing_are_counted_once(spark):
    """Also over more months than one number marks, and for listings that were never active."""
    days = [dt.date(2010 + i // 12, i % 12 + 1, 1) for i in range(130)]
    rows = [(1, day, Decimal("1.50"), 29, 1) for day in [*days, *days]] + [(2, days[0], Decimal("1.50"), 29, 0), (2, days[1], None, 29, None)]
    facts = spark.createDataFrame(rows, "listing_id long, scraped_date date, price decimal(32,2), availability_30 int, has_availability int")
    found = {tuple(r) for r in revenue.listing_revenue(facts).collect()}
    assert found == {(1, 260, 260, 130, 390.0), (2, 2, 0, 0, None)}


def test_new_values_and_formats_show_as_drift(spark, scratch):
    from fixtures import write_fixture

    found = {(r.load_month, r.column_name): tuple(r)[2:] for r in jobs.extract_column_drift(spark, write_fixture(spark, scratch)).collect()}
    assert len(found) == 3 * len(EXTRACT_COLUMNS)
    # Rows, missing, distinct, new values, new shapes. In January one price is the word "ask".
    assert [found[month, "price"] for month in ("11_2020", "12_2020", "01_2021")] == [(3, 0, 3, None, None), (5, 0, 5, 4, 0), (4, 0, 4, 3, 1)]
    assert found["12_2020", "host_is_superhost"] == (5, 1, 1, 0, 0)
    assert found["12_2020", "review_scores_rating"] == (5, 1, 4, 2, None)


def test_homes_over_a_night_cap(spark, scratch):
    from fixtures import LISTING_ROWS, write_fixture

    for name, rows in {"once": LISTING_ROWS, "twice": LISTING_ROWS * 2}.items():
        found = jobs.homes_over_night_cap(spark, write_fixture(spark, os.path.join(scratch, name), rows), cap=15).collect()
        # In Alder three homes were let for 60, 50 and 15 nights.
        assert {r.area: tuple(r)[1:] for r in found} == {"Alder": (3, 2, 66.67, 80), "Birch-Vale": (2, 0, 0.0, 0)}


def test_equal_rows_are_counted_by_digest(spark, small_dir):
    """Copies may differ in the sign of a zero; no row's text is shuffled."""
    landed = tables.read_table(spark, small_dir, "listing_scrapes").limit(1)
    given = [landed.withColumn("availability_30", F.lit(v).cast("double")) for v in (0.0, -0.0, float("nan"), float("nan"), None, None, 1.0)]
    rows = reduce(DataFrame.unionByName, given)
    report = quality.landing_file_quality_report(rows)
    assert [(r.row_count, r.distinct_row_count, r.missing_availability_count) for r in report.collect()] == [(7, 4, 4)]
    repeated = quality.duplicate_and_conflicting_scrapes(rows)
    assert [(r.row_count, r.distinct_rows, r.kind) for r in repeated.collect()] == [(7, 4, "conflict")]
    for frame in (report, repeated):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert not any("host_name" in line for line in plan.splitlines() if "hashpartitioning" in line)
