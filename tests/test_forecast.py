"""Revenue forecasts: their error, and what they may and may not depend on."""

from __future__ import annotations

import os
import statistics

import pytest
from pyspark.sql import functions as F

from fixtures import LISTING_ROWS, write_fixture
from rentwise import jobs
from rentwise.plans.forecast import forecast_listing_revenue
from rentwise.plans.warehouse import Warehouse


def _error(pairs: list[tuple[float, float]]) -> float:
    return statistics.fmean(abs(x - actual) / (x + actual) if x + actual else 0.0 for x, actual in pairs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_beats_the_month_before(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    found = jobs.forecast_listing_revenue(spark, data).collect()
    fact = Warehouse.from_folder(spark, data).fact_listings.select("listing_id", "scraped_date", "price", "availability_30", "has_availability").toPandas()
    fact["month"] = [f"{day:%Y-%m}" for day in fact.scraped_date]
    latest, before = sorted(set(fact.month))[-1], sorted(set(fact.month))[-2]
    assert {r.listing_id for r in found} == set(fact.listing_id[fact.month == before]) and len({r.listing_id for r in found}) == len(found)
    assert all(r.forecast_revenue >= 0 for r in found)
    active = fact[(fact.has_availability == 1) & fact.price.notna() & fact.availability_30.notna()]
    revenue = ((30 - active.availability_30) * active.price.astype(float)).groupby([active.month, active.listing_id]).mean()
    for row in found:
        assert row.previous_revenue == pytest.approx(revenue.get((before, row.listing_id)))
        assert row.actual_revenue == pytest.approx(revenue.get((latest, row.listing_id)))
    both = [r for r in found if r.previous_revenue is not None and r.actual_revenue is not None]
    assert _error([(r.forecast_revenue, r.actual_revenue) for r in both]) <= 0.9 * _error([(r.previous_revenue, r.actual_revenue) for r in both])


def test_later_rows_change_no_forecast(spark, small_dir):
    fact = Warehouse.from_folder(spark, small_dir).fact_listings
    forecasts = lambda rows: {r.listing_id: round(r.forecast_revenue, 6) for r in forecast_listing_revenue(rows, "2021-01").collect()}
    later = F.col("scraped_date") >= "2021-01-01"
    dearer = fact.withColumn("price", F.when(later, F.col("price") * 7).otherwise(F.col("price")))
    expected = forecasts(fact)
    assert expected and forecasts(dearer) == expected == forecasts(fact.where(~later))


def test_little_history(spark, scratch):
    folder = write_fixture(spark, scratch)
    # In November listing 103 is inactive; 101 earned 1,000 and 105 earned 6,000.
    first = {r.listing_id: (r.previous_revenue, r.forecast_revenue, r.actual_revenue) for r in jobs.forecast_listing_revenue(spark, folder, "2020-12").collect()}
    assert first == {101: (1000, 1000, 2000), 103: (None, 3500, 1500), 105: (6000, 6000, 2400)}
    inactive = write_fixture(spark, os.path.join(scratch, "inactive"), [(*row[:8], "f", *row[9:]) for row in LISTING_ROWS])
    assert {r.forecast_revenue for r in jobs.forecast_listing_revenue(spark, inactive).collect()} == {0.0}
    assert jobs.forecast_listing_revenue(spark, folder, "2020-11").count() == 0
