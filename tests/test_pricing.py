"""Price index laws, the error of suggested prices, restated figures and planted faults in models."""

from __future__ import annotations

import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from fixtures import LISTING_ROWS, write_fixture
from rentwise import jobs
from rentwise.plans import quality
from rentwise.plans.warehouse import Warehouse


def test_index_ignores_repeats_and_listings_seen_once(spark, scratch):
    index = lambda rows, name: {(r.area, r.month): (r[2], round(r[3], 9), round(r[4], 9)) for r in jobs.like_for_like_price_index(spark, write_fixture(spark, os.path.join(scratch, name), rows)).collect()}
    plain = index(LISTING_ROWS, "plain")
    assert plain["Alder", "2021-01"] == (1, 1.2, 120)
    assert index(LISTING_ROWS * 2, "repeated") == plain
    # Made up: a listing that is scraped in December only.
    once = (900, "2020-12-10", 9, "f", "Alder Bay", "Alder", "Private room", "9999", "t", 1.0, 90.0)
    assert index([*LISTING_ROWS, once], "once") == plain


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggested_prices_beat_the_median(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    found = jobs.suggest_nightly_price(spark, data).collect()
    assert len({r.listing_id for r in found}) == len(found)
    assert all(r.suggested_price is not None and r.suggested_price > 0 for r in found)
    latest = Warehouse.from_folder(spark, data).silver_property.where("scraped_date >= '2021-04-01'").select("listing_id").distinct().count()
    assert len(found) == latest
    earlier = Warehouse.from_folder(spark, data).fact_listings.where("has_availability = 1 AND price > 0 AND scraped_date < '2021-04-01'")
    median = statistics.median(float(r.price) for r in earlier.select("price").collect())
    priced = [(r.suggested_price, float(r.actual_price)) for r in found if r.actual_price]
    error = lambda pairs: statistics.fmean(abs(math.log(guess / actual)) for guess, actual in pairs)
    assert error(priced) <= 0.95 * error([(median, actual) for _, actual in priced])


def test_equal_listings_get_equal_prices(spark, small_dir):
    found = jobs.suggest_nightly_price(spark, small_dir)
    attributes = jobs.listing_state_as_of(spark, small_dir).columns
    keys = [c for c in ("listing_neighbourhood", "property_type", "room_type", "accommodates") if c in attributes]
    latest = Warehouse.from_folder(spark, small_dir).property_history.where("valid_to IS NULL")
    spread = found.join(latest, "listing_id").groupBy(*keys).agg(F.count_distinct("suggested_price").alias("n"))
    assert spread.where("n > 1").count() == 0 and len(keys) == 4


def test_one_month_teaches_nothing(spark, scratch):
    folder = write_fixture(spark, scratch, [r for r in LISTING_ROWS if r[1] < "2020-12"])
    assert {r.suggested_price for r in jobs.suggest_nightly_price(spark, folder).collect()} == {100.0}


def test_late_rows_restate_figures(spark, small_dir):
    found = jobs.published_kpi_restatements(spark, small_dir).collect()
    late = {r[0] for r in jobs.late_scrape_rows(spark, small_dir).select(F.date_format("scraped_date", "MM/yyyy")).distinct().collect()}
    assert found and {r.month_year for r in found} <= late


def test_planted_faults_are_counted(spark, small_dir):
    wh = Warehouse.from_folder(spark, small_dir)
    tables = {name: getattr(wh, name) for name in [*quality.MODEL_KEYS, "silver_lga_suburbs"]}
    counts = lambda: {(r.model, r.rule, r.column_name): r.failed_rows for r in quality.check_models(tables).collect()}
    before = counts()
    row = tables["dim_census"].limit(1)
    nameless = row.withColumn("lga_code_2016", F.lit(None).cast("string"))
    tables["dim_census"] = tables["dim_census"].unionByName(row).unionByName(nameless)
    tables["dim_lga_suburb"] = tables["dim_lga_suburb"].unionByName(tables["dim_lga_suburb"].limit(1).withColumns({"suburb_id": F.lit("new"), "lga_code": F.lit("none")}))
    after = counts()
    changed = {check: after[check] - before[check] for check in after if after[check] != before[check]}
    assert changed == {("dim_census", "key", "lga_code_2016"): 3, ("dim_lga_suburb", "reference", "lga_code"): 1}
    assert len(after) == 11
