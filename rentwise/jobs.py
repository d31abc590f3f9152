"""Runnable jobs: one function per published query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet (see
:mod:`rentwise.sources.tables`). Each job builds the warehouse layers it
needs lazily and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import logging
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.plans import activity, analyses, approx, forecast, marts, monthly, pricing, quality, refresh, restatements, revenue, star
from rentwise.plans.warehouse import Warehouse
from rentwise.session import new_run_dir
from rentwise.sources import jdbc, landing, tables
from rentwise.sources.landing import write_listing_month

LOG = logging.getLogger("rentwise.jobs")


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, data_dir)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish a mart as a temporary view for ad-hoc SQL and return the view."""
    return refresh.publish_view(spark, df, name)


# Bronze and silver -----------------------------------------------------------


def bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing row with its row key; price cleaned."""
    return _wh(spark, data_dir).bronze_listings


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listing measures, one row per raw row."""
    return _wh(spark, data_dir).silver_listings


def silver_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned host attributes, one row per raw row."""
    return _wh(spark, data_dir).silver_host


def silver_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listing attributes, one row per raw row."""
    return _wh(spark, data_dir).silver_property


def silver_census_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census medians with five-digit area codes and full names."""
    return _wh(spark, data_dir).silver_census_medians


def silver_census_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census person counts with five-digit area codes and full names."""
    return _wh(spark, data_dir).silver_census_persons


def silver_lga_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area code lookup with text codes and trimmed names."""
    return _wh(spark, data_dir).silver_lga_codes


def silver_lga_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburb lookup with keys and title-cased names."""
    return _wh(spark, data_dir).silver_lga_suburbs


# Histories and star ------------------------------------------------------------


def host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 host history."""
    return _wh(spark, data_dir).host_history


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 listing history."""
    return _wh(spark, data_dir).property_history


def fact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periodic-snapshot listing fact."""
    return _wh(spark, data_dir).fact_listings


def dim_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host dimension."""
    return _wh(spark, data_dir).dim_host


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing dimension."""
    return _wh(spark, data_dir).dim_property


def dim_lga_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburb dimension with area codes."""
    return _wh(spark, data_dir).dim_lga_suburb


def dim_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census dimension: person counts with medians."""
    return _wh(spark, data_dir).dim_census


def enriched_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the host and listing versions in force."""
    return _wh(spark, data_dir).enriched_fact


# Marts -------------------------------------------------------------------------


def mart_listing_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per listing area, by the established formulas; published as a view."""
    df = marts.mart_listing_neighbourhood(_wh(spark, data_dir).enriched_fact, marts.LITERAL)
    return _publish(spark, df, "mart_listing_neighbourhood")


def mart_listing_neighbourhood_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per listing area as the metric definitions intend."""
    return marts.mart_listing_neighbourhood(_wh(spark, data_dir).enriched_fact, marts.CORRECTED)


def mart_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per listing type and area, by the established formulas; published as a view."""
    df = marts.mart_property_type(_wh(spark, data_dir).enriched_fact, marts.LITERAL)
    return _publish(spark, df, "mart_property_type")


def mart_property_type_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per listing type and area as the metric definitions intend."""
    return marts.mart_property_type(_wh(spark, data_dir).enriched_fact, marts.CORRECTED)


def mart_host_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hosts and revenue per host area, by the established formulas; published as a view."""
    wh = _wh(spark, data_dir)
    df = marts.mart_host_neighbourhood(wh.enriched_fact, wh.silver_lga_suburbs, marts.LITERAL)
    return _publish(spark, df, "mart_host_neighbourhood")


def mart_host_neighbourhood_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hosts and active revenue per host area, suburbs matched ignoring case."""
    wh = _wh(spark, data_dir)
    return marts.mart_host_neighbourhood(wh.enriched_fact, wh.silver_lga_suburbs, marts.CORRECTED)


# Analyses ----------------------------------------------------------------------


def _without_hosts(wh: Warehouse) -> DataFrame:
    """Fact rows for marts of which only activity, stays and revenue are used: no host is joined or counted."""
    nothing = F.lit(None)
    return wh.fact_with_area.withColumns({"host_id": nothing.cast("bigint"), "host_is_superhost": nothing.cast("int")})


def _area_mart(wh: Warehouse, semantics: str) -> DataFrame:
    return marts.mart_listing_neighbourhood(_without_hosts(wh), semantics)


def _type_mart(wh: Warehouse, semantics: str) -> DataFrame:
    return marts.mart_property_type(_without_hosts(wh), semantics)


def revenue_extremes_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census profile of the three highest- and lowest-revenue areas, ranked by the established formulas."""
    wh = _wh(spark, data_dir)
    return analyses.revenue_extremes_demographics(_area_mart(wh, marts.LITERAL), wh.dim_lga_suburb, wh.dim_census, marts.LITERAL)


def revenue_extremes_demographics_corrected(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Census profile of the top and bottom k areas over the last twelve months."""
    wh = _wh(spark, data_dir)
    return analyses.revenue_extremes_demographics(_area_mart(wh, marts.CORRECTED), wh.dim_lga_suburb, wh.dim_census, marts.CORRECTED, k)


def age_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of area median age with mean monthly revenue per active listing."""
    wh = _wh(spark, data_dir)
    return analyses.age_revenue_correlation(_area_mart(wh, marts.LITERAL), wh.dim_lga_suburb, wh.dim_census, marts.LITERAL)


def age_revenue_correlation_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same correlation over the last twelve months, names matched ignoring case."""
    wh = _wh(spark, data_dir)
    return analyses.age_revenue_correlation(_area_mart(wh, marts.CORRECTED), wh.dim_lga_suburb, wh.dim_census, marts.CORRECTED)


def best_listing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing type's stays and revenue in the five best-earning areas, picked by the established formulas."""
    wh = _wh(spark, data_dir)
    return analyses.best_listing_types(_area_mart(wh, marts.LITERAL), _type_mart(wh, marts.LITERAL), marts.LITERAL)


def best_listing_types_corrected(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The listing type with the most stays in each of the top k areas."""
    wh = _wh(spark, data_dir)
    return analyses.best_listing_types(_area_mart(wh, marts.CORRECTED), _type_mart(wh, marts.CORRECTED), marts.CORRECTED, k)


def host_lga_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-listing hosts in one area or several, counted by the established formulas."""
    wh = _wh(spark, data_dir)
    return analyses.host_lga_concentration(wh.fact_listings, wh.dim_property, marts.LITERAL)


def host_lga_concentration_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with several distinct listings in one area or several."""
    wh = _wh(spark, data_dir)
    return analyses.host_lga_concentration(wh.fact_listings, wh.dim_property, marts.CORRECTED)


def mortgage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of single-listing hosts covering the area mortgage, counted by the established formulas."""
    wh = _wh(spark, data_dir)
    return analyses.mortgage_coverage(wh.fact_listings, wh.dim_property, wh.dim_census, wh.dim_lga_suburb, marts.LITERAL)


def mortgage_coverage_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of single-listing hosts whose last-twelve-month revenue covers the area mortgage."""
    wh = _wh(spark, data_dir)
    return analyses.mortgage_coverage(wh.fact_listings, wh.dim_property, wh.dim_census, wh.dim_lga_suburb, marts.CORRECTED)


# Data quality ---------------------------------------------------------------------


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.LISTING_SCRAPES)


def landing_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, duplicates, late rows, unparsable prices, missing availability."""
    return quality.landing_file_quality_report(_landed(spark, data_dir))


def duplicate_and_conflicting_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing scrapes delivered more than once, exact or conflicting."""
    return quality.duplicate_and_conflicting_scrapes(_landed(spark, data_dir))


def late_scrape_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered in a monthly file other than their scrape month."""
    return quality.late_scrape_rows(_landed(spark, data_dir))


def unmapped_areas_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and suburb names that no lookup resolves."""
    wh = _wh(spark, data_dir)
    return quality.unmapped_areas_report(wh.bronze_listings, wh.silver_lga_codes, wh.silver_lga_suburbs)


def suburb_area_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburbs that the lookup places in more than one area."""
    return quality.suburb_area_ambiguity(_wh(spark, data_dir).silver_lga_suburbs)


# Activity -------------------------------------------------------------------------


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting, months seen and missed, still listed."""
    return activity.listing_lifecycle(_wh(spark, data_dir).silver_listings)


def listing_churn_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings present, new and gone per area and month."""
    return activity.listing_churn_by_area_month(_wh(spark, data_dir).silver_property)


def price_change_by_listing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month nightly price change per listing."""
    return activity.price_change_by_listing_month(_wh(spark, data_dir).silver_listings)


def review_activity_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reviews per area and month from review-count growth."""
    return activity.review_activity_by_area_month(_wh(spark, data_dir).bronze_listings)


def listing_state_as_of(spark: SparkSession, data_dir: str, as_of: str = "2021-01-01") -> DataFrame:
    """Every listing's attributes as they stood on a date."""
    return activity.listing_state_as_of(_wh(spark, data_dir).property_history, as_of)


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes between consecutive host and listing versions."""
    wh = _wh(spark, data_dir)
    return activity.attribute_change_log(wh.host_history, wh.property_history)


def superhost_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts gaining and losing superhost status per month."""
    return activity.superhost_transitions(_wh(spark, data_dir).host_history)


# Revenue and market mix -------------------------------------------------------------


def listing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated revenue per listing over its active months."""
    return revenue.listing_revenue(_wh(spark, data_dir).fact_listings)


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, areas, active months and revenue per host."""
    return revenue.host_portfolio(_wh(spark, data_dir).fact_with_area)


def host_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top host share and Herfindahl index of revenue per area."""
    return revenue.host_revenue_concentration(_wh(spark, data_dir).fact_with_area)


def top_hosts_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-earning hosts of each month, ties included."""
    return revenue.top_hosts_by_revenue(_wh(spark, data_dir).fact_listings)


def area_monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue trend per area."""
    return revenue.area_monthly_revenue_trend(_wh(spark, data_dir).fact_with_area)


def host_since_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and revenue of host cohorts by joining year."""
    return revenue.host_since_cohorts(_wh(spark, data_dir).enriched_fact_with_host_since)


def room_type_mix_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room type shares of listing rows per area and month."""
    return revenue.room_type_mix_by_area(_wh(spark, data_dir).fact_with_area)


def price_outliers_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rows priced far from their area's monthly median."""
    return revenue.price_outliers_by_area_month(_wh(spark, data_dir).fact_with_area)


def occupancy_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the next 30 nights booked per area and month, over active rows."""
    return revenue.occupancy_by_area_month(_wh(spark, data_dir).fact_with_area)


def host_listing_area_crossmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts and listings per pair of host home area and listing area."""
    wh = _wh(spark, data_dir)
    return revenue.host_listing_area_crossmap(wh.enriched_fact, wh.silver_lga_suburbs)


def superhost_performance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superhosts against other hosts per month."""
    return revenue.superhost_performance_by_month(_wh(spark, data_dir).enriched_fact)


def price_band_mix_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active listings in each nightly price band, per area and month."""
    return revenue.price_band_mix_by_area(_wh(spark, data_dir).fact_with_area)


def host_tenure_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per active listing by the host's completed years of membership."""
    wh = _wh(spark, data_dir)
    return revenue.host_tenure_revenue(star.attach_version_started_on(wh.fact_listings, wh.dim_host, "host_id", ["host_since"]))


def area_demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population shares for every census area."""
    wh = _wh(spark, data_dir)
    return revenue.area_demographic_profile(wh.dim_census, wh.silver_lga_codes)


def revenue_census_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of area revenue per active listing on census measures."""
    wh = _wh(spark, data_dir)
    points = analyses.revenue_age_points(_area_mart(wh, marts.LITERAL), wh.dim_lga_suburb, wh.dim_census, marts.LITERAL)
    return revenue.revenue_census_linear_fit(spark, points)


# Approximate ------------------------------------------------------------------------


def approx_mart_listing_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-month KPIs from sketches: distinct hosts and median active price."""
    return approx.approx_mart_listing_neighbourhood(_wh(spark, data_dir).fact_with_area)


def approx_price_quantiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price deciles and quartiles of active rows per area."""
    return approx.approx_price_quantiles_by_area(_wh(spark, data_dir).fact_with_area)


def approx_distinct_hosts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hosts and listings per scrape month."""
    return approx.approx_distinct_hosts_by_month(_landed(spark, data_dir))


# Loads, refreshes and other jobs that write ------------------------------------------
#
# These write under a new folder of the session's shared checkpoint folder
# (see rentwise.session) and return what they stored, read back.


def _load_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_lookup(spark, data_dir, name, new_run_dir(spark, f"load_{name}"))


def load_lookup(spark: SparkSession, data_dir: str, name: str, raw_dir: str) -> DataFrame:
    """Replace the raw lookup ``name`` under ``raw_dir`` with the landed table; without one, its content stays."""
    target = landing.create_raw_tables(spark, raw_dir)[f"raw_{name}"]
    path = tables.table_path(data_dir, name)
    landed = spark.read.parquet(path) if landing.path_exists(spark, path) else None
    landing.replace_table(landed, target, name)
    return spark.read.parquet(target)


def load_census_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw census medians table with the landed table."""
    return _load_raw(spark, data_dir, tables.CENSUS_MEDIANS)


def load_census_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw census person-count table with the landed table."""
    return _load_raw(spark, data_dir, tables.CENSUS_PERSONS)


def load_lga_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw area code lookup with the landed table."""
    return _load_raw(spark, data_dir, tables.LGA_CODES)


def load_lga_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw suburb lookup with the landed table."""
    return _load_raw(spark, data_dir, tables.LGA_SUBURBS)


def quarantine_invalid_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed rows: valid ones go to the raw table, invalid ones aside with a reason.

    Logs the count per reason and returns the quarantined rows.
    """
    run = new_run_dir(spark, "quarantine")
    valid, quarantined = quality.split_valid_rows(_landed(spark, data_dir))
    write_listing_month(tables.raw_listings_from_landed(valid), os.path.join(run, "raw_listings"))
    quarantined.write.mode("overwrite").parquet(os.path.join(run, "quarantine"))
    stored = spark.read.parquet(os.path.join(run, "quarantine"))
    for row in stored.groupBy("reason").count().collect():
        LOG.info("quarantined %d rows: %s", row["count"], row["reason"])
    return stored


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store every layer; publish the marts; report row counts per object."""
    return refresh.refresh_warehouse(spark, _wh(spark, data_dir), new_run_dir(spark, "warehouse"))


def _months_up_to(raw: DataFrame, last: str | None = None) -> list[str]:
    """Load months of the raw rows, in calendar order, up to ``last``."""
    months = [r["load_month"] for r in raw.select("load_month").distinct().collect()]
    unknown = sorted(str(m) for m in months if m is None or not re.fullmatch(r"[0-9]{2}_[0-9]{4}", m))
    if unknown:
        raise ValueError(f"rows of files that aren't named MM_YYYY.csv: {unknown[:5]}")
    return sorted((m for m in months if last is None or monthly.calendar_place(m) <= monthly.calendar_place(last)), key=monthly.calendar_place)


def _update_monthly_warehouse(spark: SparkSession, data_dir: str, location: str) -> monthly.MonthlyWarehouse:
    """Load the lookups into a new warehouse, then add the months that it lacks, one after another."""
    warehouse, source = monthly.MonthlyWarehouse(spark, location), _wh(spark, data_dir)
    if not warehouse.months():
        warehouse.load_lookups(source.lga_codes, source.lga_suburbs, source.census_persons, source.census_medians)
    warehouse.add_months(source.raw_listings, _months_up_to(source.raw_listings))
    warehouse.publish_views()
    return warehouse


def run_monthly_warehouse(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Bring the warehouse at ``location`` up to date and report the rows of every table after each month.

    Later runs on the same location add only the months it lacks. Without a location
    the warehouse starts in a new folder.
    """
    return _update_monthly_warehouse(spark, data_dir, location or new_run_dir(spark, "monthly_warehouse")).row_counts()


def replay_months_backfill(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every host and listing version after all months were applied in calendar order.

    All models are refreshed after each month. A stopped backfill that is run again on the
    same location goes on after its last month.
    """
    warehouse = _update_monthly_warehouse(spark, data_dir, location or new_run_dir(spark, "backfill"))
    return _versions(warehouse, "host", "host_history", "host_id").unionByName(_versions(warehouse, "listing", "property_history", "listing_id"))


def _versions(warehouse: monthly.MonthlyWarehouse, entity: str, history: str, key: str) -> DataFrame:
    return warehouse.table(history).select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), "valid_from", "valid_to")


def _add_one_month(spark: SparkSession, data_dir: str, month: str, location: str | None, marts_kept: tuple[str, ...]) -> monthly.MonthlyWarehouse:
    """Add one month to a stored warehouse; earlier months that it lacks are added first, together."""
    raw = _wh(spark, data_dir).raw_listings
    warehouse = monthly.MonthlyWarehouse(spark, location or new_run_dir(spark, "month"), mart_names=marts_kept)
    months = _months_up_to(raw, month)
    warehouse.add_months(raw, [m for m in months if m != month], at_once=True)
    warehouse.add_months(raw, [m for m in months if m == month])
    return warehouse


def scd2_merge_month(spark: SparkSession, data_dir: str, month: str = "04_2021", location: str | None = None) -> DataFrame:
    """Host history after merging ``month`` into the stored history of the months before it."""
    return _add_one_month(spark, data_dir, month, location, ()).table("host_history")


def refresh_month_incremental(spark: SparkSession, data_dir: str, month: str = "04_2021", location: str | None = None) -> DataFrame:
    """Corrected area mart after adding ``month`` to the stored warehouse of the months before it."""
    name = "mart_listing_neighbourhood_corrected"
    warehouse = _add_one_month(spark, data_dir, month, location, (name,))
    # Without any month there is nothing stored, and the mart of no rows is empty.
    return warehouse.table(name) if warehouse.months() else mart_listing_neighbourhood_corrected(spark, data_dir).limit(0)


def export_fact_to_database(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Export the listing fact to the table FACT_LISTINGS of a database over JDBC and read it back.

    A cluster needs the ``url`` of a database that all executors reach, with the
    ``properties`` of its driver. Without one, local runs use an embedded Derby
    database in a new run folder, which lives inside the Spark JVM.
    """
    fact = _wh(spark, data_dir).fact_listings
    if url is None:
        url = f"jdbc:derby:{os.path.join(new_run_dir(spark, 'export'), 'warehouse_db')};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.export_table(fact, url, "FACT_LISTINGS", properties or {})
    back = jdbc.read_table_parallel(spark, url, "FACT_LISTINGS", properties or {}, "listing_id", spark.sparkContext.defaultParallelism)
    return jdbc.cast_like(back, fact)


# Further layers -------------------------------------------------------------------


def dim_lga_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area code dimension: the cleaned code lookup as published to the star schema."""
    return _wh(spark, data_dir).dim_lga_code


# Prices, restatements and checks ------------------------------------------------------


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per area over the same listings from month to month."""
    return pricing.like_for_like_price_index(price_change_by_listing_month(spark, data_dir), _wh(spark, data_dir).silver_property)


def suggest_nightly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested price for every listing of the latest month, learned from earlier months."""
    wh = _wh(spark, data_dir)
    return pricing.suggest_nightly_price(wh.fact_with_area, wh.property_history, price_change_by_listing_month(spark, data_dir))


def published_kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-month figures that late rows changed after their first publication."""
    return restatements.published_kpi_restatements(_wh(spark, data_dir).raw_listings)


def short_stay_versus_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, revenue of entire homes from short stays against ordinary rent, and homes per 1,000 residents."""
    wh = _wh(spark, data_dir)
    return revenue.short_stay_versus_rent(wh.fact_with_area, wh.silver_lga_codes, wh.dim_census)


def check_warehouse_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse, then count the rows of its stored models that break a key or a reference."""
    location = new_run_dir(spark, "checked_warehouse")
    report = refresh.refresh_warehouse(spark, _wh(spark, data_dir), location).where("layer != 'mart'").collect()
    return quality.check_models({r.table_name: spark.read.parquet(os.path.join(location, r.layer, r.table_name)) for r in report})


def extract_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, new and newly shaped values per monthly extract and column, to notice changes at the source."""
    return quality.extract_column_drift(_landed(spark, data_dir))


def homes_over_night_cap(spark: SparkSession, data_dir: str, cap: int = 180) -> DataFrame:
    """Per area, entire homes let for more nights a year than a legal cap allows."""
    wh = _wh(spark, data_dir)
    return revenue.homes_over_night_cap(wh.fact_listings, wh.property_history, cap)


def forecast_listing_revenue(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Each listing's revenue forecast for a month (the latest by default), beside what it then earned."""
    return forecast.forecast_listing_revenue(_wh(spark, data_dir).fact_listings, month)
