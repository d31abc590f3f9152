"""Histories and the star schema: fact, dimensions and the enriched fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.cleaning import flag_to_int
from rentwise.functions.keys import surrogate_key
from rentwise.operators.history import point_in_time_join, scd2_versions
from rentwise.plans.silver import HOST_ATTRIBUTES, PROPERTY_ATTRIBUTES
from rentwise.sources.schemas import REVIEW_SCORES


def host_history(silver_host: DataFrame) -> DataFrame:
    """Type-2 host history: one version per host and scrape date."""
    return scd2_versions(silver_host, "host_id", "scraped_date", HOST_ATTRIBUTES)


def property_history(silver_property: DataFrame) -> DataFrame:
    """Type-2 listing history: one version per listing and scrape date (host not tracked)."""
    return scd2_versions(silver_property, "listing_id", "scraped_date", PROPERTY_ATTRIBUTES)


FACT_COLUMNS = [
    "listing_id",
    "host_id",
    "scraped_date",
    "price",
    "availability_30",
    "number_of_reviews",
    *REVIEW_SCORES,
    "has_availability",
]


def fact_listings(silver_listings: DataFrame, *keep: str) -> DataFrame:
    """Periodic-snapshot fact: one row per listing scrape, availability as 1/0."""
    return silver_listings.select(
        *[flag_to_int("has_availability").alias(c) if c == "has_availability" else F.col(c) for c in FACT_COLUMNS],
        *keep,
    )


def dim_host(history: DataFrame, *keep: Column | str) -> DataFrame:
    """Host versions with a 1/0 superhost flag and timestamp validity bounds."""
    return history.select(
        "host_id",
        "host_name",
        "host_since",
        flag_to_int("host_is_superhost").alias("host_is_superhost"),
        "host_neighbourhood",
        F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"),
        *keep,
    )


def dim_property(history: DataFrame, *keep: Column | str) -> DataFrame:
    """Listing versions with ``property_id``, hashed from listing id and start date."""
    return history.select(
        surrogate_key("listing_id", "valid_from").alias("property_id"),
        "listing_id",
        "property_type",
        "room_type",
        "accommodates",
        "listing_neighbourhood",
        F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"),
        *keep,
    )


def dim_lga_code(silver_codes: DataFrame) -> DataFrame:
    """Area code dimension: the silver code lookup, published unchanged."""
    return silver_codes.select("lga_code", "lga_name")


def dim_lga_suburb(silver_suburbs: DataFrame, silver_codes: DataFrame) -> DataFrame:
    """Suburbs with the code of their area, matched exactly on area name.

    Suburbs whose area name has no exact match drop out.
    """
    return silver_suburbs.join(silver_codes, on="lga_name", how="inner").select(
        "suburb_id", "lga_code", "lga_name", "suburb_name"
    )


def dim_census(silver_persons: DataFrame, silver_medians: DataFrame) -> DataFrame:
    """Census person counts with the medians of the same area (left join, key once)."""
    return silver_persons.join(silver_medians, on="lga_code_2016", how="left")


ENRICHED_COLUMNS = [
    *FACT_COLUMNS,
    "host_name",
    "host_is_superhost",
    "host_neighbourhood",
    "property_id",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
]


def start_date() -> Column:
    """Further column of a dimension: the date its version starts on, as its history has it."""
    return F.col("valid_from").alias("start_date")


def attach_version_started_on(facts: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Left-join each fact to the version of its key that starts on its scrape date.

    When a history is built from the same fact rows (one version per key and
    scrape date, chained without gaps), the version in force on a fact's date
    is exactly the one starting that day, so the as-of join is an equi-join
    on (key, date): one shuffle of the fact, no range condition, and a hot
    key is spread over its dates. A dimension made with :func:`start_date` is
    joined where its versions are, without shuffling them again.
    """
    start = F.col("start_date") if "start_date" in dim.columns else F.col("valid_from").cast("date")
    versions = dim.select(F.col(key), start.alias("scraped_date"), *attrs)
    return facts.join(versions, [key, "scraped_date"], "left")


def enriched_fact(
    fact: DataFrame,
    dim_hosts: DataFrame,
    dim_properties: DataFrame,
    with_host_since: bool = False,
    histories_from_same_rows: bool = True,
) -> DataFrame:
    """Every fact row with the host and listing versions in force on its scrape date.

    Both attachments are left joins, so the row count equals the fact's and
    a row with no version in force keeps NULL attributes. With
    ``histories_from_same_rows`` (histories built by :func:`host_history`
    and :func:`property_history` over the same rows) the versions are found
    by (key, date) equality; otherwise by the general as-of join, which
    also serves histories that skipped late rows.
    """
    host_attrs = ["host_name", "host_is_superhost", "host_neighbourhood"] + (["host_since"] if with_host_since else [])
    property_attrs = ["property_id", "listing_neighbourhood", "property_type", "room_type", "accommodates"]
    if histories_from_same_rows:
        with_host = attach_version_started_on(fact, dim_hosts, "host_id", host_attrs)
        both = attach_version_started_on(with_host, dim_properties, "listing_id", property_attrs)
    else:
        with_host = point_in_time_join(fact, dim_hosts, "host_id", "scraped_date", host_attrs)
        both = point_in_time_join(with_host, dim_properties, "listing_id", "scraped_date", property_attrs)
    return both.select(*ENRICHED_COLUMNS, *(["host_since"] if with_host_since else []))


def fact_with_listing_version(fact: DataFrame, dim_properties: DataFrame, histories_from_same_rows: bool = True) -> DataFrame:
    """Fact rows with the listing version in force only (area, type, capacity)."""
    property_attrs = ["property_id", "listing_neighbourhood", "property_type", "room_type", "accommodates"]
    if histories_from_same_rows:
        return attach_version_started_on(fact, dim_properties, "listing_id", property_attrs)
    return point_in_time_join(fact, dim_properties, "listing_id", "scraped_date", property_attrs)
