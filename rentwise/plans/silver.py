"""Silver layer: typed, cleaned columns; no row is dropped or deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.cleaning import (
    code_suffix,
    fill_default,
    nan_float_to_null,
    nan_text_to_null,
    parse_dmy_date,
    parse_iso_date,
    title_case,
    to_int_half_even,
    trim_text,
)
from rentwise.sources.schemas import CENSUS_PERSON_STEMS, REVIEW_SCORES

HOST_ATTRIBUTES = ["host_name", "host_since", "host_is_superhost", "host_neighbourhood"]
PROPERTY_ATTRIBUTES = ["listing_neighbourhood", "property_type", "room_type", "accommodates"]


def silver_listings(bronze: DataFrame, *keep: str) -> DataFrame:
    """Listing measures: parsed date, integer counts, NULL for NaN scores."""
    return bronze.select(
        "id",
        "listing_id",
        "scrape_id",
        parse_iso_date("scraped_date").alias("scraped_date"),
        "host_id",
        F.col("price").cast("decimal(32,2)").alias("price"),
        "has_availability",
        to_int_half_even("availability_30").alias("availability_30"),
        to_int_half_even("number_of_reviews").alias("number_of_reviews"),
        *[nan_float_to_null(s).cast("decimal(12,4)").alias(s) for s in REVIEW_SCORES],
        *keep,
    )


def silver_host(bronze: DataFrame, *keep: str) -> DataFrame:
    """Host attributes of every listing row.

    A missing or ``NaN`` name becomes ``Unknown``; ``NaN`` since-date, flag and
    suburb become NULL (the test is exact and made before trimming); names are
    trimmed with case kept; dates are parsed.
    """
    return bronze.select(
        "host_id",
        fill_default(trim_text(nan_text_to_null("host_name")), "Unknown").alias("host_name"),
        parse_dmy_date(nan_text_to_null("host_since")).alias("host_since"),
        nan_text_to_null("host_is_superhost").alias("host_is_superhost"),
        trim_text(nan_text_to_null("host_neighbourhood")).alias("host_neighbourhood"),
        parse_iso_date("scraped_date").alias("scraped_date"),
        *keep,
    )


def silver_property(bronze: DataFrame, *keep: str) -> DataFrame:
    """Listing attributes of every listing row, text trimmed, date parsed."""
    return bronze.select(
        "listing_id",
        parse_iso_date("scraped_date").alias("scraped_date"),
        trim_text("listing_neighbourhood").alias("listing_neighbourhood"),
        trim_text("property_type").alias("property_type"),
        trim_text("room_type").alias("room_type"),
        "accommodates",
        "host_id",
        *keep,
    )


# Full names of the census person-count stems, in landing order.
CENSUS_PERSON_NAMES = [
    "total_persons",
    "population_0_4_years",
    "population_5_14_years",
    "population_15_19_years",
    "population_20_24_years",
    "population_25_34_years",
    "population_35_44_years",
    "population_45_54_years",
    "population_55_64_years",
    "population_65_74_years",
    "population_75_84_years",
    "population_statistics_aged_85_and_over",
    "census_counted_at_home",
    "census_counted_elsewhere_in_australia",
    "indigenous_persons_aboriginal",
    "indigenous_persons_torres_strait_islander",
    "indigenous_birthplace_aboriginal_torres_strait_islander",
    "indigenous_population_total",
    "birthplace_australia",
    "birthplace_elsewhere",
    "language_spoken_at_home_english_only",
    "language_spoken_at_home_other_languages",
    "australian_citizen",
    "age_attending_educational_institution_0_4_years",
    "age_attending_educational_institution_5_14_years",
    "age_attending_educational_institution_15_19_years",
    "age_attending_educational_institution_20_24_years",
    "age_attending_educational_institution_25_and_over_years",
    "high_school_completion_year_12_eq",
    "high_school_completion_year_11_eq",
    "high_school_completion_year_10_eq",
    "high_school_completion_year_9_eq",
    "high_school_completion_year_8_belw",
    "high_school_completion_did_not_go_to_school",
    "count_persons_occupied_private_dwellings",
    "count_persons_other_dwellings",
]

# Census columns whose silver name breaks the stem + sex rule: the indigenous
# total has no suffix, the 25-and-over attendance female column drops
# "years", and its persons column is not carried into silver.
CENSUS_PERSON_EXCEPTIONS = {
    "indigenous_p_tot_p": "indigenous_population_total",
    "age_psns_att_edu_inst_25_ov_f": "age_attending_educational_institution_25_and_over_female",
    "age_psns_att_edu_inst_25_ov_p": None,
}

SEX_SUFFIXES = {"m": "male", "f": "female", "p": "total"}


def census_person_renames() -> list[tuple[str, str]]:
    """(landing column, silver column) pairs of the census person counts."""
    pairs = []
    for stem, name in zip(CENSUS_PERSON_STEMS, CENSUS_PERSON_NAMES):
        for sex, word in SEX_SUFFIXES.items():
            raw = f"{stem}_{sex}"
            target = CENSUS_PERSON_EXCEPTIONS.get(raw, f"{name}_{word}")
            if target is not None:
                pairs.append((raw, target))
    return pairs


def silver_census_persons(bronze: DataFrame) -> DataFrame:
    """Census person counts with a five-digit area code and full column names."""
    return bronze.select(
        code_suffix("lga_code_2016").alias("lga_code_2016"),
        *[F.col(raw).alias(name) for raw, name in census_person_renames()],
    )


# Census median columns with a shortened landing name, and their full names.
CENSUS_MEDIAN_RENAMES = {
    "median_tot_prsnl_inc_weekly": "median_total_personal_income_weekly",
    "median_tot_fam_inc_weekly": "median_total_family_income_weekly",
    "average_num_psns_per_bedroom": "average_number_persons_per_bedroom",
    "median_tot_hhd_inc_weekly": "median_total_household_income_weekly",
}

CENSUS_MEDIAN_COLUMNS = [
    "median_age_persons",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "average_household_size",
]


def silver_census_medians(bronze: DataFrame) -> DataFrame:
    """Census medians with a five-digit area code and full measure names."""
    return bronze.select(
        code_suffix("lga_code_2016").alias("lga_code_2016"),
        *[F.col(c).alias(CENSUS_MEDIAN_RENAMES.get(c, c)) for c in CENSUS_MEDIAN_COLUMNS],
    )


def silver_lga_codes(bronze: DataFrame) -> DataFrame:
    """Area code lookup: the code as text and the name trimmed, case kept."""
    return bronze.select(F.col("lga_code").cast("string").alias("lga_code"), trim_text("lga_name").alias("lga_name"))


def silver_lga_suburbs(bronze_suburbs: DataFrame) -> DataFrame:
    """Suburb lookup with both names title-cased; spaces are not trimmed."""
    return bronze_suburbs.select(
        "suburb_id",
        title_case("lga_name").alias("lga_name"),
        title_case("suburb_name").alias("suburb_name"),
    )
