"""Schemas of the landing files and raw tables.

Landing files carry a header; columns are bound by name, so these schemas
also fix the column order of each raw table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 22 columns of a monthly listings extract, in landing order.
LISTING_EXTRACT = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("scrape_id", LongType()),
        StructField("scraped_date", StringType()),
        StructField("host_id", LongType()),
        StructField("host_name", StringType()),
        StructField("host_since", StringType()),
        StructField("host_is_superhost", StringType()),
        StructField("host_neighbourhood", StringType()),
        StructField("listing_neighbourhood", StringType()),
        StructField("property_type", StringType()),
        StructField("room_type", StringType()),
        StructField("accommodates", IntegerType()),
        StructField("price", StringType()),
        StructField("has_availability", StringType()),
        StructField("availability_30", DoubleType()),
        StructField("number_of_reviews", DoubleType()),
        StructField("review_scores_rating", DoubleType()),
        StructField("review_scores_accuracy", DoubleType()),
        StructField("review_scores_cleanliness", DoubleType()),
        StructField("review_scores_checkin", DoubleType()),
        StructField("review_scores_communication", DoubleType()),
        StructField("review_scores_value", DoubleType()),
    ]
)

EXTRACT_COLUMNS = [f.name for f in LISTING_EXTRACT.fields]

# The raw listings table: the extract with the price cleaned, plus the load month.
RAW_LISTINGS = StructType(
    [
        StructField(f.name, DecimalType(32, 2)) if f.name == "price" else f
        for f in LISTING_EXTRACT.fields
    ]
    + [StructField("load_month", StringType())]
)

RAW_COLUMNS = [f.name for f in RAW_LISTINGS.fields]

class MissingColumnError(ValueError):
    """A landing file lacks a declared column."""


REVIEW_SCORES = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]

LGA_CODES = StructType([StructField("lga_code", IntegerType()), StructField("lga_name", StringType())])

LGA_SUBURBS = StructType([StructField("lga_name", StringType()), StructField("suburb_name", StringType())])

CENSUS_MEDIANS = StructType(
    [
        StructField("lga_code_2016", StringType()),
        StructField("median_age_persons", IntegerType()),
        StructField("median_mortgage_repay_monthly", IntegerType()),
        StructField("median_tot_prsnl_inc_weekly", IntegerType()),
        StructField("median_rent_weekly", IntegerType()),
        StructField("median_tot_fam_inc_weekly", IntegerType()),
        StructField("average_num_psns_per_bedroom", DoubleType()),
        StructField("median_tot_hhd_inc_weekly", IntegerType()),
        StructField("average_household_size", DoubleType()),
    ]
)

# Census person-count stems, in landing order; each has _m, _f and _p columns.
CENSUS_PERSON_STEMS = [
    "tot_p",
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
    "counted_census_night_home",
    "count_census_nt_ewhere_aust",
    "indigenous_psns_aboriginal",
    "indig_psns_torres_strait_is",
    "indig_bth_abor_torres_st_is",
    "indigenous_p_tot",
    "birthplace_australia",
    "birthplace_elsewhere",
    "lang_spoken_home_eng_only",
    "lang_spoken_home_oth_lang",
    "australian_citizen",
    "age_psns_att_educ_inst_0_4",
    "age_psns_att_educ_inst_5_14",
    "age_psns_att_edu_inst_15_19",
    "age_psns_att_edu_inst_20_24",
    "age_psns_att_edu_inst_25_ov",
    "high_yr_schl_comp_yr_12_eq",
    "high_yr_schl_comp_yr_11_eq",
    "high_yr_schl_comp_yr_10_eq",
    "high_yr_schl_comp_yr_9_eq",
    "high_yr_schl_comp_yr_8_belw",
    "high_yr_schl_comp_d_n_g_sch",
    "count_psns_occ_priv_dwgs",
    "count_persons_other_dwgs",
]

CENSUS_PERSONS = StructType(
    [StructField("lga_code_2016", StringType())]
    + [StructField(f"{stem}_{sex}", IntegerType()) for stem in CENSUS_PERSON_STEMS for sex in ("m", "f", "p")]
)

RAW_SCHEMAS = {
    "listing_scrapes": LISTING_EXTRACT,
    "lga_codes": LGA_CODES,
    "lga_suburbs": LGA_SUBURBS,
    "census_persons": CENSUS_PERSONS,
    "census_medians": CENSUS_MEDIANS,
}
