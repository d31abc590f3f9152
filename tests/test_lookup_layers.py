"""Values of the census and area-code layers, and of the tables that a refresh stores."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from comparison import normalise
from rentwise import jobs
from rentwise.plans import refresh
from rentwise.plans.warehouse import Warehouse

# Landing columns of some census counts, and their full names: plain ones and those that break the naming rule.
PERSON_COLUMNS = {
    "tot_p_m": "total_persons_male",
    "tot_p_p": "total_persons_total",
    "age_0_4_yr_f": "population_0_4_years_female",
    "age_85ov_p": "population_statistics_aged_85_and_over_total",
    "birthplace_elsewhere_p": "birthplace_elsewhere_total",
    "lang_spoken_home_oth_lang_m": "language_spoken_at_home_other_languages_male",
    "high_yr_schl_comp_yr_12_eq_f": "high_school_completion_year_12_eq_female",
    "indigenous_p_tot_p": "indigenous_population_total",
    "age_psns_att_edu_inst_25_ov_f": "age_attending_educational_institution_25_and_over_female",
}
MEDIAN_COLUMNS = {
    "median_age_persons": "median_age_persons",
    "median_mortgage_repay_monthly": "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly": "median_total_personal_income_weekly",
    "median_rent_weekly": "median_rent_weekly",
    "median_tot_fam_inc_weekly": "median_total_family_income_weekly",
    "average_num_psns_per_bedroom": "average_number_persons_per_bedroom",
    "median_tot_hhd_inc_weekly": "median_total_household_income_weekly",
    "average_household_size": "average_household_size",
}
AREA = "right(trim(p.lga_code_2016), 5) AS lga_code_2016"


def _sql(data: str, sql: str) -> Counter:
    names = ["census_persons", "census_medians", "lga_codes"]
    connection = duckdb.connect()
    for name in names:
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(data, name)}.parquet'")
    return normalise(connection.execute(sql).fetchall())


def _named(columns: dict[str, str], table: str) -> str:
    return ", ".join(f"{table}.{landed} AS {name}" for landed, name in columns.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_census_and_code_layers(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rows = lambda df, *columns: normalise([tuple(r) for r in df.select(*columns).collect()])
    persons, medians = list(PERSON_COLUMNS.values()), list(MEDIAN_COLUMNS.values())
    assert rows(jobs.silver_census_persons(spark, data), "lga_code_2016", *persons) == _sql(data, f"SELECT {AREA}, {_named(PERSON_COLUMNS, 'p')} FROM census_persons p")
    assert rows(jobs.silver_census_medians(spark, data), "lga_code_2016", *medians) == _sql(data, f"SELECT {AREA}, {_named(MEDIAN_COLUMNS, 'p')} FROM census_medians p")
    joined = f"""SELECT {AREA}, {_named(PERSON_COLUMNS, 'p')}, {_named(MEDIAN_COLUMNS, 'm')}
        FROM census_persons p LEFT JOIN census_medians m ON right(trim(p.lga_code_2016), 5) = right(trim(m.lga_code_2016), 5)"""
    assert rows(jobs.dim_census(spark, data), "lga_code_2016", *persons, *medians) == _sql(data, joined)
    codes = _sql(data, "SELECT CAST(lga_code AS VARCHAR), trim(lga_name, ' ') FROM lga_codes")
    for layer in (jobs.silver_lga_codes, jobs.dim_lga_code):
        assert rows(layer(spark, data), "lga_code", "lga_name") == codes


def test_every_census_count_is_kept_once(spark, small_dir):
    landed = Warehouse.from_folder(spark, small_dir).census_persons.drop("lga_code_2016", "age_psns_att_edu_inst_25_ov_p")
    silver = jobs.silver_census_persons(spark, small_dir).drop("lga_code_2016")
    counts = lambda df: Counter(tuple(sorted(row, key=lambda v: (v is None, v or 0))) for row in df.collect())
    assert len(silver.columns) == len(landed.columns) and counts(silver) == counts(landed)


def test_refresh_stores_what_the_queries_return(spark, small_dir, scratch):
    wh = Warehouse.from_folder(spark, small_dir)
    report = {r.table_name: r for r in refresh.refresh_warehouse(spark, wh, scratch).collect()}
    assert Counter(r.layer for r in report.values()) == {"bronze": 1, "silver": 7, "history": 2, "star": 5, "mart": 3}
    for name, row in report.items():
        stored = spark.table(name) if row.layer == "mart" else spark.read.parquet(os.path.join(scratch, row.layer, name))
        expected = getattr(jobs, name)(spark, small_dir)
        found = normalise([tuple(r) for r in stored.select(*expected.columns).collect()])
        assert found == normalise([tuple(r) for r in expected.collect()]), name
        assert row.row_count == found.total(), name
