"""Scalar edge cases of the column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentwise.functions import cleaning as C
from rentwise.functions.keys import surrogate_key
from rentwise.functions.metrics import round_div


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$1,250.00", Decimal("1250.00")),
        ("85", Decimal("85.00")),
        ("$85", Decimal("85.00")),
        ("$1,250.505", Decimal("1250.51")),
        ("  $12.345 ", Decimal("12.35")),
        ("ask", None),
        ("NaN", None),
        ("", None),
        (None, None),
        ("1e3", None),
    ],
)
def test_parse_price(spark, text, expected):
    assert one(spark, C.parse_price, text, "string") == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("KU-RING-GAI", "Ku-Ring-Gai"),
        ("O'CONNELL (NSW)", "O'Connell (Nsw)"),
        ("1ST", "1st"),
        ("KALO-RI-BEN", "Kalo-Ri-Ben"),
        (" PADDED  NAME ", " Padded  Name "),
        ("ÉLAN BAY", "Élan Bay"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, text, expected):
    assert one(spark, C.title_case, text, "string") == expected


@pytest.mark.parametrize(
    "text, expected",
    [("3/9/2015", dt.date(2015, 9, 3)), ("03/09/2015", dt.date(2015, 9, 3)), ("31/2/2015", None), (None, None)],
)
def test_parse_dmy_date(spark, text, expected):
    assert one(spark, C.parse_dmy_date, text, "string") == expected


@pytest.mark.parametrize("value, expected", [(2.7, 3), (2.5, 2), (3.5, 4), (float("nan"), None), (None, None)])
def test_to_int_half_even(spark, value, expected):
    assert one(spark, C.to_int_half_even, value, "double") == expected


@pytest.mark.parametrize("flag, expected", [("t", 1), ("f", 0), ("T", 0), (None, 0)])
def test_flag_to_int(spark, flag, expected):
    assert one(spark, C.flag_to_int, flag, "string") == expected


def test_nan_text_is_exact(spark):
    assert one(spark, C.nan_text_to_null, "NaN", "string") is None
    assert one(spark, C.nan_text_to_null, "Nan", "string") == "Nan"
    assert one(spark, C.nan_text_to_null, " NaN", "string") == " NaN"


def test_code_suffix(spark):
    assert one(spark, C.code_suffix, "LGA10050", "string") == "10050"


@pytest.mark.parametrize(
    "num, den, scale, expected",
    [
        (1, 8, 0, 0.13),
        (-1, 8, 0, -0.13),
        (100, 20001, 0, 0.0),
        (1, 0, 0, None),
        (None, 3, 0, None),
        (Decimal("10.01"), 2, 2, 5.01),
        (Decimal("-10.01"), 2, 2, -5.01),
        (Decimal("0.005"), 1, 3, 0.01),
    ],
)
def test_round_div_is_exact(spark, num, den, scale, expected):
    n = Decimal(num) if isinstance(num, int) else num
    df = spark.createDataFrame([(n, den)], "n decimal(20,3), d long")
    got = df.select(round_div(F.col("n"), F.col("d"), num_scale=scale).alias("r")).first()["r"]
    assert got == expected


def test_surrogate_key(spark):
    df = spark.createDataFrame([(101, "2020-12-10", "a", None), (None, None, None, "a")], "l long, d string, x string, y string")
    rows = df.select(surrogate_key("l", "d").alias("k"), surrogate_key("x", "y").alias("k2")).collect()
    assert rows[0]["k"] == "2ad46ea19c6ea7736adc8f74a6be0d4e"
    assert rows[0]["k2"] != rows[1]["k2"]


def test_round_div_sql_text_matches_columns(spark):
    rows = [(Decimal(n), d) for n, d in [(1, 8), (-1, 8), (100, 20001), (5, 0), (7, -2), (-1001, 400)]]
    df = spark.createDataFrame(rows, "n decimal(20,3), d long")
    by_columns = df.select(round_div(F.col("n"), F.col("d"), num_scale=3).alias("r")).collect()
    by_text = df.select(round_div("n", "d", num_scale=3).alias("r")).collect()
    assert by_columns == by_text


def test_price_rounds_once_and_holds_its_range(spark):
    texts = ["1.00499999999999", "85\n", "1" * 29, "-0.005", "12.345"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(C.parse_price("t").alias("p")).collect()
    assert [None if r.p is None else str(r.p) for r in rows] == ["1.00", None, "1" * 29 + ".00", "-0.01", "12.35"]
