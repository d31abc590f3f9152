"""Column expressions used across the warehouse (``Column -> Column``)."""

from rentwise.functions.cleaning import (
    code_suffix,
    fill_default,
    flag_to_int,
    nan_float_to_null,
    nan_text_to_null,
    parse_dmy_date,
    parse_iso_date,
    parse_price,
    plain_decimal,
    title_case,
    to_int_half_even,
    trim_text,
)
from rentwise.functions.keys import surrogate_key
from rentwise.functions.metrics import (
    annualise,
    estimate_revenue,
    estimate_stays,
    label_cases,
    month_key,
    month_label,
    round_div,
    round_half_away,
)

__all__ = [
    "annualise",
    "code_suffix",
    "estimate_revenue",
    "estimate_stays",
    "fill_default",
    "flag_to_int",
    "label_cases",
    "month_key",
    "month_label",
    "nan_float_to_null",
    "nan_text_to_null",
    "parse_dmy_date",
    "parse_iso_date",
    "parse_price",
    "plain_decimal",
    "round_div",
    "round_half_away",
    "surrogate_key",
    "title_case",
    "to_int_half_even",
    "trim_text",
]
