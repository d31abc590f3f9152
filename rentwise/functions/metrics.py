"""Metric expressions: exact rounding, month labels, stays and revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nights in the availability window that availability_30 counts.
STAY_HORIZON_DAYS = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_integer(value: Column, scale: int) -> Column:
    """The exact integer ``value * 10**scale`` of a value with at most ``scale`` decimals."""
    return (value.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")


def round_div(num: Column | str, den: Column | str, places: int = 2, num_scale: int = 0) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero, as a double.

    The quotient is computed exactly in integers, so a mean such as
    100 / 20001 rounds to 0.00 rather than through a six-place decimal to
    0.01. ``num`` and ``den`` may each carry up to ``num_scale`` decimals
    (prices carry two); both are scaled to exact integers first. NULL when
    either side is NULL or ``den`` is 0.

    When both sides are given as SQL expression text the whole rounding is
    built as one expression, which is cheaper to construct than composing
    it column by column.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(round_div_sql(num, den, places, num_scale))
    n = _as_integer(_col(num), num_scale)
    d = _as_integer(_col(den), num_scale)
    top = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    # Integral division of non-negative integers: a rounded mean or ratio, so
    # the quotient fits a long even when the sums are large.
    magnitude = F.call_function("div", top.cast("decimal(38,0)"), (F.abs(d) * F.lit(2)).cast("decimal(38,0)"))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def round_div_sql(num: str, den: str, places: int = 2, num_scale: int = 0) -> str:
    """SQL text of :func:`round_div` for SQL expressions ``num`` and ``den``."""
    scale = 10**num_scale
    n = f"CAST(CAST(({num}) AS DECIMAL(38,{num_scale})) * {scale} AS DECIMAL(38,0))"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,{num_scale})) * {scale} AS DECIMAL(38,0))"
    top = f"CAST(abs({n}) * {2 * 10**places} + abs({d}) AS DECIMAL(38,0))"
    bottom = f"CAST(abs({d}) * 2 AS DECIMAL(38,0))"
    magnitude = f"({top} div {bottom})"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{magnitude} ELSE {magnitude} END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({signed} AS DOUBLE) / {float(10**places)} END)"


def round_half_away(value: Column | str, places: int = 2) -> Column:
    """Round a decimal or double to ``places`` decimals, halves away from zero."""
    return F.round(_col(value), places)


def month_label(day: Column | str) -> Column:
    """Month of a date as ``MM/yyyy`` text, e.g. ``05/2020``."""
    return F.date_format(_col(day), "MM/yyyy")


def month_key(day: Column | str) -> Column:
    """Month of a date as ``yyyy-MM`` text, which sorts in calendar order."""
    return F.date_format(_col(day), "yyyy-MM")


def estimate_stays(availability_30: Column | str, horizon_days: int = STAY_HORIZON_DAYS) -> Column:
    """Booked nights: the horizon less the free nights. Not clamped."""
    return F.lit(horizon_days) - _col(availability_30)


def estimate_revenue(availability_30: Column | str, price: Column | str, horizon_days: int = STAY_HORIZON_DAYS) -> Column:
    """Estimated revenue of a listing scrape: booked nights times nightly price."""
    return estimate_stays(availability_30, horizon_days) * _col(price)


def annualise(monthly: Column | str) -> Column:
    """Twelve times a monthly amount."""
    return _col(monthly) * F.lit(12)


def label_cases(rules: Sequence[tuple[Column, str]]) -> Column:
    """Searched CASE: the first matching rule's label, NULL when none matches."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
