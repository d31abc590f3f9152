"""Cleaning expressions for the raw landing columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and Catalyst can push filters through them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Characters that make up one word for title casing: any letter or digit.
WORD_RUN_PATTERN = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text: Column | str) -> Column:
    """Price text with every ``$`` and ``,`` removed and outer spaces trimmed."""
    return F.trim(F.translate(_col(text), "$,", ""))


def parse_price(text: Column | str) -> Column:
    """Parse price text such as ``$1,234.50`` into ``decimal(32,2)``.

    ``$`` and ``,`` are removed and surrounding spaces trimmed. What is left
    must be a plain decimal number, which is rounded to two places with halves
    away from zero; anything else (``NaN``, ``ask``, empty, NULL) is NULL.
    """
    cleaned = plain_decimal(text)
    return F.when(cleaned.rlike(PLAIN_DECIMAL_PATTERN), cleaned.try_cast("decimal(32,2)"))


def is_price_parsable(text: Column | str) -> Column:
    """True when the price text is a plain decimal number after cleaning."""
    cleaned = plain_decimal(text)
    return F.coalesce(
        cleaned.rlike(PLAIN_DECIMAL_PATTERN) & cleaned.try_cast("decimal(32,2)").isNotNull(),
        F.lit(False),
    )


def nan_text_to_null(text: Column | str) -> Column:
    """The exact text ``NaN`` becomes NULL; the test is made before any trimming."""
    c = _col(text)
    return F.when(c != F.lit("NaN"), c)


def nan_float_to_null(value: Column | str) -> Column:
    """A floating-point NaN becomes NULL."""
    c = _col(value)
    return F.when(~F.isnan(c), c)


def fill_default(value: Column | str, label: str) -> Column:
    """Replace NULL by a label such as ``Unknown``."""
    return F.coalesce(_col(value), F.lit(label))


def trim_text(text: Column | str) -> Column:
    """Strip spaces at both ends, keeping case."""
    return F.trim(_col(text))


def title_case(text: Column | str) -> Column:
    """Lower-case everything, then upper-case the first character of each word.

    Any character that is not a letter or digit ends a word, so ``KU-RING-GAI``
    gives ``Ku-Ring-Gai`` and ``O'CONNELL`` gives ``O'Connell``; Spark's
    ``initcap`` breaks only at spaces. Spaces are kept as they are.
    """
    runs = F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN_PATTERN), 1)
    capitalised = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.array_join(capitalised, "")


def code_suffix(code: Column | str, n: int = 5) -> Column:
    """Keep the last ``n`` characters, so ``LGA10050`` gives ``10050``."""
    return F.right(_col(code), F.lit(n))


def parse_iso_date(text: Column | str) -> Column:
    """Parse year-month-day text (``2020-05-10``); text that is not a date raises.

    A plain cast, which Spark parses without a pattern formatter: several
    times cheaper per row than ``to_date`` with a pattern.
    """
    return _col(text).cast("date")


def try_parse_iso_date(text: Column | str) -> Column:
    """As :func:`parse_iso_date`, with NULL for text that is not a real date."""
    return _col(text).try_cast("date")


def parse_dmy_date(text: Column | str) -> Column:
    """Parse day/month/year text, padded or not (``3/9/2015``, ``03/09/2015``).

    Text that is not a real date gives NULL.
    """
    return F.try_to_date(_col(text), "d/M/yyyy")


def to_int_half_even(value: Column | str) -> Column:
    """Round a double to an integer, halves to even; NaN and NULL give NULL."""
    return F.bround(nan_float_to_null(value)).cast("int")


def flag_to_int(flag: Column | str) -> Column:
    """``t`` becomes 1; anything else, NULL included, becomes 0."""
    return F.when(_col(flag) == F.lit("t"), F.lit(1)).otherwise(F.lit(0))
