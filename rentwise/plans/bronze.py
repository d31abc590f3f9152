"""Bronze layer: raw rows with row keys, nothing dropped or cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentwise.functions.keys import surrogate_key
from rentwise.sources.schemas import EXTRACT_COLUMNS


def bronze_listings(raw: DataFrame, *keep: str) -> DataFrame:
    """Every raw listing row with ``id``, a hash of listing id and unparsed scrape date.

    ``id`` is not unique: re-delivered rows and same-day copies share it. Here and in the
    layers above, ``keep`` names further columns of the input to carry along.
    """
    return raw.select(surrogate_key("listing_id", "scraped_date").alias("id"), *EXTRACT_COLUMNS, *keep)


def bronze_lga_suburbs(raw: DataFrame) -> DataFrame:
    """Suburb lookup with ``suburb_id``, a hash of the raw area and suburb names."""
    return raw.select(surrogate_key("lga_name", "suburb_name").alias("suburb_id"), "lga_name", "suburb_name")


def bronze_copy(raw: DataFrame) -> DataFrame:
    """Unchanged copy of a lookup or census table."""
    return raw.select("*")
