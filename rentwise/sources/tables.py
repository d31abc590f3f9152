"""Readers for the input tables of a data folder.

A data folder holds one Parquet table per input: ``listing_scrapes`` (the
landed monthly extracts with their ``source_file`` and ``arrived_at``),
``lga_codes``, ``lga_suburbs``, ``census_persons`` and ``census_medians``.
Readers return lazy DataFrames; column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.cleaning import parse_price
from rentwise.sources.schemas import EXTRACT_COLUMNS, RAW_COLUMNS

LISTING_SCRAPES = "listing_scrapes"
LGA_CODES = "lga_codes"
LGA_SUBURBS = "lga_suburbs"
CENSUS_PERSONS = "census_persons"
CENSUS_MEDIANS = "census_medians"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_month_of(source_file) -> F.Column:
    """Load month ``MM_YYYY`` of a landing file name ``MM_YYYY.csv``."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.when(F.endswith(col, F.lit(".csv")), F.left(col, F.length(col) - 4)).otherwise(col)


def raw_listings_from_landed(landed: DataFrame) -> DataFrame:
    """The raw listings table as loading every landed extract once would leave it.

    Keeps every row, cleans the price and derives ``load_month`` from the
    landing file name. No shuffle: one projection over the scan.
    """
    cols = [parse_price("price").alias("price") if c == "price" else F.col(c) for c in EXTRACT_COLUMNS]
    return landed.select(*cols, load_month_of("source_file").alias("load_month")).select(*RAW_COLUMNS)


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings (price cleaned, ``load_month`` added) from a data folder."""
    return raw_listings_from_landed(read_table(spark, data_dir, LISTING_SCRAPES))
