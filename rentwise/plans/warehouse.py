"""The warehouse as one object: every layer derived lazily from the raw tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentwise.plans import bronze, silver, star
from rentwise.sources import tables


@dataclass
class Warehouse:
    """Lazy layers of the warehouse over the five raw tables of a data folder.

    Each property is a DataFrame plan; nothing runs until an action. Callers
    that reuse a layer many times can persist or write it (see
    :mod:`rentwise.plans.refresh`).
    """

    spark: SparkSession
    data_dir: str

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Warehouse over the Parquet tables of a data folder; tables are opened when first used."""
        return cls(spark, data_dir)

    @cached_property
    def raw_listings(self) -> DataFrame:
        return tables.read_raw_listings(self.spark, self.data_dir)

    @cached_property
    def lga_codes(self) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, tables.LGA_CODES)

    @cached_property
    def lga_suburbs(self) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, tables.LGA_SUBURBS)

    @cached_property
    def census_persons(self) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, tables.CENSUS_PERSONS)

    @cached_property
    def census_medians(self) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, tables.CENSUS_MEDIANS)

    @cached_property
    def bronze_listings(self) -> DataFrame:
        return bronze.bronze_listings(self.raw_listings)

    @cached_property
    def silver_listings(self) -> DataFrame:
        return silver.silver_listings(self.bronze_listings)

    @cached_property
    def silver_host(self) -> DataFrame:
        return silver.silver_host(self.bronze_listings)

    @cached_property
    def silver_property(self) -> DataFrame:
        return silver.silver_property(self.bronze_listings)

    @cached_property
    def silver_census_persons(self) -> DataFrame:
        return silver.silver_census_persons(bronze.bronze_copy(self.census_persons))

    @cached_property
    def silver_census_medians(self) -> DataFrame:
        return silver.silver_census_medians(bronze.bronze_copy(self.census_medians))

    @cached_property
    def silver_lga_codes(self) -> DataFrame:
        return silver.silver_lga_codes(bronze.bronze_copy(self.lga_codes))

    @cached_property
    def silver_lga_suburbs(self) -> DataFrame:
        return silver.silver_lga_suburbs(bronze.bronze_lga_suburbs(self.lga_suburbs))

    @cached_property
    def host_history(self) -> DataFrame:
        return star.host_history(self.silver_host)

    @cached_property
    def property_history(self) -> DataFrame:
        return star.property_history(self.silver_property)

    @cached_property
    def fact_listings(self) -> DataFrame:
        return star.fact_listings(self.silver_listings)

    @cached_property
    def dim_host(self) -> DataFrame:
        return star.dim_host(self.host_history)

    @cached_property
    def dim_property(self) -> DataFrame:
        return star.dim_property(self.property_history)

    @cached_property
    def dim_lga_code(self) -> DataFrame:
        return star.dim_lga_code(self.silver_lga_codes)

    @cached_property
    def dim_lga_suburb(self) -> DataFrame:
        return star.dim_lga_suburb(self.silver_lga_suburbs, self.silver_lga_codes)

    @cached_property
    def dim_census(self) -> DataFrame:
        return star.dim_census(self.silver_census_persons, self.silver_census_medians)

    @cached_property
    def _host_versions(self) -> DataFrame:
        return star.dim_host(self.host_history, star.start_date())

    @cached_property
    def _listing_versions(self) -> DataFrame:
        return star.dim_property(self.property_history, star.start_date())

    @cached_property
    def enriched_fact(self) -> DataFrame:
        return star.enriched_fact(self.fact_listings, self._host_versions, self._listing_versions)

    @cached_property
    def enriched_fact_with_host_since(self) -> DataFrame:
        return star.enriched_fact(self.fact_listings, self._host_versions, self._listing_versions, with_host_since=True)

    @cached_property
    def fact_with_area(self) -> DataFrame:
        """Fact rows with only the listing version in force (area, type), no host join."""
        return star.fact_with_listing_version(self.fact_listings, self._listing_versions)
