"""Full warehouse refresh: derive and store every layer from the raw tables.

Layers are written in dependency order (bronze, silver, histories, star)
and each layer is built from the stored layer before it, so every stage
starts from Parquet instead of re-running the whole lineage. Marts are
published as views over the stored star schema and computed when read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rentwise.plans import bronze, marts, silver, star
from rentwise.plans.warehouse import Warehouse

REPORT_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("layer", StringType()), StructField("row_count", LongType())]
)


def materialize_table(spark: SparkSession, df: DataFrame, warehouse_dir: str, layer: str, name: str) -> DataFrame:
    """Replace the stored table ``<warehouse_dir>/<layer>/<name>`` with ``df``, register it
    as a view under ``name`` and return it read back from storage (cutting lineage)."""
    path = os.path.join(warehouse_dir, layer, name)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def publish_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame for ad-hoc SQL as a view computed when read."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def _store(spark: SparkSession, df: DataFrame, warehouse_dir: str, layer: str, name: str, report: list) -> DataFrame:
    stored = materialize_table(spark, df, warehouse_dir, layer, name)
    report.append((name, layer, stored.count()))
    return stored


def refresh_warehouse(spark: SparkSession, wh: Warehouse, warehouse_dir: str) -> DataFrame:
    """Rebuild bronze, silver, histories and star under ``warehouse_dir``; publish the marts.

    Every stored table is replaced (overwrite) and also registered as a
    temporary view under its name. Returns one row per written or published
    object with its layer and row count.
    """
    report: list[tuple[str, str, int]] = []
    b = _store(spark, bronze.bronze_listings(wh.raw_listings), warehouse_dir, "bronze", "bronze_listings", report)
    s_listings = _store(spark, silver.silver_listings(b), warehouse_dir, "silver", "silver_listings", report)
    s_host = _store(spark, silver.silver_host(b), warehouse_dir, "silver", "silver_host", report)
    s_property = _store(spark, silver.silver_property(b), warehouse_dir, "silver", "silver_property", report)
    s_persons = _store(spark, silver.silver_census_persons(bronze.bronze_copy(wh.census_persons)), warehouse_dir, "silver", "silver_census_persons", report)
    s_medians = _store(spark, silver.silver_census_medians(bronze.bronze_copy(wh.census_medians)), warehouse_dir, "silver", "silver_census_medians", report)
    s_codes = _store(spark, silver.silver_lga_codes(bronze.bronze_copy(wh.lga_codes)), warehouse_dir, "silver", "silver_lga_codes", report)
    s_suburbs = _store(spark, silver.silver_lga_suburbs(bronze.bronze_lga_suburbs(wh.lga_suburbs)), warehouse_dir, "silver", "silver_lga_suburbs", report)
    hosts = _store(spark, star.host_history(s_host), warehouse_dir, "history", "host_history", report)
    properties = _store(spark, star.property_history(s_property), warehouse_dir, "history", "property_history", report)
    fact = _store(spark, star.fact_listings(s_listings), warehouse_dir, "star", "fact_listings", report)
    d_host = _store(spark, star.dim_host(hosts), warehouse_dir, "star", "dim_host", report)
    d_property = _store(spark, star.dim_property(properties), warehouse_dir, "star", "dim_property", report)
    _store(spark, star.dim_lga_suburb(s_suburbs, s_codes), warehouse_dir, "star", "dim_lga_suburb", report)
    _store(spark, star.dim_census(s_persons, s_medians), warehouse_dir, "star", "dim_census", report)
    enriched = star.enriched_fact(fact, d_host, d_property)
    published = {
        "mart_listing_neighbourhood": marts.mart_listing_neighbourhood(enriched, marts.LITERAL),
        "mart_property_type": marts.mart_property_type(enriched, marts.LITERAL),
        "mart_host_neighbourhood": marts.mart_host_neighbourhood(enriched, s_suburbs, marts.LITERAL),
    }
    for name, df in published.items():
        report.append((name, "mart", publish_view(spark, df, name).count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)
