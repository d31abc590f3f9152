"""Data-quality reports over the landed listing extracts and the lookups.

These read the landed rows as delivered (``source_file`` and
``arrived_at`` included) and never change them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType

from rentwise.functions.cleaning import is_price_parsable, nan_text_to_null, parse_dmy_date, trim_text, try_parse_iso_date
from rentwise.sources.schemas import EXTRACT_COLUMNS
from rentwise.sources.tables import load_month_of

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _load_month_start(source_file: Column) -> Column:
    return F.to_date(load_month_of(source_file), "MM_yyyy")


def months_late(scraped_date: Column, source_file: Column) -> Column:
    """Whole months from the scrape month to the load month of the landing file."""
    return F.months_between(F.trunc(_load_month_start(source_file), "month"), F.trunc(scraped_date, "month")).cast("int")


def is_late(landed_scraped_date: str = "scraped_date", source_file: str = "source_file") -> Column:
    """True when the scrape date falls in a month other than the file's load month."""
    scraped = try_parse_iso_date(landed_scraped_date)
    return F.coalesce(months_late(scraped, F.col(source_file)) != 0, F.lit(False))


def row_digest(rows: DataFrame, columns: Sequence[str]) -> Column:
    """16 bytes that stand for a row's values when equal rows are counted.

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0, as in grouping by the columns.
    """
    fractions = {f.name for f in rows.schema.fields if isinstance(f.dataType, FractionalType)}
    values = [(F.col(c) + F.lit(0) if c in fractions else F.col(c).cast("string")).alias(c) for c in columns]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def landing_file_quality_report(landed: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct rows, late rows, unparsable prices, missing availability.

    Rows are first counted per file and digest, so that one shuffle serves both the plain
    and the distinct counts and carries no row's values.
    """
    digest = row_digest(landed, [*EXTRACT_COLUMNS, "source_file", "arrived_at"])
    no_availability = F.col("availability_30").isNull() | F.isnan("availability_30")
    distinct_rows = landed.groupBy("source_file", digest.alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_late()).alias("_late"),
        F.count_if(~is_price_parsable("price")).alias("_bad_price"),
        F.count_if(no_availability).alias("_no_availability"),
        F.min("arrived_at").alias("arrived_at"),
    )
    return distinct_rows.groupBy("source_file").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_row_count"),
        F.sum("_late").alias("late_row_count"),
        F.sum("_bad_price").alias("unparsed_price_count"),
        F.sum("_no_availability").alias("missing_availability_count"),
        F.min("arrived_at").cast("timestamp_ntz").alias("first_arrived_at"),
    ).select(
        "source_file",
        load_month_of("source_file").alias("load_month"),
        "row_count",
        "distinct_row_count",
        "late_row_count",
        "unparsed_price_count",
        "missing_availability_count",
        "first_arrived_at",
    )


def duplicate_and_conflicting_scrapes(landed: DataFrame) -> DataFrame:
    """Listing scrapes delivered more than once: exact re-deliveries or same-day conflicts.

    Groups by listing and scrape date as given; ``distinct_rows`` counts
    distinct rows over the 22 extract columns (file and arrival excluded).
    """
    key = ["listing_id", "scraped_date"]
    per_row = landed.groupBy(*key, row_digest(landed, EXTRACT_COLUMNS).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    rows = per_row.groupBy(*key).agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    repeated = rows.where(F.col("row_count") > 1)
    files = landed.groupBy(*key).agg(F.count_distinct("source_file").alias("files"))
    out = repeated.join(files, key)
    return out.select(
        *key,
        "row_count",
        "distinct_rows",
        "files",
        F.when(F.col("distinct_rows") == 1, F.lit("exact")).otherwise(F.lit("conflict")).alias("kind"),
    )


def late_scrape_rows(landed: DataFrame) -> DataFrame:
    """Rows delivered in a file whose load month differs from their scrape month."""
    scraped = try_parse_iso_date("scraped_date")
    late = months_late(scraped, F.col("source_file"))
    return landed.select(
        "listing_id",
        scraped.alias("scraped_date"),
        "source_file",
        late.alias("months_late"),
    ).where(F.col("months_late") != 0)


# Validation rules, in the order they are checked; the first failure is the reason.
QUARANTINE_RULES = ["bad_scraped_date", "bad_host_since", "bad_price", "bad_flag", "bad_availability"]


def quarantine_reason(landed: DataFrame) -> Column:
    """The first validation rule a landed row fails, NULL for a valid row."""
    text = F.col("scraped_date")
    bad_date = ~F.coalesce(text.rlike(ISO_DATE_PATTERN) & try_parse_iso_date(text).isNotNull(), F.lit(False))
    since = F.col("host_since")
    bad_since = since.isNotNull() & (since != F.lit("NaN")) & parse_dmy_date(since).isNull()
    price = F.col("price")
    bad_price = price.isNotNull() & (price != F.lit("NaN")) & ~is_price_parsable(price)
    bad_flag = ~F.coalesce(F.col("has_availability").isin("t", "f"), F.lit(False))
    avail = F.col("availability_30")
    good_avail = avail.isNotNull() & ~F.isnan(avail) & (avail == F.floor(avail)) & (avail >= 0) & (avail <= 30)
    bad_avail = ~F.coalesce(good_avail, F.lit(False))
    checks = [bad_date, bad_since, bad_price, bad_flag, bad_avail]
    reason = None
    for rule, check in zip(QUARANTINE_RULES, checks):
        reason = F.when(check, F.lit(rule)) if reason is None else reason.when(check, F.lit(rule))
    return reason


def split_valid_rows(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``), both with their raw values and file."""
    tagged = landed.withColumn("reason", quarantine_reason(landed))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*EXTRACT_COLUMNS, "source_file", "reason")
    return valid, quarantined


def unmapped_areas_report(bronze: DataFrame, silver_codes: DataFrame, silver_suburbs: DataFrame) -> DataFrame:
    """Listing area and host suburb names that no lookup resolves, with their reach.

    Area names are the trimmed listing areas (as silver_property cleans
    them) checked against trimmed code-lookup names; suburb names are the
    cleaned host suburbs (as silver_host cleans them) checked against the
    title-cased suburb lookup. Names are aggregated first (one row per name),
    so the lookups only meet a few hundred rows.
    """

    def report(name: Column, kind: str, lookup_names: DataFrame) -> DataFrame:
        per_name = bronze.select(name.alias("name"), "listing_id", "host_id").groupBy("name").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("listing_id").alias("listings"),
            F.count_distinct("host_id").alias("hosts"),
        )
        exact = lookup_names.select(F.col("_lookup").alias("name")).distinct()
        unmatched = per_name.join(exact, "name", "left_anti")
        lowered = lookup_names.select(F.lower("_lookup").alias("_lower")).distinct().withColumn("_hit", F.lit(True))
        flagged = unmatched.join(lowered, F.lower(unmatched["name"]) == lowered["_lower"], "left")
        return flagged.select(
            F.lit(kind).alias("kind"),
            "name",
            "row_count",
            "listings",
            "hosts",
            F.when(F.col("name").isNotNull(), F.coalesce(F.col("_hit"), F.lit(False))).alias("matches_ignoring_case"),
        )

    area_names = silver_codes.select(trim_text("lga_name").alias("_lookup"))
    suburb_names = silver_suburbs.select(F.col("suburb_name").alias("_lookup"))
    areas = report(trim_text("listing_neighbourhood"), "listing_neighbourhood", area_names)
    suburbs = report(trim_text(nan_text_to_null("host_neighbourhood")), "host_neighbourhood", suburb_names)
    return areas.unionByName(suburbs)


def suburb_area_ambiguity(silver_suburbs: DataFrame) -> DataFrame:
    """Suburbs the lookup places in more than one area, with the sorted area names."""
    grouped = silver_suburbs.groupBy("suburb_name").agg(F.array_sort(F.collect_set("lga_name")).alias("area_names"))
    return grouped.select("suburb_name", F.size("area_names").alias("area_count"), "area_names").where(F.col("area_count") >= 2)


#: Columns that identify a row of each model.
MODEL_KEYS = {
    "fact_listings": ["listing_id", "scraped_date"],
    "dim_host": ["host_id", "valid_from"],
    "dim_property": ["property_id"],
    "silver_lga_codes": ["lga_code"],
    "dim_lga_suburb": ["suburb_id"],
    "dim_census": ["lga_code_2016"],
}

#: Columns whose values another model should hold: (model, column, target, target column).
MODEL_REFERENCES = [
    ("fact_listings", "host_id", "dim_host", "host_id"),
    ("fact_listings", "listing_id", "dim_property", "listing_id"),
    ("dim_property", "listing_neighbourhood", "silver_lga_codes", "lga_name"),
    ("dim_host", "host_neighbourhood", "silver_lga_suburbs", "suburb_name"),
    ("dim_lga_suburb", "lga_code", "dim_census", "lga_code_2016"),
]


def check_models(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each model that break its key or refer to nothing, one row per check.

    A key is broken by every row that has a NULL part or shares the key with another.
    A reference is broken by a value that the target lacks; NULL refers to nothing
    and breaks nothing. Values are counted before they are compared, so that one
    that most rows share is compared once.
    """
    checks = []
    for model, keys in MODEL_KEYS.items():
        missing = F.greatest(*[F.col(k).isNull().cast("int") for k in keys], F.lit(0)) == 1
        counted = tables[model].groupBy(*keys).agg(F.count("*").alias("n")).withColumn("failed", missing | (F.col("n") > 1))
        checks.append(_checked(counted, model, "key", ", ".join(keys), None))
    for model, column, target, target_column in MODEL_REFERENCES:
        held = tables[target].select(F.col(target_column).alias(column), F.lit(True).alias("held")).distinct()
        counted = tables[model].groupBy(column).agg(F.count("*").alias("n")).join(held, column, "left")
        counted = counted.withColumn("failed", F.col(column).isNotNull() & F.col("held").isNull())
        checks.append(_checked(counted, model, "reference", column, target))
    return reduce(DataFrame.unionByName, checks)


def _checked(counted: DataFrame, model: str, rule: str, column: str, target: str | None) -> DataFrame:
    rows = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return counted.agg(rows("n").alias("row_count"), rows(F.when(F.col("failed"), F.col("n"))).alias("failed_rows")).select(
        F.lit(model).alias("model"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.lit(target).cast("string").alias("target"), "row_count", "failed_rows"
    )


def extract_column_drift(landed: DataFrame) -> DataFrame:
    """Per load month and column: missing, distinct, new and newly shaped values of the extracts.

    A value, or a text's shape, is new in a month if no month before it in the calendar
    has it. The shape keeps signs and spaces and writes any number as 9 and any word as
    a, so a changed format shows even where every value differs anyway. The first month
    has nothing to be compared with, and numbers have no shape: both give NULL.

    Rows are counted per month and value before anything is compared, so that common
    values are one row each. Each column is read, counted and compared by itself and in its
    own type: no row is copied for each of its columns, and numbers aren't written as text.
    """
    types = {field.name: field.dataType for field in landed.schema.fields}
    texts = [name for name in EXTRACT_COLUMNS if isinstance(types[name], StringType)]

    def by_shape(name: str) -> DataFrame:
        """Counts of a column per month and shape of its values."""
        column = F.col(name)
        if name in texts:
            value = F.when(~F.trim(column).isin("", "NaN"), column)
            shape = F.regexp_replace(F.regexp_replace("value", "[0-9]+", "9"), r"\p{L}+", "a")
        else:
            value = F.when(~F.isnan(column), column + 0) if isinstance(types[name], FractionalType) else column  # makes -0.0 equal to 0.0
            shape = F.lit(None).cast("string")
        values = landed.groupBy(load_month_of("source_file").alias("_label"), value.alias("value")).agg(F.count("*").alias("n"))
        values = values.withColumn("_month", F.to_date("_label", "MM_yyyy"))
        is_new = F.col("value").isNotNull() & (F.col("_month") == F.min("_month").over(Window.partitionBy("value")))
        return (
            values.withColumn("_new", F.when(is_new, F.col("n")).otherwise(0))
            .groupBy("_month", F.lit(name).alias("column_name"), shape.alias("shape"))
            .agg(
                F.sum("n").alias("n"),
                F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("_missing"),
                F.count("value").alias("_distinct"),
                F.sum("_new").alias("_new"),
            )
        )

    first_month = F.min("_month").over(Window.partitionBy("column_name", "shape"))
    shapes = reduce(DataFrame.unionByName, map(by_shape, EXTRACT_COLUMNS)).withColumn(
        "_new_shape", F.when(F.col("shape").isNotNull() & (F.col("_month") == first_month), F.col("n")).otherwise(0)
    )
    report = shapes.groupBy("_month", "column_name").agg(*[F.sum(c).alias(c) for c in ("n", "_missing", "_distinct", "_new", "_new_shape")])
    compared = F.col("_month") > F.min("_month").over(Window.partitionBy("column_name"))
    return report.select(
        F.date_format("_month", "MM_yyyy").alias("load_month"),
        "column_name",
        F.col("n").alias("row_count"),
        F.col("_missing").alias("missing_rows"),
        F.col("_distinct").alias("distinct_values"),
        F.when(compared, F.col("_new")).alias("new_value_rows"),
        F.when(compared & F.col("column_name").isin(texts), F.col("_new_shape")).alias("new_shape_rows"),
    )
