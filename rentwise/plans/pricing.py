"""Price index of matched listings, and suggested prices."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.plans.activity import _month_text, month_index
from rentwise.plans.silver import PROPERTY_ATTRIBUTES


def like_for_like_price_index(price_changes: DataFrame, silver_property: DataFrame) -> DataFrame:
    """Chained monthly price index per area over listings priced in both of two neighbouring months.

    A month's link is the geometric mean of its listings' price ratios, 1 without any;
    the index is 100 in the area's first month with a price. So a listing that comes or
    goes moves nothing. A listing counts in the area of its latest scrape of the month.
    """
    month = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    areas = silver_property.groupBy("listing_id", month_index("scraped_date").alias("_m")).agg(
        F.max(F.struct("scraped_date", "listing_neighbourhood")).getField("listing_neighbourhood").alias("area")
    )
    matched = (F.col("price") > 0) & (F.col("prev_price") > 0)
    ratio = F.when(matched, F.log(F.col("price").cast("double") / F.col("prev_price").cast("double")))
    by_month = (
        price_changes.select("listing_id", month.alias("_m"), ratio.alias("_ratio"))
        .join(areas, ["listing_id", "_m"])
        .groupBy("area", "_m")
        .agg(F.count("_ratio").alias("matched_listings"), F.sum("_ratio").alias("_sum"))
    )
    latest = silver_property.select(F.max(month_index("scraped_date"))).scalar()
    # One empty row for each month up to the latest fills the gaps.
    filled = by_month.groupBy("area").agg(F.min("_m").alias("_first")).select(
        "area", F.explode(F.sequence("_first", latest)).alias("_m"), F.lit(0).cast("bigint").alias("matched_listings"), F.lit(0.0).alias("_sum")
    )
    months = by_month.unionByName(filled).groupBy("area", "_m").agg(F.sum("matched_listings").alias("matched_listings"), F.sum("_sum").alias("_sum"))
    log_link = F.when(F.col("matched_listings") > 0, F.col("_sum") / F.col("matched_listings")).otherwise(F.lit(0.0))
    chain = Window.partitionBy("area").orderBy("_m")
    first = F.row_number().over(chain) == 1
    linked = months.withColumn("_log", log_link).withColumn("_step", F.when(first, F.lit(0.0)).otherwise(F.col("_log")))
    return linked.select(
        "area", _month_text(F.col("_m")).alias("month"), "matched_listings", F.exp("_log").alias("link"), (100 * F.exp(F.sum("_step").over(chain))).alias("price_index")
    )


#: Number of rows at which a combination's own mean weighs as much as the linear model.
PRIOR_ROWS = 20


def suggest_nightly_price(enriched: DataFrame, property_history: DataFrame, price_changes: DataFrame, untrained: float = 100.0) -> DataFrame:
    """A suggested price for every listing of the latest month, learned from active prices of earlier months.

    A linear model of the log price gives each area, property type, room type and
    capacity its effect; values that training never saw, and NULL, share one effect. A
    combination of all four that has many rows is then drawn towards its own mean.
    Training sees the combinations with their row counts only, however many rows there
    are; they are computed once and kept. Without any earlier price, ``untrained`` is suggested.
    """
    # Distinct months don't depend on the listing versions, so Spark leaves out their join.
    latest = F.lit(enriched.select(F.trunc("scraped_date", "month").alias("month")).distinct().agg(F.max("month")).first()[0]).cast("date")
    capacity = F.col("accommodates").cast("string").alias("accommodates")
    attributes = [F.col(a) if a != "accommodates" else capacity for a in PROPERTY_ATTRIBUTES]
    priced = enriched.where((F.col("has_availability") == 1) & (F.col("price") > 0) & (F.trunc("scraped_date", "month") < latest))
    log_price = F.log(F.col("price").cast("double"))
    combinations = priced.groupBy(*attributes).agg(F.avg(log_price).alias("own_mean"), F.count("*").cast("double").alias("n")).persist()

    version = F.max(F.struct("valid_from", *PROPERTY_ATTRIBUTES)).alias("v")
    of_latest = F.trunc("valid_from", "month") == latest
    current = property_history.groupBy("listing_id").agg(version, F.bool_or(of_latest).alias("listed")).where("listed")
    current = current.select("listing_id", *[F.col(f"v.{a}").cast("string").alias(a) for a in PROPERTY_ATTRIBUTES])
    if combinations.isEmpty():
        suggested = current.select("listing_id", F.lit(untrained).alias("suggested_price"))
    else:
        numbers, flags = ([f"{a}_{kind}" for a in PROPERTY_ATTRIBUTES] for kind in ("number", "flags"))
        model = Pipeline(
            stages=[
                StringIndexer(inputCols=PROPERTY_ATTRIBUTES, outputCols=numbers, handleInvalid="keep"),
                OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
                VectorAssembler(inputCols=flags, outputCol="features"),
                LinearRegression(labelCol="own_mean", weightCol="n", regParam=0.01, predictionCol="log_price"),
            ]
        ).fit(combinations)
        wanted = current.select(*PROPERTY_ATTRIBUTES).distinct()
        same = [wanted[a].eqNullSafe(F.col(f"seen.{a}")) for a in PROPERTY_ATTRIBUTES]
        known = wanted.join(combinations.alias("seen"), same, "left").select(*[wanted[a] for a in PROPERTY_ATTRIBUTES], "own_mean", F.coalesce("n", F.lit(0.0)).alias("n"))
        drawn = (F.coalesce(F.col("own_mean"), F.lit(0.0)) * F.col("n") + F.col("log_price") * PRIOR_ROWS) / (F.col("n") + PRIOR_ROWS)
        prices = model.transform(known).select(*[F.col(a).alias(f"_{a}") for a in PROPERTY_ATTRIBUTES], F.exp(drawn).alias("suggested_price"))
        suggested = current.join(prices, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in PROPERTY_ATTRIBUTES], "left").select("listing_id", "suggested_price")
    actual = price_changes.where(F.col("month") == F.date_format(latest, "yyyy-MM")).select("listing_id", F.col("price").alias("actual_price"))
    return suggested.join(actual, "listing_id", "left").select("listing_id", "actual_price", "suggested_price")
