"""Published figures that later extracts changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.metrics import estimate_revenue, estimate_stays, month_label, round_div
from rentwise.operators.history import scd2_merge
from rentwise.plans import bronze, silver, star
from rentwise.plans.monthly import HISTORY_SCHEMAS, load_number
from rentwise.plans.silver import PROPERTY_ATTRIBUTES

def published_kpi_restatements(raw_listings: DataFrame) -> DataFrame:
    """Area-month figures as first published, and as they are now, where the two differ.

    Each monthly load publishes the area mart of all rows so far. Its rates and revenue
    come from sums, so one pass over the rows, added up by scrape month and load month,
    holds the figures of every publication. The area of a row is that of the listing
    version in force, which later loads don't change.
    """
    rows = bronze.bronze_listings(raw_listings, "load_month")
    listings = silver.silver_property(rows, "load_month").withColumn("load", load_number("load_month"))
    nothing = raw_listings.sparkSession.createDataFrame([], HISTORY_SCHEMAS["property_history"])
    history = scd2_merge(nothing, listings, "listing_id", "scraped_date", PROPERTY_ATTRIBUTES, load="load")
    fact = star.fact_listings(silver.silver_listings(rows, "load_month"), "load_month")
    placed = star.fact_with_listing_version(fact, star.dim_property(history), histories_from_same_rows=False)
    active = F.col("has_availability") == 1
    revenue = F.when(active, estimate_revenue("availability_30", "price"))
    sums = {
        "rows": F.count("*"),
        "active": F.count_if(active),
        "stays": F.sum(F.when(active, estimate_stays("availability_30"))),
        "revenue_sum": F.sum(revenue),
        "revenue_n": F.count(revenue),
    }
    group = ["listing_neighbourhood", "month_year"]
    loads = placed.groupBy("listing_neighbourhood", month_label("scraped_date").alias("month_year"), "load_month").agg(*[s.alias(n) for n, s in sums.items()])
    so_far = Window.partitionBy(*group).orderBy(load_number("load_month"))
    published = loads.select(*group, "load_month", load_number("load_month").alias("load"), *[F.sum(n).over(so_far).alias(n) for n in sums])
    figures = {
        "active_listing_rate": round_div("100 * active", "rows"),
        "total_stays": F.col("stays"),
        "revenue": round_div("revenue_sum", "revenue_n", num_scale=2),
    }
    ends = published.withColumn("figures", F.struct(*[value.alias(name) for name, value in figures.items()])).groupBy(*group).agg(
        F.min_by("load_month", "load").alias("first_load_month"), F.min_by("figures", "load").alias("first"), F.max_by("figures", "load").alias("final")
    )
    each = [F.col(f"{end}.{name}").alias(f"{end}_{name}") for name in figures for end in ("first", "final")]
    return ends.where(~F.col("first").eqNullSafe(F.col("final"))).select(*group, "first_load_month", *each)
