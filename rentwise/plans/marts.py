"""Monthly marts over the enriched fact.

``semantics="literal"`` computes each metric by the established formulas,
kept so that published series stay comparable; ``semantics="corrected"`` computes what the metric definitions
describe. Both modes share one plan, so a switch changes expressions only:

========================  ================================  ===================================
metric                    literal                           corrected
========================  ================================  ===================================
active_listing_rate       NULL when no row is active        0 when no row is active
superhost_rate            100 / hosts if any superhost      100 * superhosts / hosts
total_stays               over all rows                     over active rows
percentage changes        previous row in MM/yyyy text      previous month in calendar order
                          order
host revenue (M3)         all rows, exact suburb names      active rows, names matched
                                                            ignoring case and outer spaces
========================  ================================  ===================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.metrics import estimate_revenue, estimate_stays, month_label, round_div
from rentwise.operators.joins import match_key

LITERAL = "literal"
CORRECTED = "corrected"

KPI_COLUMNS = [
    "active_listing_rate",
    "min_active_price",
    "max_active_price",
    "median_active_price",
    "avg_active_price",
    "distinct_hosts",
    "superhost_rate",
    "avg_active_review_score",
    "percentage_change_active_listings",
    "percentage_change_inactive_listings",
    "total_stays",
    "avg_estimated_revenue_per_active_listing",
]


def _check(semantics: str) -> None:
    if semantics not in (LITERAL, CORRECTED):
        raise ValueError(f"semantics must be {LITERAL!r} or {CORRECTED!r}, not {semantics!r}")


def _active() -> Column:
    return F.col("has_availability") == 1


def kpi_groups(enriched: DataFrame, keys: Sequence[str], semantics: str) -> DataFrame:
    """Aggregates behind the twelve KPI columns per group; helper columns start with ``_``.

    Rows are first summed per host and active price. The median then comes from
    prices with their counts, and hosts are counted by one marked row each, so
    neither a median buffer per host nor a copy of the rows per distinct count is made.
    Hardly any two rows share host and price, so rows are divided by host first,
    which serves the sums and the marks.
    """
    active = _active()
    price = F.when(active, F.col("price"))
    rating = F.when(active, F.col("review_scores_rating"))
    revenue = F.when(active, estimate_revenue("availability_30", "price"))
    stays = estimate_stays("availability_30")
    if semantics == CORRECTED:
        stays = F.when(active, stays)
    per_price = enriched.repartition(*keys, "host_id").groupBy(*keys, "host_id", price.alias("_price")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(active).alias("_active"),
        F.count(price).alias("_price_n"),
        F.max(F.when(F.col("host_is_superhost") == 1, F.lit(1))).alias("_superhost"),
        F.sum(rating).alias("_rating_sum"),
        F.count(rating).alias("_rating_n"),
        F.sum(stays).alias("_stays"),
        F.sum(revenue).alias("_revenue_sum"),
        F.count(revenue).alias("_revenue_n"),
    )
    host = Window.partitionBy(*keys, "host_id")
    marked = per_price.withColumns(
        {"_counts": (F.row_number().over(host.orderBy("_price")) == 1) & F.col("host_id").isNotNull(), "_host_super": F.max("_superhost").over(host)}
    )
    superhosts = F.count_if(F.col("_counts") & (F.col("_host_super") == 1)) if semantics == CORRECTED else F.max("_superhost")
    return marked.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_active").alias("_active"),
        F.min("_price").alias("min_active_price"),
        F.max("_price").alias("max_active_price"),
        F.percentile("_price", F.lit(0.5), F.col("_price_n")).alias("median_active_price"),
        F.sum((F.col("_price") * F.col("_price_n")).cast("decimal(38,2)")).alias("_price_sum"),
        F.sum("_price_n").alias("_price_n"),
        F.count_if("_counts").alias("distinct_hosts"),
        superhosts.alias("_superhosts"),
        F.sum("_rating_sum").alias("_rating_sum"),
        F.sum("_rating_n").alias("_rating_n"),
        F.sum("_stays").alias("total_stays"),
        F.sum("_revenue_sum").alias("_revenue_sum"),
        F.sum("_revenue_n").alias("_revenue_n"),
    )


def kpi_columns(grouped: DataFrame, semantics: str, window: Window) -> DataFrame:
    """Finish the KPI columns of per-group aggregates; ``window`` orders the change metrics."""
    rate = round_div("100 * _active", "_rows")
    if semantics == LITERAL:
        rate = F.when(F.col("_active") > 0, rate)
        superhost = F.when(F.col("_superhosts") == 1, round_div("100", "distinct_hosts")).otherwise(F.lit(0.0))
    else:
        superhost = round_div("100 * _superhosts", "distinct_hosts")
    with_previous = grouped.select(
        "*",
        F.lag("_active").over(window).alias("_prev_active"),
        F.lag(F.col("_rows") - F.col("_active")).over(window).alias("_prev_inactive"),
    )
    return with_previous.select(
        "*",
        rate.alias("active_listing_rate"),
        round_div("_price_sum", "_price_n", num_scale=2).alias("avg_active_price"),
        superhost.alias("superhost_rate"),
        round_div("_rating_sum", "_rating_n", num_scale=4).alias("avg_active_review_score"),
        round_div("100 * (_active - _prev_active)", "_prev_active").alias("percentage_change_active_listings"),
        round_div("100 * ((_rows - _active) - _prev_inactive)", "_prev_inactive").alias("percentage_change_inactive_listings"),
        round_div("_revenue_sum", "_revenue_n", num_scale=2).alias("avg_estimated_revenue_per_active_listing"),
    )


LISTING_TYPE = ["property_type", "room_type", "accommodates"]


def area_groups(enriched: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """Aggregates per listing area and ``_month``, from which :func:`area_kpis` makes the mart."""
    _check(semantics)
    return kpi_groups(enriched.withColumn("_month", F.trunc("scraped_date", "month")), ["listing_neighbourhood", "_month"], semantics)


def area_kpis(groups: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """The area mart from its aggregates; only here is a month compared with another."""
    groups = groups.withColumn("month_year", month_label("_month"))
    window = Window.partitionBy("listing_neighbourhood").orderBy("month_year" if semantics == LITERAL else "_month")
    return kpi_columns(groups, semantics, window).select("listing_neighbourhood", "month_year", *KPI_COLUMNS)


def mart_listing_neighbourhood(enriched: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """Monthly KPIs per listing area (NULL area a group)."""
    return area_kpis(area_groups(enriched, semantics), semantics)


def type_groups(enriched: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """Aggregates per listing type, area and ``_month``, from which :func:`type_kpis` makes the mart."""
    _check(semantics)
    return kpi_groups(enriched.withColumn("_month", F.trunc("scraped_date", "month")), [*LISTING_TYPE, "listing_neighbourhood", "_month"], semantics)


def type_kpis(groups: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """The listing-type mart from its aggregates."""
    groups = groups.withColumn("month_year", month_label("_month"))
    if semantics == LITERAL:
        window = Window.partitionBy(*LISTING_TYPE).orderBy("month_year", F.col("listing_neighbourhood").asc_nulls_last())
    else:
        window = Window.partitionBy(*LISTING_TYPE, "listing_neighbourhood").orderBy("_month")
    return kpi_columns(groups, semantics, window).select(*LISTING_TYPE, "month_year", "listing_neighbourhood", *KPI_COLUMNS)


def mart_property_type(enriched: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """Monthly KPIs per listing type (property type, room type, capacity) and area.

    The literal change metrics compare with the previous row of the same
    listing type ordered by month text and then area (NULL last), which may
    belong to another area; corrected ones compare within the same type and
    area in calendar order.
    """
    return type_kpis(type_groups(enriched, semantics), semantics)


def mart_host_neighbourhood(enriched: DataFrame, silver_suburbs: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """Monthly hosts and estimated revenue per host area.

    The host's area comes from its suburb through the suburb lookup; misses
    form a NULL group and a suburb in two areas counts in both.
    """
    _check(semantics)
    suburbs = silver_suburbs.select(F.col("suburb_name"), F.col("lga_name").alias("host_neighbourhood_lga"))
    if semantics == LITERAL:
        lookup = suburbs.withColumnRenamed("suburb_name", "_suburb_key")
        key = F.col("host_neighbourhood")
        revenue = estimate_revenue("availability_30", "price")
    else:
        lookup = suburbs.select(match_key("suburb_name").alias("_suburb_key"), "host_neighbourhood_lga")
        key = match_key("host_neighbourhood")
        revenue = F.when(_active(), estimate_revenue("availability_30", "price"))
    rows = enriched.select("host_id", "scraped_date", "availability_30", "price", "has_availability", key.alias("_suburb_key"))
    joined = rows.join(lookup, on="_suburb_key", how="left")
    grouped = joined.groupBy("host_neighbourhood_lga", month_label("scraped_date").alias("month_year")).agg(
        F.count_distinct("host_id").alias("distinct_hosts"),
        F.sum(revenue).alias("_revenue_sum"),
        F.count(revenue).alias("_revenue_n"),
    )
    return grouped.select(
        "month_year",
        "host_neighbourhood_lga",
        "distinct_hosts",
        round_div(F.col("_revenue_sum"), F.col("_revenue_n"), num_scale=2).alias("avg_estimated_revenue"),
        round_div(F.col("_revenue_sum"), F.col("distinct_hosts"), num_scale=2).alias("estimated_revenue_per_host"),
    )
