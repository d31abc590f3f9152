"""Business analyses over the marts and the star schema.

Each analysis takes the marts or star tables as arguments, so a caller can
compute a mart once (or read it from storage) and feed several analyses.
``semantics`` works as in :mod:`rentwise.plans.marts`: ``literal`` follows
the established formulas, ``corrected`` follows the question it asks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.metrics import annualise, estimate_revenue, label_cases, round_div
from rentwise.operators.joins import match_key
from rentwise.operators.ranking import top_bottom_k, top_k_with_ties
from rentwise.operators.stats import pearson_corr, threshold_coverage
from rentwise.plans.marts import CORRECTED, LITERAL

REVENUE = "avg_estimated_revenue_per_active_listing"
UNMAPPED = "UNMAPPED"


def _money(c: Column | str) -> Column:
    """A two-place amount as an exact decimal, so sums add without float error."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,2)")


def last_twelve_months(mart: DataFrame) -> DataFrame:
    """Mart rows in the twelve calendar months ending at the latest month present.

    The latest month is a scalar subquery, evaluated by Spark, with no driver
    round trip.
    """
    month = F.to_date(F.col("month_year"), "MM/yyyy")
    latest = mart.select(F.max(month)).scalar()
    return mart.where(month > F.add_months(latest, -12))


def area_codes(dim_suburb: DataFrame, semantics: str) -> DataFrame:
    """One row per (lga_code, area name) of the suburb dimension, with a join key."""
    areas = dim_suburb.select("lga_code", "lga_name").distinct()
    key = F.col("lga_name") if semantics == LITERAL else match_key("lga_name")
    return areas.withColumn("_area_key", key)


def _mart_area_key(semantics: str) -> Column:
    return F.col("listing_neighbourhood") if semantics == LITERAL else match_key("listing_neighbourhood")


def census_shares(census: DataFrame) -> list[Column]:
    """Population shares of the census dimension, rounded, NULL on a zero or NULL total."""
    total = F.col("total_persons_total")

    def share(part: Column) -> Column:
        return F.when(total != 0, round_div(F.lit(100).cast("bigint") * part, total))

    return [
        share(F.col("total_persons_female")).alias("pct_female"),
        share(F.col("total_persons_male")).alias("pct_male"),
        share(F.col("population_25_34_years_total")).alias("pct_age_25_34"),
        share(F.col("population_35_44_years_total")).alias("pct_age_35_44"),
        share(
            F.col("population_65_74_years_total")
            + F.col("population_75_84_years_total")
            + F.col("population_statistics_aged_85_and_over_total")
        ).alias("pct_age_65_plus"),
        share(F.col("high_school_completion_year_12_eq_total")).alias("pct_year_12_completion"),
        share(F.col("birthplace_elsewhere_total")).alias("pct_born_overseas"),
        share(F.col("language_spoken_at_home_other_languages_total")).alias("pct_non_english_home"),
    ]


def area_revenue(mart: DataFrame, dim_suburb: DataFrame, semantics: str) -> DataFrame:
    """Mean monthly revenue per active listing for each (lga_code, area) of the mart.

    ``revenue_per_active_listing`` is the sum over month rows divided by the
    number of rows, NULL months counting in the divisor; ``_revenue_mean``
    is the plain mean of the months with a value. Corrected: the last twelve
    months only, names matched ignoring case and outer spaces.
    """
    rows = mart if semantics == LITERAL else last_twelve_months(mart)
    areas = area_codes(dim_suburb, semantics)
    joined = rows.withColumn("_area_key", _mart_area_key(semantics)).join(areas, "_area_key")
    return joined.groupBy("lga_code", "listing_neighbourhood").agg(
        F.sum(_money(REVENUE)).alias("_revenue_sum"),
        F.count(F.lit(1)).alias("_months"),
        F.avg(REVENUE).alias("_revenue_mean"),
    ).withColumn("revenue_per_active_listing", round_div(F.col("_revenue_sum"), F.col("_months"), num_scale=2))


DEMOGRAPHIC_COLUMNS = [
    "revenue_rank",
    "listing_neighbourhood",
    "revenue_per_active_listing",
    "total_population",
    "median_age_persons",
    "pct_female",
    "pct_male",
    "pct_age_25_34",
    "pct_age_35_44",
    "pct_age_65_plus",
    "average_household_size",
    "average_number_persons_per_bedroom",
    "median_total_household_income_weekly",
    "median_mortgage_repay_monthly",
    "median_rent_weekly",
    "pct_year_12_completion",
    "pct_born_overseas",
    "pct_non_english_home",
]


def revenue_extremes_demographics(mart: DataFrame, dim_suburb: DataFrame, census: DataFrame, semantics: str = LITERAL, k: int = 3) -> DataFrame:
    """Census profile of the top and bottom ``k`` areas by revenue per active listing.

    Literal ranks put a NULL revenue first when descending; corrected leaves
    areas without revenue out and looks at the last twelve months.
    """
    revenue = area_revenue(mart, dim_suburb, semantics)
    ends = top_bottom_k(revenue, "revenue_per_active_listing", k, drop_nulls=(semantics == CORRECTED))
    profiled = ends.join(census, ends["lga_code"] == census["lga_code_2016"], "left")
    return profiled.select(
        "revenue_rank",
        "listing_neighbourhood",
        "revenue_per_active_listing",
        F.col("total_persons_total").alias("total_population"),
        "median_age_persons",
        *census_shares(census),
        "average_household_size",
        "average_number_persons_per_bedroom",
        "median_total_household_income_weekly",
        "median_mortgage_repay_monthly",
        "median_rent_weekly",
    ).select(*DEMOGRAPHIC_COLUMNS)


def revenue_age_points(mart: DataFrame, dim_suburb: DataFrame, census: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """One point per matched area: census medians and mean monthly revenue (non-NULL months)."""
    revenue = area_revenue(mart, dim_suburb, semantics)
    return revenue.join(census, revenue["lga_code"] == census["lga_code_2016"], "inner").select(
        "lga_code",
        "listing_neighbourhood",
        "median_age_persons",
        "average_household_size",
        "median_total_household_income_weekly",
        F.col("_revenue_mean").alias("mean_revenue"),
    )


def age_revenue_correlation(mart: DataFrame, dim_suburb: DataFrame, census: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """Pearson correlation of area median age and mean monthly revenue per active listing."""
    points = revenue_age_points(mart, dim_suburb, census, semantics)
    return points.agg(pearson_corr("median_age_persons", "mean_revenue").alias("correlation_coefficient"))


def best_listing_types(mart_area: DataFrame, mart_type: DataFrame, semantics: str = LITERAL, k: int | None = None) -> DataFrame:
    """Listing types in the best-earning areas.

    Literal (``k`` = 5): areas ranked by the sum of monthly revenue (NULL
    first); every listing type there with summed stays and revenue, sorted
    by area then revenue. Corrected (``k`` = 15): areas ranked by the mean of
    present months; in each, the type(s) with the most stays.
    """
    if semantics == LITERAL:
        k = 5 if k is None else k
        totals = mart_area.groupBy("listing_neighbourhood").agg(F.sum(_money(REVENUE)).alias("_total"))
        top = top_k_with_ties(totals, "_total", k, descending=True, nulls_first=True).select("listing_neighbourhood")
        kept = mart_type.join(top, "listing_neighbourhood", "left_semi")
        out = kept.groupBy("listing_neighbourhood", "property_type", "room_type", "accommodates").agg(
            F.sum("total_stays").alias("total_stays"),
            F.sum(_money(REVENUE)).cast("double").alias("revenue_per_active_listing"),
        )
        return out.orderBy(F.col("listing_neighbourhood").asc_nulls_last(), F.col("revenue_per_active_listing").desc_nulls_first())
    k = 15 if k is None else k
    means = (
        mart_area.where(F.col("listing_neighbourhood").isNotNull())
        .groupBy("listing_neighbourhood")
        .agg(round_div(F.sum(_money(REVENUE)), F.count(REVENUE), num_scale=2).alias("area_revenue"))
        .where(F.col("area_revenue").isNotNull())
    )
    areas = top_k_with_ties(means, "area_revenue", k, descending=True, rank_col="area_rank")
    types = mart_type.groupBy("listing_neighbourhood", "property_type", "room_type", "accommodates").agg(
        F.sum("total_stays").alias("total_stays")
    )
    best = top_k_with_ties(types, "total_stays", 1, descending=True, nulls_first=False, partition_by=["listing_neighbourhood"], rank_col="_type_rank")
    return best.join(areas, "listing_neighbourhood").select(
        F.col("area_rank").cast("int").alias("area_rank"),
        "listing_neighbourhood",
        "area_revenue",
        "property_type",
        "room_type",
        "accommodates",
        "total_stays",
    )


def host_lga_concentration(fact: DataFrame, dim_property: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """Whether multi-listing hosts keep their listings in one area or several.

    Literal: a host is multi-listing when pairing its fact rows with every
    version of the same listing (no date condition) gives more than one
    pair. The pair count is the product of per-listing counts, so the pairs
    themselves are never built. Corrected: more than one distinct listing.
    Either way the label counts distinct non-NULL areas over the versions of
    the host's listings.
    """
    host_listing = fact.groupBy("host_id", "listing_id").agg(F.count(F.lit(1)).alias("_fact_rows"))
    versions = dim_property.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_versions"))
    listing_areas = dim_property.where(F.col("listing_neighbourhood").isNotNull()).select("listing_id", "listing_neighbourhood").distinct()
    if semantics == LITERAL:
        sized = host_listing.join(versions, "listing_id").groupBy("host_id").agg(
            F.sum(F.col("_fact_rows") * F.col("_versions")).alias("_size")
        )
    else:
        sized = host_listing.groupBy("host_id").agg(F.count(F.lit(1)).alias("_size"))
    multi = sized.where(F.col("_size") > 1).select("host_id")
    areas = (
        host_listing.join(multi, "host_id", "left_semi")
        .join(listing_areas, "listing_id")
        .groupBy("host_id")
        .agg(F.count_distinct("listing_neighbourhood").alias("_areas"))
    )
    labelled = multi.join(areas, "host_id", "left").select(
        label_cases([(F.col("_areas") == 1, "SAME LGA"), (F.col("_areas") > 1, "DIFFERENT LGA")]).alias("lga_distribution")
    )
    return labelled.groupBy("lga_distribution").agg(F.count(F.lit(1)).alias("num_hosts"))


def listing_revenue_totals(fact: DataFrame, since: Column | None = None) -> DataFrame:
    """Per listing: exact sum of estimated revenue over active rows (NULL if none)."""
    active = F.col("has_availability") == 1
    if since is not None:
        active = active & (F.col("scraped_date") >= since)
    revenue = F.when(active, estimate_revenue("availability_30", "price"))
    return fact.groupBy("listing_id").agg(F.sum(revenue).alias("_revenue"))


def single_listing_hosts(fact: DataFrame) -> DataFrame:
    """Hosts with exactly one distinct listing, with that listing."""
    return (
        fact.select("host_id", "listing_id")
        .distinct()
        .groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("_listings"), F.min("listing_id").alias("listing_id"))
        .where(F.col("_listings") == 1)
        .select("host_id", "listing_id")
    )


def mortgage_areas(census: DataFrame, dim_suburb: DataFrame) -> DataFrame:
    """Areas with a census mortgage: code, trimmed name, annual mortgage and suburb count."""
    joined = census.where(F.col("median_mortgage_repay_monthly").isNotNull()).join(
        dim_suburb, census["lga_code_2016"] == dim_suburb["lga_code"]
    )
    return joined.groupBy("lga_code", F.trim("lga_name").alias("lga_name"), annualise("median_mortgage_repay_monthly").alias("annual_mortgage")).agg(
        F.count(F.lit(1)).alias("_suburbs")
    )


def mortgage_coverage(fact: DataFrame, dim_property: DataFrame, census: DataFrame, dim_suburb: DataFrame, semantics: str = LITERAL) -> DataFrame:
    """Per area, the share of single-listing hosts whose revenue covers the annual median mortgage.

    Literal: all-month revenue times 12, the host counted in every area its
    listing was ever in and once per suburb of that area. Corrected: revenue
    of the last twelve months, each host once, in its listing's latest area.
    The per-suburb repetition is carried as a weight instead of repeated rows.
    """
    singles = single_listing_hosts(fact)
    areas = mortgage_areas(census, dim_suburb)
    if semantics == LITERAL:
        revenue = listing_revenue_totals(fact).select("listing_id", annualise(F.round("_revenue", 2)).alias("_annual"))
        where = dim_property.select("listing_id", "listing_neighbourhood").distinct()
        hosts = singles.join(revenue, "listing_id").join(where, "listing_id", "left")
        lookup = areas.withColumn("_name_key", F.col("lga_name"))
        joined = hosts.join(lookup, hosts["listing_neighbourhood"] == lookup["_name_key"], "left")
        weight = F.coalesce(F.col("_suburbs"), F.lit(1))
    else:
        latest_month = F.trunc(fact.select(F.max("scraped_date")).scalar(), "month")
        revenue = listing_revenue_totals(fact, since=F.add_months(latest_month, -11)).select(
            "listing_id", F.round("_revenue", 2).alias("_annual")
        )
        latest_area = dim_property.groupBy("listing_id").agg(
            F.max_by("listing_neighbourhood", "valid_from").alias("listing_neighbourhood")
        )
        hosts = singles.join(revenue, "listing_id").join(latest_area, "listing_id", "left")
        lookup = areas.groupBy("lga_code", "lga_name", "annual_mortgage").agg(F.lit(1).alias("_suburbs")).withColumn(
            "_name_key", match_key("lga_name")
        )
        joined = hosts.join(lookup, match_key(hosts["listing_neighbourhood"]) == lookup["_name_key"], "left")
        weight = F.lit(1)
    labelled = joined.select(
        F.coalesce(F.col("lga_code"), F.lit(UNMAPPED)).alias("lga_code"),
        F.coalesce(F.col("lga_name"), F.lit(UNMAPPED)).alias("lga_name"),
        "_annual",
        "annual_mortgage",
        weight.alias("_w"),
    )
    covered = threshold_coverage(labelled, ["lga_code", "lga_name"], "_annual", "annual_mortgage", weight="_w")
    return covered.select(
        "lga_code",
        "lga_name",
        F.col("total").alias("total_single_hosts"),
        F.col("covered").alias("covered_hosts"),
        "pct_covered",
    ).orderBy(F.col("pct_covered").desc_nulls_first(), F.col("total_single_hosts").desc())
