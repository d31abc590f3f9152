"""Revenue, host and market-mix reports over the star schema.

Revenue of a row is the estimated revenue ``(30 - availability_30) * price``
of an active row (has_availability = 1) with both values present; other
rows count as no revenue. Sums stay exact decimals until the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rentwise.functions.metrics import estimate_revenue, month_key, month_label, round_div
from rentwise.operators.joins import match_key
from rentwise.operators.ranking import top_k_with_ties
from rentwise.operators.stats import least_squares
from rentwise.plans.activity import month_index


def _active() -> Column:
    return F.col("has_availability") == 1


def counted_revenue() -> Column:
    """Estimated revenue of an active row, NULL for any other row."""
    return F.when(_active(), estimate_revenue("availability_30", "price"))


def _rounded(total: Column) -> Column:
    return round_div(total, F.lit(1), num_scale=2)


#: Months that are marked by the bits of one number.
MONTHS_MARKED = 60


def listing_revenue(fact: DataFrame) -> DataFrame:
    """Per listing: rows, active rows, active months and total estimated revenue.

    Hardly any two rows share listing and month, so rows are divided by listing first, without
    grouping them by month. A listing's active months are then bits of a number for every
    MONTHS_MARKED months, and a task holds one group for each of its listings, not for each row.
    """
    rows = fact.select("listing_id", _active().alias("_active"), month_index("scraped_date").alias("_m"), counted_revenue().alias("_revenue"))
    month = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_m") % MONTHS_MARKED)
    spans = rows.repartition("listing_id").groupBy("listing_id", F.floor(F.col("_m") / MONTHS_MARKED).alias("_span")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_active").alias("_active_rows"),
        F.bit_or(F.when(F.col("_active"), month)).alias("_months"),
        F.sum("_revenue").alias("_revenue"),
    )
    return spans.groupBy("listing_id").agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_active_rows").alias("active_rows"),
        F.coalesce(F.sum(F.bit_count("_months")), F.lit(0)).cast("int").alias("active_months"),
        _rounded(F.sum("_revenue")).alias("revenue"),
    )


def host_portfolio(enriched: DataFrame) -> DataFrame:
    """Per host: listings, areas, active months, revenue, and single or multi class.

    Rows are divided by host and listing before anything is counted. So a task doesn't hold the
    groups for three distinct counts while it still joins versions, and a listing's rows,
    which mostly share their area, become one group for each count early.
    """
    active_month = F.when(_active(), month_index("scraped_date"))
    rows = enriched.select("host_id", "listing_id", "listing_neighbourhood", active_month.alias("_month"), counted_revenue().alias("_revenue"))
    out = rows.repartition("host_id", "listing_id").groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("listing_neighbourhood").alias("areas"),
        F.count_distinct("_month").cast("int").alias("active_months"),
        _rounded(F.sum("_revenue")).alias("revenue"),
    )
    return out.withColumn("portfolio", F.when(F.col("listings") == 1, F.lit("single")).otherwise(F.lit("multi")))


def host_revenue_concentration(enriched: DataFrame) -> DataFrame:
    """How concentrated revenue is among hosts of each area: top host share and Herfindahl index.

    Host revenue is aggregated per (area, host) first, so the area step sees
    one row per host.
    """
    per_host = (
        enriched.groupBy(F.col("listing_neighbourhood").alias("area"), "host_id")
        .agg(F.sum(counted_revenue()).alias("_revenue"))
        .where(F.col("_revenue") > 0)
    )
    per_area = per_host.groupBy("area").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("_revenue").alias("_total"),
        F.sum(F.col("_revenue") * F.col("_revenue")).alias("_squares"),
        F.max(F.struct(F.col("_revenue"), (-F.col("host_id")).alias("_neg_id"))).alias("_top"),
    )
    total = F.col("_total")
    return per_area.select(
        "area",
        "hosts",
        total.cast("double").alias("total_revenue"),
        (-F.col("_top._neg_id")).alias("top_host_id"),
        round_div(F.lit(100) * F.col("_top._revenue"), total, num_scale=2).alias("top_host_share"),
        (F.col("_squares").cast("double") / (total.cast("double") * total.cast("double"))).alias("hhi"),
    )


def top_hosts_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-earning hosts of each month, ties included.

    Spark turns the rank filter into a partial per-month group limit ahead
    of the shuffle, so each task forwards only its own top rows per month.
    """
    per_host = (
        fact.groupBy(month_key("scraped_date").alias("month"), "host_id")
        .agg(F.sum(counted_revenue()).alias("_revenue"))
        .where(F.col("_revenue").isNotNull())
    )
    ranked = top_k_with_ties(per_host, "_revenue", k, descending=True, partition_by=["month"], rank_col="revenue_rank")
    return ranked.select("month", "host_id", F.col("_revenue").cast("double").alias("revenue"), F.col("revenue_rank").cast("int"))


def area_monthly_revenue_trend(enriched: DataFrame) -> DataFrame:
    """Monthly revenue per area: total, per active listing, trailing three months, change."""
    monthly = enriched.groupBy(F.col("listing_neighbourhood").alias("area"), month_index("scraped_date").alias("_m")).agg(
        F.coalesce(F.sum(counted_revenue()), F.lit(0)).cast("decimal(38,2)").alias("_revenue"),
        F.count_distinct(F.when(_active(), F.col("listing_id"))).alias("active_listings"),
    )
    trailing = Window.partitionBy("area").orderBy("_m").rangeBetween(-2, 0)
    chain = Window.partitionBy("area").orderBy("_m")
    previous = F.when(F.lag("_m").over(chain) == F.col("_m") - 1, F.lag("_revenue").over(chain))
    revenue = F.col("_revenue")
    return monthly.select(
        "area",
        F.format_string("%04d-%02d", F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int")).alias("month"),
        revenue.cast("double").alias("revenue"),
        "active_listings",
        round_div(revenue, F.col("active_listings"), num_scale=2).alias("revenue_per_active_listing"),
        round_div(F.sum(revenue).over(trailing), F.count(revenue).over(trailing), num_scale=2).alias("trailing_3m_revenue"),
        round_div(F.lit(100) * (revenue - previous), previous, num_scale=2).alias("mom_change_pct"),
    )


def host_since_cohorts(enriched_with_since: DataFrame) -> DataFrame:
    """Activity and revenue per month of host cohorts by the year the host joined."""
    return enriched_with_since.groupBy(
        F.year("host_since").alias("cohort_year"), month_key("scraped_date").alias("month")
    ).agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct(F.when(_active(), F.col("listing_id"))).alias("active_listings"),
        _rounded(F.sum(counted_revenue())).alias("revenue"),
    )


# Room types reported by the market-mix report, with their share column.
ROOM_TYPE_SHARES = {
    "Entire home/apt": "pct_entire_home",
    "Private room": "pct_private_room",
    "Shared room": "pct_shared_room",
    "Hotel room": "pct_hotel_room",
}


def room_type_mix_by_area(enriched: DataFrame) -> DataFrame:
    """Share of listing rows by room type in each area and month."""
    counts = enriched.groupBy(F.col("listing_neighbourhood").alias("area"), month_key("scraped_date").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col("room_type") == F.lit(room)).alias(f"_{col}") for room, col in ROOM_TYPE_SHARES.items()],
    )
    return counts.select(
        "area",
        "month",
        "row_count",
        *[round_div(F.lit(100) * F.col(f"_{col}"), F.col("row_count")).alias(col) for col in ROOM_TYPE_SHARES.values()],
    )


def price_outliers_by_area_month(enriched: DataFrame, factor: int = 5) -> DataFrame:
    """Active rows priced at 0 or above ``factor`` times their area's monthly median.

    Medians are computed by an aggregate per (area, month) and joined back
    with a NULL-safe key, rather than a window that would hold a hot area's
    rows in one task.
    """
    rows = enriched.where(_active() & F.col("price").isNotNull()).select(
        "listing_id", "scraped_date", "price", "listing_neighbourhood", month_label("scraped_date").alias("month_year")
    )
    medians = rows.groupBy(F.col("listing_neighbourhood").alias("_area"), F.col("month_year").alias("_month")).agg(
        F.percentile("price", F.lit(0.5)).alias("group_median")
    )
    joined = rows.join(
        medians,
        rows["listing_neighbourhood"].eqNullSafe(medians["_area"]) & (rows["month_year"] == medians["_month"]),
    )
    # An interpolated median of two-place prices has at most three places, so the comparison is exact.
    median_exact = F.col("group_median").cast("decimal(35,3)")
    flagged = joined.where((F.col("price") == 0) | (F.col("price") > F.lit(factor) * median_exact))
    return flagged.select(
        "listing_id",
        "scraped_date",
        "price",
        "listing_neighbourhood",
        "month_year",
        "group_median",
        round_div(F.col("price"), median_exact, num_scale=3).alias("ratio"),
    ).distinct()


def host_listing_area_crossmap(enriched: DataFrame, silver_suburbs: DataFrame) -> DataFrame:
    """Hosts and listings per pair of host home area and listing area."""
    lookup = silver_suburbs.select(match_key("suburb_name").alias("_suburb_key"), F.col("lga_name").alias("host_area")).distinct()
    rows = enriched.select("host_id", "listing_id", "listing_neighbourhood", match_key("host_neighbourhood").alias("_suburb_key"))
    joined = rows.join(lookup, "_suburb_key", "left")
    counts = joined.groupBy("host_area", F.col("listing_neighbourhood").alias("listing_area")).agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("row_count"),
    )
    both = F.col("host_area").isNotNull() & F.col("listing_area").isNotNull()
    same = F.when(both, match_key("host_area") == match_key("listing_area"))
    return counts.withColumn("same_area", same)


def superhost_performance_by_month(enriched: DataFrame) -> DataFrame:
    """Superhosts against other hosts per month: activity, revenue per active row, rating."""
    revenue = counted_revenue()
    rating = F.when(_active(), F.col("review_scores_rating"))
    counts = enriched.groupBy(month_key("scraped_date").alias("month"), F.col("host_is_superhost").alias("superhost")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("host_id").alias("hosts"),
        F.count_if(_active()).alias("_active"),
        F.sum(revenue).alias("_revenue"),
        F.count(revenue).alias("_revenue_n"),
        F.sum(rating).alias("_rating"),
        F.count(rating).alias("_rating_n"),
    )
    return counts.select(
        "month",
        "superhost",
        "row_count",
        "hosts",
        round_div(F.lit(100) * F.col("_active"), F.col("row_count")).alias("active_rate"),
        round_div(F.col("_revenue"), F.col("_revenue_n"), num_scale=2).alias("avg_revenue_per_active_row"),
        round_div(F.col("_rating"), F.col("_rating_n"), num_scale=4).alias("avg_rating"),
    )


# Census bands of the demographic profile: share column and census total column(s).
PROFILE_SHARES = [
    ("pct_female", ["total_persons_female"]),
    ("pct_male", ["total_persons_male"]),
    ("pct_age_0_4", ["population_0_4_years_total"]),
    ("pct_age_5_14", ["population_5_14_years_total"]),
    ("pct_age_15_19", ["population_15_19_years_total"]),
    ("pct_age_20_24", ["population_20_24_years_total"]),
    ("pct_age_25_34", ["population_25_34_years_total"]),
    ("pct_age_35_44", ["population_35_44_years_total"]),
    ("pct_age_45_54", ["population_45_54_years_total"]),
    ("pct_age_55_64", ["population_55_64_years_total"]),
    ("pct_age_65_plus", ["population_65_74_years_total", "population_75_84_years_total", "population_statistics_aged_85_and_over_total"]),
    ("pct_year_12_completion", ["high_school_completion_year_12_eq_total"]),
    ("pct_born_overseas", ["birthplace_elsewhere_total"]),
    ("pct_non_english_home", ["language_spoken_at_home_other_languages_total"]),
]


def area_demographic_profile(census: DataFrame, silver_codes: DataFrame) -> DataFrame:
    """Population shares by sex, age, schooling, birthplace and language for every census area."""
    names = silver_codes.select(F.col("lga_code").alias("_code"), "lga_name").distinct()
    joined = census.join(names, census["lga_code_2016"] == names["_code"], "left")
    total = F.col("total_persons_total")
    shares = []
    for name, parts in PROFILE_SHARES:
        part = F.col(parts[0])
        for extra in parts[1:]:
            part = part + F.col(extra)
        shares.append(F.when(total != 0, round_div(F.lit(100).cast("bigint") * part, total)).alias(name))
    return joined.select("lga_code_2016", "lga_name", total.alias("total_population"), *shares)


LINEAR_FIT_FEATURES = ["median_age_persons", "average_household_size", "median_total_household_income_weekly"]


def revenue_census_linear_fit(spark: SparkSession, points: DataFrame) -> DataFrame:
    """Least-squares fit of area revenue per active listing on census age, household size and income.

    ``points`` has one row per area with ``mean_revenue`` and the feature
    columns; points with any NULL are dropped. One output row per term.
    """
    complete = points.dropna(subset=["mean_revenue", *LINEAR_FIT_FEATURES])
    coefficients, n = least_squares(complete, "mean_revenue", LINEAR_FIT_FEATURES)
    terms = ["intercept", *LINEAR_FIT_FEATURES]
    schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType()), StructField("n_points", LongType())])
    return spark.createDataFrame([(t, c, n) for t, c in zip(terms, coefficients)], schema)


def occupancy_by_area_month(enriched: DataFrame) -> DataFrame:
    """Share of the next 30 nights booked, per area and month, over active rows.

    Booked nights are ``30 - availability_30``; the share divides their sum
    by 30 nights for each active row with a known availability.
    """
    active = _active() & F.col("availability_30").isNotNull()
    booked = F.when(active, F.lit(30) - F.col("availability_30"))
    counts = enriched.groupBy(F.col("listing_neighbourhood").alias("area"), month_key("scraped_date").alias("month")).agg(
        F.count_if(active).alias("active_rows"),
        F.sum(booked).alias("booked_nights"),
    )
    return counts.select(
        "area",
        "month",
        "active_rows",
        "booked_nights",
        round_div("100 * booked_nights", "30 * active_rows").alias("occupancy_pct"),
    )


# Price bands: share column, least price, first price beyond the band.
PRICE_BANDS = [("pct_under_100", None, 100), ("pct_100_to_250", 100, 250), ("pct_250_to_500", 250, 500), ("pct_500_and_over", 500, None)]


def price_band_mix_by_area(fact_with_area: DataFrame) -> DataFrame:
    """Share of priced active rows in each nightly price band, per area and month."""
    price = F.col("price")

    def inside(low: int | None, high: int | None) -> Column:
        return price.isNotNull() & (F.lit(True) if low is None else price >= low) & (F.lit(True) if high is None else price < high)

    counts = fact_with_area.where(_active()).groupBy(F.col("listing_neighbourhood").alias("area"), month_key("scraped_date").alias("month")).agg(
        F.count(F.lit(1)).alias("active_rows"), F.count("price").alias("priced_rows"), *[F.count_if(inside(low, high)).alias(f"_{name}") for name, low, high in PRICE_BANDS]
    )
    return counts.select("area", "month", "active_rows", "priced_rows", *[round_div(f"100 * _{name}", "priced_rows").alias(name) for name, _, _ in PRICE_BANDS])


def host_tenure_revenue(fact_with_host: DataFrame) -> DataFrame:
    """Hosts, active rows and revenue per active row by completed years since the host joined."""
    before_anniversary = F.date_format("scraped_date", "MMdd") < F.date_format("host_since", "MMdd")
    years = F.year("scraped_date") - F.year("host_since") - before_anniversary.cast("int")
    revenue = counted_revenue()
    # A host has few tenures, so the first step leaves little to count distinct hosts in.
    per_host = fact_with_host.where(_active()).groupBy(F.when(F.col("host_since") <= F.col("scraped_date"), years).alias("tenure_years"), "host_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(revenue).alias("_revenue"), F.count(revenue).alias("_revenue_n")
    )
    totals = per_host.groupBy("tenure_years").agg(
        F.count("host_id").alias("hosts"), F.sum("n").alias("active_rows"), F.sum("_revenue").alias("_revenue"), F.sum("_revenue_n").alias("_revenue_n")
    )
    return totals.select("tenure_years", "hosts", "active_rows", round_div(F.col("_revenue"), F.col("_revenue_n"), num_scale=2).alias("revenue_per_active_listing"))


def short_stay_versus_rent(fact_with_area: DataFrame, silver_codes: DataFrame, census: DataFrame) -> DataFrame:
    """Per area, what an entire home earns a month from short stays and from ordinary rent, over the last twelve months.

    ``homes_per_1000`` sets the distinct homes against the residents. Figures are NULL
    where the census has no value or 0 to divide by.
    """
    month = F.trunc("scraped_date", "month")
    latest = fact_with_area.select(F.max(month)).scalar()
    homes = fact_with_area.where(_active() & (F.col("room_type") == "Entire home/apt") & (month > F.add_months(latest, -12)))
    revenue = estimate_revenue("availability_30", "price")
    # Homes are counted from one row each, so that an area with most of the rows is no burden.
    by_home = homes.groupBy(match_key("listing_neighbourhood").alias("_area"), "listing_id").agg(F.sum(revenue).alias("_sum"), F.count(revenue).alias("_n"))
    by_area = by_home.groupBy("_area").agg(F.count("*").alias("homes"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    areas = silver_codes.select("lga_code", "lga_name").distinct().withColumn("_area", match_key("lga_name"))
    about = census.select(F.col("lga_code_2016").alias("lga_code"), "total_persons_total", "median_rent_weekly")
    return by_area.join(areas, "_area").join(about, "lga_code", "left").select(
        "lga_code",
        "lga_name",
        "homes",
        round_div("1000 * homes", "total_persons_total").alias("homes_per_1000"),
        round_div("_sum", "_n", num_scale=2).alias("monthly_revenue"),
        round_div("52 * median_rent_weekly", "12").alias("monthly_rent"),
        round_div("12 * _sum", "52 * median_rent_weekly * _n", num_scale=2).alias("revenue_to_rent"),
    )


def homes_over_night_cap(fact: DataFrame, property_history: DataFrame, cap: int = 180) -> DataFrame:
    """Per area, entire homes let for more than ``cap`` nights in the last twelve months, and the nights above it.

    A home's nights of a month are the most that any of its active rows shows, so repeated
    rows add nothing. Its area and room type are those of its latest scrape.
    """
    month = F.trunc("scraped_date", "month")
    latest = fact.select(F.max(month)).scalar()
    recent = fact.where(_active() & (month > F.add_months(latest, -12)))
    monthly = recent.groupBy("listing_id", month.alias("_month")).agg(F.max(30 - F.col("availability_30")).alias("_nights"))
    yearly = monthly.groupBy("listing_id").agg(F.coalesce(F.sum("_nights"), F.lit(0)).alias("_nights"))
    current = property_history.where(F.col("valid_to").isNull() & (F.col("room_type") == "Entire home/apt"))
    above = F.greatest(F.col("_nights") - cap, F.lit(0))
    areas = yearly.join(current.select("listing_id", F.col("listing_neighbourhood").alias("area")), "listing_id").groupBy("area").agg(
        F.count("*").alias("homes"), F.count_if(above > 0).alias("homes_over_cap"), F.sum(above).alias("nights_over_cap")
    )
    return areas.select("area", "homes", "homes_over_cap", round_div("100 * homes_over_cap", "homes").alias("pct_over_cap"), "nights_over_cap")
