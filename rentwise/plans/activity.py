"""Listing and host activity over time: lifecycles, churn, price and review changes,
point-in-time state and attribute change logs.

Per-listing windows partition by listing, which holds one row per month
after a partial aggregate, so no window ever sees a hot group of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.cleaning import parse_iso_date, to_int_half_even, trim_text
from rentwise.functions.metrics import month_key, round_div
from rentwise.plans.silver import HOST_ATTRIBUTES, PROPERTY_ATTRIBUTES


def month_index(day: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    c = F.col(day) if isinstance(day, str) else day
    return F.year(c) * 12 + F.month(c) - 1


def listing_lifecycle(silver_listings: DataFrame) -> DataFrame:
    """When each listing was first and last seen, months seen and missed, and whether still listed.

    "Still listed" means seen in the latest calendar month of the whole
    input, found by a scalar subquery.
    """
    months = month_index("scraped_date")
    latest = silver_listings.select(F.max(months)).scalar()
    per_listing = silver_listings.groupBy("listing_id").agg(
        F.min("scraped_date").alias("first_seen"),
        F.max("scraped_date").alias("last_seen"),
        F.count_distinct(months).cast("int").alias("months_seen"),
        F.max(months).alias("_last_month"),
    )
    span = month_index("last_seen") - month_index("first_seen") + 1
    return per_listing.select(
        "listing_id",
        "first_seen",
        "last_seen",
        "months_seen",
        (span - F.col("months_seen")).cast("int").alias("missing_months"),
        (F.col("_last_month") == latest).alias("still_listed"),
    )


def listing_churn_by_area_month(silver_property: DataFrame) -> DataFrame:
    """Per area and month: listings present, newly appearing, and gone since the previous month.

    A listing is new in the first month it has any row; it is gone from
    (area, m) when it was in that area in month m-1 and has no row at all in
    m. Months after the latest month of the input are not reported. Present
    and gone counts are combined with a union and one aggregate, so the NULL
    area stays a group.
    """
    present = silver_property.select(
        "listing_id", F.col("listing_neighbourhood").alias("area"), month_index("scraped_date").alias("_m")
    ).distinct()
    first = present.groupBy("listing_id").agg(F.min("_m").alias("_first"))
    seen = present.select("listing_id", "_m").distinct()
    latest = seen.select(F.max("_m")).scalar()
    here = present.join(first, "listing_id").select(
        "area", "_m", F.lit(1).alias("_present"), (F.col("_m") == F.col("_first")).cast("int").alias("_new"), F.lit(0).alias("_gone")
    )
    moved_on = present.select("listing_id", "area", (F.col("_m") + 1).alias("_m")).join(seen, ["listing_id", "_m"], "left_anti")
    gone = moved_on.where(F.col("_m") <= latest).select("area", "_m", F.lit(0).alias("_present"), F.lit(0).alias("_new"), F.lit(1).alias("_gone"))
    counts = here.unionByName(gone).groupBy("area", "_m").agg(
        F.sum("_present").cast("bigint").alias("listings"),
        F.sum("_new").cast("bigint").alias("new_listings"),
        F.sum("_gone").cast("bigint").alias("gone_listings"),
    )
    month = F.format_string("%04d-%02d", F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"))
    return counts.select("area", month.alias("month"), "listings", "new_listings", "gone_listings")


def _month_text(index: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def price_change_by_listing_month(silver_listings: DataFrame) -> DataFrame:
    """Month-over-month nightly price change of each listing.

    A month's price is that of its latest scrape (greatest price on a tie);
    the change compares with the immediately preceding calendar month only.
    """
    priced = silver_listings.where(F.col("price").isNotNull())
    monthly = priced.groupBy("listing_id", month_index("scraped_date").alias("_m")).agg(
        F.max(F.struct("scraped_date", "price")).getField("price").alias("price")
    )
    chain = Window.partitionBy("listing_id").orderBy("_m")
    prev_m = F.lag("_m").over(chain)
    prev_price = F.when(prev_m == F.col("_m") - 1, F.lag("price").over(chain))
    with_prev = monthly.select("listing_id", "_m", "price", prev_price.alias("prev_price"))
    return with_prev.select(
        "listing_id",
        _month_text(F.col("_m")).alias("month"),
        "price",
        "prev_price",
        round_div(F.lit(100) * (F.col("price") - F.col("prev_price")), F.col("prev_price"), num_scale=2).alias("pct_change"),
    )


def review_activity_by_area_month(bronze: DataFrame) -> DataFrame:
    """New reviews per area and month, from each listing's growing review count.

    Per listing and month: the greatest review count and the area of the
    latest scrape. New reviews are the growth since the immediately
    preceding month, negative growth counted as 0.
    """
    rows = bronze.select(
        "listing_id",
        parse_iso_date("scraped_date").alias("scraped_date"),
        to_int_half_even("number_of_reviews").alias("reviews"),
        trim_text("listing_neighbourhood").alias("area"),
    )
    monthly = rows.groupBy("listing_id", month_index("scraped_date").alias("_m")).agg(
        F.max("reviews").alias("reviews"),
        F.max(F.struct("scraped_date", "area")).getField("area").alias("area"),
    )
    chain = Window.partitionBy("listing_id").orderBy("_m")
    follows = F.lag("_m").over(chain) == F.col("_m") - 1
    growth = F.greatest(F.col("reviews") - F.lag("reviews").over(chain), F.lit(0))
    steps = monthly.select("area", "_m", follows.alias("_follows"), growth.alias("_new")).where(F.col("_follows"))
    counts = steps.groupBy("area", "_m").agg(F.count(F.lit(1)).alias("listings"), F.sum("_new").cast("bigint").alias("new_reviews"))
    return counts.select("area", _month_text(F.col("_m")).alias("month"), "listings", "new_reviews")


def listing_state_as_of(property_history: DataFrame, as_of: str = "2021-01-01") -> DataFrame:
    """Attributes of every listing as they stood on a date (time travel over the history)."""
    day = F.to_date(F.lit(as_of))
    in_force = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return property_history.where(in_force).select("listing_id", *PROPERTY_ATTRIBUTES, "valid_from")


def _changes(history: DataFrame, entity: str, key: str, attrs: list[str]) -> DataFrame:
    chain = Window.partitionBy(key).orderBy("valid_from")
    with_previous = history.select(
        F.col(key).alias("entity_id"),
        F.col("valid_from").alias("changed_on"),
        F.row_number().over(chain).alias("_version"),
        *[F.col(a).alias(f"_new_{a}") for a in attrs],
        *[F.lag(F.col(a)).over(chain).alias(f"_old_{a}") for a in attrs],
    )
    diffs = [
        F.struct(
            F.lit(a).alias("attribute"),
            F.col(f"_old_{a}").cast("string").alias("old_value"),
            F.col(f"_new_{a}").cast("string").alias("new_value"),
            (~F.col(f"_old_{a}").eqNullSafe(F.col(f"_new_{a}"))).alias("_changed"),
        )
        for a in attrs
    ]
    stepped = with_previous.where(F.col("_version") > 1).select(
        F.lit(entity).alias("entity"), "entity_id", "changed_on", F.explode(F.array(*diffs)).alias("_d")
    )
    return stepped.where(F.col("_d._changed")).select(
        "entity", "entity_id", "changed_on", "_d.attribute", "_d.old_value", "_d.new_value"
    )


def attribute_change_log(host_history: DataFrame, property_history: DataFrame) -> DataFrame:
    """Real attribute changes between consecutive versions of hosts and listings.

    NULL against a value is a change, NULL against NULL is not; values are
    compared exactly and reported as text.
    """
    hosts = _changes(host_history, "host", "host_id", HOST_ATTRIBUTES)
    listings = _changes(property_history, "listing", "listing_id", PROPERTY_ATTRIBUTES)
    return hosts.unionByName(listings)


def superhost_transitions(host_history: DataFrame) -> DataFrame:
    """Hosts gaining and losing superhost status, per month of the later version."""
    chain = Window.partitionBy("host_id").orderBy("valid_from")
    before = F.lag("host_is_superhost").over(chain)
    steps = host_history.select(month_key("valid_from").alias("month"), before.alias("_before"), F.col("host_is_superhost").alias("_after"))
    gained = (F.col("_before") == "f") & (F.col("_after") == "t")
    lost = (F.col("_before") == "t") & (F.col("_after") == "f")
    counts = steps.where(gained | lost).groupBy("month").agg(F.count_if(gained).alias("gained"), F.count_if(lost).alias("lost"))
    return counts.select("month", "gained", "lost")
