"""Approximate reports: sketches instead of exact distinct counts and medians.

Distinct counts use Spark's DataSketches HLL sketches (``hll_sketch_agg``),
which keep exact hash coupons while a group is small and switch to a
fixed-size register array as it grows; medians and quantiles use
``percentile_approx``. Both merge partial sketches of bounded size, so
memory per group stays constant however many rows a hot group holds, and
the binary HLL sketches can be stored and unioned later (``hll_union_agg``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.metrics import month_key, month_label

# log2 of the HLL register count: relative standard error about
# 1.04 / sqrt(2 ** k), i.e. 0.8% at 14 and 0.4% at 16, several standard
# errors inside the stated bounds (5% per mart group, 2% per month).
GROUP_DISTINCT_LG_K = 14
MONTH_DISTINCT_LG_K = 16
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 1000

def _approx_distinct(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


QUANTILES = [("p10", 0.10), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p90", 0.90)]


def approx_mart_listing_neighbourhood(enriched: DataFrame) -> DataFrame:
    """Area-month groups with exact counts, approximate distinct hosts and median active price."""
    active = F.col("has_availability") == 1
    price = F.when(active, F.col("price"))
    return enriched.groupBy("listing_neighbourhood", month_label("scraped_date").alias("month_year")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(active).alias("active_rows"),
        _approx_distinct("host_id", GROUP_DISTINCT_LG_K).alias("approx_distinct_hosts"),
        F.percentile_approx(price, 0.5, QUANTILE_ACCURACY).alias("approx_median_active_price"),
    )


def approx_price_quantiles_by_area(priced_rows: DataFrame) -> DataFrame:
    """Approximate deciles and quartiles of active nightly prices per area."""
    rows = priced_rows.where((F.col("has_availability") == 1) & F.col("price").isNotNull())
    sketch = F.percentile_approx("price", [q for _, q in QUANTILES], QUANTILE_ACCURACY)
    grouped = rows.groupBy("listing_neighbourhood").agg(F.count(F.lit(1)).alias("n_prices"), sketch.alias("_q"))
    return grouped.select("listing_neighbourhood", "n_prices", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)])


def approx_distinct_hosts_by_month(landed: DataFrame) -> DataFrame:
    """Rows and approximate distinct hosts and listings per scrape month."""
    month = month_key(F.col("scraped_date").cast("date"))
    return landed.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        _approx_distinct("host_id", MONTH_DISTINCT_LG_K).alias("approx_hosts"),
        _approx_distinct("listing_id", MONTH_DISTINCT_LG_K).alias("approx_listings"),
    )
