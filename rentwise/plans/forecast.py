"""Forecast of each listing's revenue for a month, from the months before it."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.plans.activity import month_index
from rentwise.plans.revenue import counted_revenue

#: What a forecast is mixed from: the listing's mean revenue so far, its mean nights at its newest price, and its newest revenue.
PREDICTORS = ("mean_revenue", "nights_at_price", "last_revenue")
#: Shares of the predictors that are tried: all quarters that add up to one.
MIXES = [mix for mix in product((0.0, 0.25, 0.5, 0.75, 1.0), repeat=len(PREDICTORS)) if sum(mix) == 1]


def forecast_listing_revenue(fact: DataFrame, month: str | None = None) -> DataFrame:
    """Revenue expected in ``month`` (``yyyy-MM``, the latest one if None) for each listing scraped in the month before.

    The mix of predictors is the one that would have been best in all earlier months: each
    of them is forecast from what was known before it and compared with what came, by
    |forecast - revenue| / (forecast + revenue). A listing without any revenue so far is
    given the mean of all listings, or 0 if there is none.

    ``previous_revenue`` and ``actual_revenue`` are the revenue in the month before and in
    the month itself, NULL without an active row that has a price and an availability.
    """
    own = month_index("scraped_date")
    target = fact.select(F.max(own)).scalar() if month is None else F.lit(int(month[:4]) * 12 + int(month[5:]) - 1)
    revenue = counted_revenue()
    counted = lambda value: F.avg(F.when(revenue.isNotNull(), value).cast("double"))
    months = fact.where(own <= target).groupBy("listing_id", own.alias("_m")).agg(
        counted(revenue).alias("revenue"), counted(30 - F.col("availability_30")).alias("nights"), counted(F.col("price")).alias("price")
    )
    in_order = Window.partitionBy("listing_id").orderBy("_m")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What is known at the end of each month, and what the next one brought.
    known = months.select(
        "listing_id",
        "_m",
        "revenue",
        F.avg("revenue").over(so_far).alias("mean_revenue"),
        (F.avg("nights").over(so_far) * F.last("price", ignorenulls=True).over(so_far)).alias("nights_at_price"),
        F.last("revenue", ignorenulls=True).over(so_far).alias("last_revenue"),
        F.when(F.lead("_m").over(in_order) == F.col("_m") + 1, F.lead("revenue").over(in_order)).alias("next_revenue"),
    )

    def error(mix: tuple[float, ...]):
        forecast = sum(share * F.col(name) for share, name in zip(mix, PREDICTORS, strict=True))
        total = forecast + F.col("next_revenue")
        # As decimals, so that the sum doesn't depend on the order of rows.
        off = F.when(total > 0, F.abs(forecast - F.col("next_revenue")) / total).otherwise(F.when(total == 0, 0.0)).cast("decimal(12,9)")
        return F.sum(F.when(F.col("_m") + 1 < target, off))

    # Both are learned in one pass: the best mix, and what a listing earns in a month.
    tried = [F.struct(error(mix).alias("error"), F.array(*map(F.lit, mix)).alias("mix")) for mix in MIXES]
    typical = F.avg(F.when(F.col("_m") < target, F.col("revenue")).cast("decimal(20,6)")).cast("double")
    learned = known.select("_m", "revenue", *PREDICTORS, "next_revenue").agg(F.struct(F.array_min(F.array(*tried)).getField("mix").alias("mix"), typical.alias("typical"))).scalar()
    forecast = sum(F.element_at(learned.getField("mix"), place) * F.col(name) for place, name in enumerate(PREDICTORS, 1))
    return known.where(F.col("_m") + 1 == target).select(
        "listing_id", F.col("revenue").alias("previous_revenue"), F.coalesce(forecast, learned.getField("typical"), F.lit(0.0)).alias("forecast_revenue"), F.col("next_revenue").alias("actual_revenue")
    )
