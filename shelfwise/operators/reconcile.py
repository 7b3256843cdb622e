"""Forecasts of series, stores and regions that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY


def base_forecasts(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """The last forecast made before each day, with the sales of the same weekday in the four weeks before.

    Returns ``d, store_id, sku_id, base, past``; ``past`` is the sum over the
    four days. A negative forecast counts as 0. One window per series and
    weekday finds the earlier days, without a copy of the sales for each.
    """
    made = forecasts.where(F.col("forecast").isNotNull() & (F.col("created_at") < F.col("d").cast("timestamp_ntz")))
    latest = made.groupBy(*SERIES_DAY).agg(F.max(F.struct("created_at", "forecast"))["forecast"].alias("base"))
    sold = daily.where("d is not null and store_id is not null and sku_id is not null").select(*SERIES_DAY, "qty")
    number = F.unix_date("d")
    weeks = Window.partitionBy(*SERIES, F.pmod(number, F.lit(7))).orderBy(F.floor(number / 7).cast("long")).rangeBetween(-4, -1)
    rows = latest.join(sold, list(SERIES_DAY), "full").withColumn("past", F.coalesce(F.sum("qty").over(weeks), F.lit(0)))
    return rows.where("base is not null").select(
        *SERIES_DAY, F.greatest(F.col("base").cast("double"), F.lit(0.0)).alias("base"), F.col("past").cast("decimal(32,3)").alias("past")
    )


def reconciled_forecasts(series: DataFrame, stores: DataFrame) -> DataFrame:
    """Forecasts nearest to the base ones at which every store is the sum of its series and every region that of its stores.

    ``series`` comes from :func:`base_forecasts`; stores and regions start from
    the mean of their series' past sales. Nearest means the least sum of squared
    changes, each divided by its base. A null and an unknown region are one.

    Within a store all series then change by one factor, and within a region
    each store takes its share of one change. So sums per store and per region
    hold the whole solution, and no equations are solved.
    """
    past = F.greatest(F.sum("past").cast("double") / 4, F.lit(0.0))
    known = stores.select("store_id", "region")
    by_store = series.groupBy("d", "store_id").agg(F.sum("base").alias("parts"), past.alias("own"), F.sum("past").alias("past"))
    # Where a store would stand by itself, and how readily it moves from there.
    give = F.when(F.col("own") > 0, F.col("parts") * F.col("own") / (F.col("parts") + F.col("own"))).otherwise(F.col("parts"))
    by_store = (
        by_store.join(known, "store_id", "left")
        .withColumn("give", give)
        .withColumn("alone", F.when(F.col("own") > 0, 2 * F.col("give")).otherwise(F.col("give")))
    )
    by_region = by_store.groupBy(F.col("d").alias("_d"), F.col("region").alias("_region")).agg(
        past.alias("region_own"), F.sum("give").alias("_give"), F.sum("alone").alias("_alone")
    )
    pulled = F.col("region_own") * (F.col("_alone") + F.col("_give")) / (F.col("region_own") + F.col("_give"))
    by_region = by_region.withColumn("total", F.when(F.col("region_own") > 0, pulled).otherwise(F.col("_alone")))
    moved = F.when(F.col("_give") > 0, F.col("give") * (F.col("total") - F.col("_alone")) / F.col("_give")).otherwise(0.0)
    placed = by_store.join(by_region, (F.col("d") == F.col("_d")) & F.col("region").eqNullSafe(F.col("_region"))).select(
        "d", "region", "store_id", "parts", "own", (F.col("alone") + moved).alias("forecast")
    )
    factor = F.when(F.col("parts") > 0, F.col("forecast") / F.col("parts")).otherwise(0.0)
    none = F.lit(None).cast("string")
    return (
        series.join(placed.select("d", "store_id", "region", factor.alias("_factor")), ["d", "store_id"])
        .select("d", F.lit("series").alias("level"), "region", *SERIES, "base", (F.col("base") * F.col("_factor")).alias("forecast"))
        .unionByName(placed.select("d", F.lit("store").alias("level"), "region", "store_id", none.alias("sku_id"), F.col("own").alias("base"), "forecast"))
        .unionByName(
            by_region.select(
                F.col("_d").alias("d"), F.lit("region").alias("level"), F.col("_region").alias("region"), none.alias("store_id"),
                none.alias("sku_id"), F.col("region_own").alias("base"), F.col("total").alias("forecast"),
            )
        )
    )
