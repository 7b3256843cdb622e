"""Stock operators: promotion days, inventory position, stockouts and snapshot reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY, flag


def promo_days(promos: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per promotion row (repeats kept) and calendar day it covers.

    Both ends are inclusive. Null, reversed and out-of-calendar intervals cover
    nothing. Each interval is first clipped to the calendar span (two scalar
    subqueries over the fixed-size calendar), so a promotion with absurd dates
    expands to at most the calendar's length; the remaining days are kept by a
    broadcast semi-join on the calendar. This replaces a range join, which
    Spark would plan as a nested loop.
    """
    first_day = calendar.agg(F.min("d")).scalar()
    last_day = calendar.agg(F.max("d")).scalar()
    lo = F.greatest(F.col("start_date"), first_day)
    hi = F.least(F.col("end_date"), last_day)
    valid = promos.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    ).select("store_id", "sku_id", "promo_type", "lift_factor", lo.alias("_lo"), hi.alias("_hi"))
    expanded = valid.where(F.col("_lo") <= F.col("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("d"), "store_id", "sku_id", "promo_type", "lift_factor"
    )
    return expanded.join(F.broadcast(calendar.select("d")), "d", "left_semi")


def _snapshots(inventory: DataFrame) -> DataFrame:
    return inventory.select(F.col("as_of_date").alias("d"), "store_id", "sku_id", "on_hand", "on_order")


def inventory_position(inventory: DataFrame, promos: DataFrame, calendar: DataFrame, dedupe_promos: bool = False) -> DataFrame:
    """Each stock snapshot marked with whether a promotion covers its day.

    By default a snapshot covered by n promotion rows appears n times, as the
    derived table has always done; ``dedupe_promos=True`` gives exactly one row
    per snapshot. Ids match exactly and null keys never match.
    """
    days = promo_days(promos, calendar).select(*SERIES_DAY)
    if dedupe_promos:
        days = days.distinct()
    covered = days.withColumn("_promo", F.lit(True))
    return _snapshots(inventory).join(covered, list(SERIES_DAY), "left").select(
        "d", "store_id", "sku_id", "on_hand", "on_order", F.coalesce("_promo", F.lit(False)).alias("promo_active")
    )


def stockout_daily(daily: DataFrame, position: DataFrame) -> DataFrame:
    """Daily sales paired with every inventory-position row of the same series-day.

    ``lost_sale_flag`` is 1 when the series sold (qty > 0) while the snapshot
    showed no stock (on_hand <= 0); 0 otherwise, also when either is null.
    """
    joined = daily.select(*SERIES_DAY, "qty").join(position.select(*SERIES_DAY, "on_hand"), list(SERIES_DAY), "inner")
    return joined.select(
        "d", "store_id", "sku_id", "qty", "on_hand",
        flag((F.col("on_hand") <= 0) & (F.col("qty") > 0)).alias("lost_sale_flag"),
    )


def day_snapshot(inventory: DataFrame) -> DataFrame:
    """One row per series-day: the lowest non-null on_hand and highest non-null on_order."""
    return _snapshots(inventory).groupBy(*SERIES_DAY).agg(
        F.min("on_hand").alias("on_hand"), F.max("on_order").alias("on_order")
    )


def stockout_days(inventory: DataFrame) -> DataFrame:
    """Series-days with at least one snapshot showing on_hand <= 0."""
    return _snapshots(inventory).where(F.col("on_hand") <= 0).select(*SERIES_DAY).distinct()


def stockout_episodes(inventory: DataFrame, daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive stockout days per series, with units sold during them.

    Consecutive days share ``d - row_number`` (gaps and islands). The window is
    per series over its distinct stockout days, so its size is bounded by the
    number of days, not by sales volume.
    """
    days = stockout_days(inventory)
    w = Window.partitionBy(*SERIES).orderBy("d")
    island = days.withColumn("_grp", F.date_sub(F.col("d"), F.row_number().over(w)))
    sold = island.join(daily.select(*SERIES_DAY, "qty"), list(SERIES_DAY), "left")
    return sold.groupBy("store_id", "sku_id", "_grp").agg(
        F.min("d").alias("start_date"),
        F.max("d").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(22,3)").alias("units_sold"),
    ).select("store_id", "sku_id", "start_date", "end_date", "days", "units_sold")


def stockout_causes(episodes: DataFrame, current: DataFrame) -> DataFrame:
    """Each stockout episode with the purchase-order line last promised on or before its first day, and a cause.

    ``no_order`` without such a line; ``late`` if it had not been delivered by
    the first day; else ``short`` if it shipped less than ordered or nothing
    known; else ``other``. Lines promised for one day go by the greatest
    ``po_id``. Lines and episodes of a series are put in one order and each
    episode takes the last line before it, so no episode meets every line.
    """
    line = F.struct("po_id", "promised_date", "delivered_date", "shipped_qty", "ordered_qty")
    orders = current.where(F.col("promised_date").isNotNull()).select(
        *SERIES, F.col("promised_date").alias("_d"), F.lit(None).cast("int").alias("days"), line.alias("_line")
    )
    starts = episodes.select(*SERIES, F.col("start_date").alias("_d"), "days")
    before = Window.partitionBy(*SERIES).orderBy("_d", F.col("days").isNotNull(), "_line.po_id")
    traced = (
        orders.unionByName(starts, allowMissingColumns=True)
        .withColumn("_last", F.last("_line", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("days").isNotNull())
        .select(*SERIES, F.col("_d").alias("start_date"), "days", "_last.*")
    )
    on_time = F.col("delivered_date") <= F.col("start_date")
    cause = (
        F.when(F.col("po_id").isNull(), "no_order")
        .when(~F.coalesce(on_time, F.lit(False)), "late")
        .when(~F.coalesce(F.col("shipped_qty") >= F.col("ordered_qty"), F.lit(False)), "short")
        .otherwise("other")
    )
    return traced.select(*SERIES, "start_date", "days", "po_id", "promised_date", "delivered_date", cause.alias("cause"))


def intraday_snapshot_report(inventory: DataFrame) -> DataFrame:
    """Series-days with more than one stock snapshot."""
    return (
        inventory.groupBy("as_of_date", "store_id", "sku_id")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.countDistinct("on_hand").alias("distinct_on_hand"),
            F.min("on_hand").alias("min_on_hand"),
            F.max("on_hand").alias("max_on_hand"),
        )
        .where(F.col("snapshots") > 1)
    )


def promo_overlap_report(promos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Series-days covered by more than one promotion row."""
    return (
        promo_days(promos, calendar)
        .groupBy(*SERIES_DAY)
        .agg(
            F.count(F.lit(1)).alias("promos"),
            F.countDistinct("promo_type").alias("distinct_types"),
            F.max("lift_factor").alias("max_lift"),
        )
        .where(F.col("promos") > 1)
    )
