"""Reorders within a purchasing budget per region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES
from shelfwise.sources.versioned import shared_dir


def running_total(df: DataFrame, group: str, order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` up to and with each row, in ``order``, within its ``group``.

    A group may hold any share of all rows. They are dealt to tasks by ranges of
    the order; each task sums its own rows, and starts from the totals of the
    ranges before it, of which there is one per task and group. The dealt rows
    are kept in the shared checkpoint folder, so a lost task meets the same ranges.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(parts, F.col(group), *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at"))
        .agg(F.sum(value).alias("_sum"))
        .select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(starts, (F.col("_range") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn(name, F.col("_start") + F.col("_own"))
        .drop("_range", "_own", "_group", "_at", "_start")
    )


def budgeted_reorders(reorders: DataFrame, projection: DataFrame, skus: DataFrame, stores: DataFrame, share: float = 0.5) -> DataFrame:
    """Which reorders to place when each region may spend ``share`` of what all of them cost.

    An order is worth the margin on the units the projected stock will lack, as
    far as it covers them. Per region the orders with the most margin for their
    cost are chosen until the next one exceeds the budget, so the margin saved
    falls short of the best choice by less than one order's. Orders with an
    unknown price or cost, or without worth, are never chosen.
    """
    lacking = projection.groupBy(*SERIES).agg(F.sum("short").cast("decimal(22,3)").alias("lacking"))
    priced = skus.select("sku_id", "unit_price", "unit_cost")
    covered = F.least(F.col("reorder_qty").cast("decimal(22,3)"), F.coalesce("lacking", F.lit(0)).cast("decimal(22,3)"))
    orders = (
        reorders.select(*SERIES, "reorder_qty")
        .join(lacking, list(SERIES), "left")
        .join(priced, "sku_id", "left")
        .join(stores.select("store_id", "region"), "store_id", "left")
        .select(
            *SERIES,
            "region",
            "reorder_qty",
            (F.col("reorder_qty").cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(38,4)").alias("cost"),
            ((F.col("unit_price") - F.col("unit_cost")) * covered).cast("decimal(38,7)").alias("value"),
        )
    )
    worth = F.coalesce(F.col("value") > 0, F.lit(False))
    density = F.when(worth & (F.col("cost") > 0), F.col("value").cast("double") / F.col("cost").cast("double")).when(worth, float("inf"))
    ranked = orders.withColumn("_density", density).withColumn("_spend", F.when(worth, F.col("cost")))
    order = [F.desc_nulls_last("_density"), F.asc("store_id"), F.asc("sku_id")]
    spent = running_total(ranked, "region", order, "_spend", "_spent")
    budget = F.floor(F.coalesce(F.sum("cost"), F.lit(0)) * F.lit(str(share)).cast("decimal(5,4)"), F.lit(2)).cast("decimal(38,2)")
    budgets = spent.groupBy(F.col("region").alias("_region")).agg(budget.alias("budget"))
    return spent.join(budgets, F.col("region").eqNullSafe(F.col("_region"))).select(
        *SERIES, "region", "reorder_qty", "cost", "value", "budget", (worth & (F.col("_spent") <= F.col("budget"))).alias("chosen")
    )
