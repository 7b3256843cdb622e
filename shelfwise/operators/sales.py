"""Sales operators: daily sums, de-duplication, dense series and sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY, month_start

SALE_FIELDS = ("txn_ts", "store_id", "sku_id", "qty", "revenue")


def daily_sales(pos_lines: DataFrame) -> DataFrame:
    """One row per (day of ``txn_ts``, store, SKU) with summed quantity and revenue.

    Every line counts, repeats and returns included; null keys form groups of
    their own and ids are taken exactly as written. A group whose values are
    all null sums to null. The aggregation is partial on the map side, so a
    best-selling SKU costs one row per task before the shuffle.
    """
    return pos_lines.groupBy(F.to_date("txn_ts").alias("d"), "store_id", "sku_id").agg(
        F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue")
    )


def lines_between(pos_lines: DataFrame, first_day, last_day) -> DataFrame:
    """Sales lines whose sale day lies in ``[first_day, last_day]``.

    The bounds are put on ``txn_ts`` itself, so Parquet can skip row groups by
    their min/max statistics; a filter on the day of ``txn_ts`` could not be
    pushed into the scan.
    """
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    stop = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    return pos_lines.where((F.col("txn_ts") >= start) & (F.col("txn_ts") < stop))


def pos_lines_dedup(pos_lines: DataFrame) -> DataFrame:
    """Keep each sale once, with its first landing time and its number of copies.

    Lines are the same sale when all five sale fields agree, nulls equal to
    nulls; this removes both double writes and batches re-sent hours later.
    """
    return pos_lines.groupBy(*SALE_FIELDS).agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies")
    )


def duplicate_sales_report(pos_lines: DataFrame) -> DataFrame:
    """Sales lines present more than once; ``loads`` > 1 marks a re-sent batch."""
    return (
        pos_lines.groupBy(*SALE_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("loaded_at").alias("loads"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
    )


def trailing_means(daily: DataFrame, rows: int) -> DataFrame:
    """Mean quantity of each series' last ``rows`` daily rows: ``store_id, sku_id, mean``.

    Days with a null quantity take a place but do not count; a series without a
    quantity among these rows, or without an id, is left out. Means are at least
    0 and rounded half up to three decimals, in exact decimal arithmetic.
    """
    latest = Window.partitionBy(*SERIES).orderBy(F.desc("d"))
    named = daily.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("d").isNotNull())
    recent = named.withColumn("_place", F.row_number().over(latest)).where(F.col("_place") <= rows)
    mean = F.sum("qty") / F.count("qty").cast("decimal(10,0)")
    return (
        recent.groupBy(*SERIES)
        .agg(F.when(F.count("qty") > 0, mean).alias("mean"))
        .where("mean is not null")
        .select(*SERIES, F.round(F.greatest(F.col("mean"), F.lit(0).cast("decimal(1,0)")), 3).alias("mean"))
    )


def carried_series(inventory: DataFrame) -> DataFrame:
    """Distinct (store, SKU) pairs that have stock snapshots."""
    return inventory.select(*SERIES).distinct()


def dense_daily_sales(daily: DataFrame, series: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """One row per series and calendar day in ``[start, end]``; 0 where nothing sold.

    A day without a daily-sales row gets 0; a day whose sums are null keeps null.
    The grid is generated per series with ``sequence`` and filtered to calendar
    days through a broadcast semi-join (the calendar has a fixed size), so no
    cartesian product is planned.
    """
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    grid = series.select(*SERIES, F.explode(days).alias("d")).join(
        F.broadcast(calendar.select("d")), "d", "left_semi"
    )
    hits = daily.select(*SERIES_DAY, "qty", "revenue", F.lit(True).alias("_hit"))
    return grid.join(hits, list(SERIES_DAY), "left").select(
        "d",
        "store_id",
        "sku_id",
        F.when(F.col("_hit").isNull(), F.lit(0).cast("decimal(22,3)")).otherwise(F.col("qty")).alias("qty"),
        F.when(F.col("_hit").isNull(), F.lit(0).cast("decimal(22,2)")).otherwise(F.col("revenue")).alias("revenue"),
    )


def late_arrivals_report(pos_lines: DataFrame) -> DataFrame:
    """Per landing day: lines landed, lines more than a day late, worst lateness and oldest sale day."""
    late = F.timestamp_diff("SECOND", F.col("txn_ts"), F.col("loaded_at"))
    return (
        pos_lines.select(F.to_date("loaded_at").alias("load_day"), late.alias("late_s"), "txn_ts")
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("late_s") > 86400, F.lit(1))).alias("late_lines"),
            F.floor(F.max("late_s") / F.lit(86400)).cast("bigint").alias("max_late_days"),
            F.min(F.to_date("txn_ts")).alias("oldest_sale_day"),
        )
    )


def latest_lines(pos_lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest sales lines with a rank, ties broken on every column.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own ``n``
    best rows, so only ``n`` rows per task reach the final merge.
    """
    order = [
        F.col("txn_ts").desc(),
        F.col("loaded_at").desc(),
        F.col("store_id").asc_nulls_last(),
        F.col("sku_id").asc_nulls_last(),
        F.col("qty").asc_nulls_last(),
        F.col("revenue").asc_nulls_last(),
    ]
    top = pos_lines.where(F.col("txn_ts").isNotNull()).orderBy(*order).limit(n)
    # The window runs over the n rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "txn_ts", "store_id", "sku_id", "qty", "revenue", "loaded_at")


def top_skus_per_store(pos_lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs of each store with the highest total revenue, ties by SKU id."""
    totals = (
        pos_lines.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
        .groupBy("store_id", "sku_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("sku_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("store_id", "rank", "sku_id", "revenue")
    )


def approx_distinct_skus_sold(pos_lines: DataFrame) -> DataFrame:
    """Distinct SKUs sold per store and month, counted exactly by two hash aggregations.

    The first aggregation removes repeated (store, month, SKU) triples on the
    map side, the second counts them. At this grain a store-month holds a few
    hundred to a few thousand SKUs, so the deduplicated triples are smaller than
    a cardinality sketch per store-month and scan task would be (a 1% HyperLogLog
    sketch is about 13 KB per group and task), and the count is exact, well
    inside any approximation tolerance.
    """
    sold = pos_lines.where(
        F.col("txn_ts").isNotNull() & F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & (F.col("qty") > 0)
    )
    triples = sold.select("store_id", month_start("txn_ts").alias("month"), "sku_id").distinct()
    return triples.groupBy("store_id", "month").agg(F.count(F.lit(1)).alias("skus_sold"))


def heavy_hitter_skus(pos_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs that carry at least ``share`` of all sales lines with a non-null SKU.

    Line counts are combined map-side, so the shuffle holds one row per task and
    SKU; the counts are exact, which is within any approximation tolerance.
    The grand total is a scalar subquery, computed once.
    """
    named = pos_lines.where(F.col("sku_id").isNotNull())
    counts = named.groupBy("sku_id").agg(F.count(F.lit(1)).alias("lines"))
    total = named.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("lines") >= total * F.lit(share)).select("sku_id", "lines")


def restrict_regions(pos_lines: DataFrame, stores: DataFrame, regions) -> DataFrame:
    """Sales lines of stores whose region is in ``regions`` (exact match)."""
    allowed = stores.where(F.col("region").isin(list(regions))).select("store_id")
    return pos_lines.join(allowed, "store_id", "left_semi").select(*pos_lines.columns)
