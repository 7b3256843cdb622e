"""KPI operators: OTIF scorecards, stock metrics and sales roll-ups.

Every roll-up first reduces the fact table to its grouping grain (map-side
partial aggregation), then joins the small dimension rows, so a hot store or
SKU never meets a dimension join as millions of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start, ratio


def otif_kpis(otif_current: DataFrame, stores: DataFrame) -> DataFrame:
    """Line counts and OTIF rates per store, with region subtotals and a grand total.

    Levels: 0 per (region, store), 1 per region, 2 overall. Lines are first
    summed per store, so the store join and the roll-up see one row per store.
    """
    per_store = otif_current.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("on_time").alias("_on_time"),
        F.sum("in_full").alias("_in_full"),
        F.sum("otif_flag").alias("_otif"),
    )
    placed = per_store.join(stores.select("store_id", "region"), "store_id", "inner")
    rolled = placed.rollup("region", "store_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_n").alias("lines"),
        F.sum("_on_time").alias("_on_time"),
        F.sum("_in_full").alias("_in_full"),
        F.sum("_otif").alias("_otif"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("level"),
        "region",
        "store_id",
        "lines",
        (F.col("_on_time") / F.col("lines")).cast("double").alias("on_time_rate"),
        (F.col("_in_full") / F.col("lines")).cast("double").alias("in_full_rate"),
        (F.col("_otif") / F.col("lines")).cast("double").alias("otif_rate"),
    )


def otif_weekly_trend(otif_current: DataFrame, calendar: DataFrame) -> DataFrame:
    """OTIF rates per store and ISO week of the promised date."""
    cal = F.broadcast(calendar.select(F.col("d").alias("promised_date"), "year", "week_of_year"))
    dated = otif_current.where(F.col("promised_date").isNotNull()).join(cal, "promised_date", "inner")
    return dated.groupBy("store_id", "year", "week_of_year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("otif_flag").cast("double").alias("otif_rate"),
        F.avg("on_time").cast("double").alias("on_time_rate"),
        F.avg("in_full").cast("double").alias("in_full_rate"),
    )


def inventory_kpis(inventory: DataFrame, stockouts: DataFrame, daily: DataFrame) -> DataFrame:
    """Monthly stockout rate, lost-sale rate and inventory days per store.

    stockout_rate: share of snapshots with a known on_hand that show none.
    lost_sale_rate: mean lost-sale flag of the stockout table.
    inventory_days: stock held over units sold in the store-month.
    """
    stock = inventory.groupBy("store_id", month_start("as_of_date").alias("month")).agg(
        F.count("on_hand").alias("_known"),
        F.count(F.when(F.col("on_hand") <= 0, F.lit(1))).alias("_out"),
        F.sum("on_hand").alias("_stock"),
    )
    lost = stockouts.groupBy("store_id", month_start("d").alias("month")).agg(
        F.avg("lost_sale_flag").cast("double").alias("lost_sale_rate")
    )
    units = daily.groupBy("store_id", month_start("d").alias("month")).agg(F.sum("qty").alias("_units"))
    joined = stock.join(lost, ["store_id", "month"], "left").join(units, ["store_id", "month"], "left")
    return joined.select(
        "store_id",
        "month",
        ratio(F.col("_out"), F.col("_known")).alias("stockout_rate"),
        "lost_sale_rate",
        ratio(F.col("_stock"), F.col("_units")).alias("inventory_days"),
    )


def monthly_kpi_overview(pos_lines: DataFrame, otif_current: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per month: units, revenue, OTIF rate and stockout rate across the chain."""
    sold = (
        pos_lines.where(F.col("txn_ts").isNotNull())
        .groupBy(month_start("txn_ts").alias("month"))
        .agg(F.sum("qty").alias("units"), F.sum("revenue").alias("revenue"))
    )
    otif = (
        otif_current.where(F.col("promised_date").isNotNull())
        .groupBy(month_start("promised_date").alias("month"))
        .agg(F.avg("otif_flag").cast("double").alias("otif_rate"))
    )
    stock = inventory.groupBy(month_start("as_of_date").alias("month")).agg(
        ratio(F.count(F.when(F.col("on_hand") <= 0, F.lit(1))), F.count("on_hand")).alias("stockout_rate")
    )
    return (
        sold.join(otif, "month", "full")
        .join(stock, "month", "full")
        .select("month", "units", "revenue", "otif_rate", "stockout_rate")
    )


def weekly_sales_rollup(pos_lines: DataFrame, stores: DataFrame, skus: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units and revenue by ISO week, region and category, with week-region and week subtotals.

    Lines are summed per (day, store, SKU) before any join, so the store and SKU
    joins see one row per series-day and the hot SKU costs no more than others.
    """
    per_day = pos_lines.groupBy(F.to_date("txn_ts").alias("d"), "store_id", "sku_id").agg(
        F.sum("qty").alias("_qty"), F.sum("revenue").alias("_rev")
    )
    cal = F.broadcast(calendar.select("d", "year", "week_of_year"))
    placed = (
        per_day.join(cal, "d", "inner")
        .join(stores.select("store_id", "region"), "store_id", "inner")
        .join(skus.select("sku_id", "category"), "sku_id", "inner")
    )
    rolled = placed.rollup("year", "week_of_year", "region", "category").agg(
        F.grouping_id().alias("_gid"), F.sum("_qty").cast("decimal(22,3)").alias("units"), F.sum("_rev").cast("decimal(22,2)").alias("revenue")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2)
    return rolled.select(
        level.cast("int").alias("level"), "year", "week_of_year", "region", "category", "units", "revenue"
    ).where(F.col("level").isNotNull())


def inventory_days_by_category(inventory: DataFrame, pos_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Stock held against units sold per category and month, across stores."""
    cats = skus.select("sku_id", "category")
    stock = (
        inventory.groupBy("sku_id", month_start("as_of_date").alias("month"))
        .agg(F.sum("on_hand").alias("_stock"))
        .join(cats, "sku_id", "inner")
        .groupBy("category", "month")
        .agg(F.sum("_stock").cast("decimal(22,3)").alias("stock"))
    )
    units = (
        pos_lines.groupBy("sku_id", month_start("txn_ts").alias("month"))
        .agg(F.sum("qty").alias("_units"))
        .join(cats, "sku_id", "inner")
        .groupBy("category", "month")
        .agg(F.sum("_units").cast("decimal(22,3)").alias("units"))
    )
    left = stock.select(F.col("category").alias("_c1"), F.col("month").alias("_m1"), "stock")
    right = units.select(F.col("category").alias("_c2"), F.col("month").alias("_m2"), "units")
    on = [F.col("_c1").eqNullSafe(F.col("_c2")), F.col("_m1").eqNullSafe(F.col("_m2"))]
    joined = left.join(right, on, "full")
    return joined.select(
        F.coalesce("_c1", "_c2").alias("category"),
        F.coalesce("_m1", "_m2").alias("month"),
        "stock",
        "units",
        ratio(F.col("stock"), F.col("units")).alias("inventory_days"),
    )


def list_price_revenue(daily: DataFrame, skus: DataFrame) -> DataFrame:
    """Recorded daily revenue next to revenue at list price, and their gap."""
    priced = skus.where(F.col("unit_price").isNotNull()).select("sku_id", "unit_price")
    sold = daily.where(F.col("qty") > 0).join(priced, "sku_id", "inner")
    list_revenue = F.round(F.col("qty") * F.col("unit_price"), 2).cast("decimal(38,2)")
    return sold.select(
        "d", "store_id", "sku_id", "qty", "revenue",
        list_revenue.alias("list_revenue"),
        (list_revenue - F.col("revenue")).cast("decimal(38,2)").alias("gap"),
    )


def promo_realized_lift(promos: DataFrame, daily: DataFrame) -> DataFrame:
    """Realized demand lift of each distinct promotion against the 28 days before it.

    Each promotion is expanded to its own days and its 28 prior days (bounded by
    its length), matched to daily sales by series-day and summed back per
    promotion; days without sales count as 0.
    """
    key = ["store_id", "sku_id", "start_date", "end_date", "promo_type", "lift_factor"]
    valid = promos.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    ).select(*key).distinct()
    during = valid.select(*key, F.explode(F.sequence("start_date", "end_date")).alias("d"), F.lit(True).alias("_in"))
    before = valid.select(
        *key,
        F.explode(F.sequence(F.date_sub("start_date", 28), F.date_sub("start_date", 1))).alias("d"),
        F.lit(False).alias("_in"),
    )
    days = during.unionByName(before)
    sold = days.join(daily.select("d", "store_id", "sku_id", "qty"), ["d", "store_id", "sku_id"], "left")
    sums = sold.groupBy(*key).agg(
        F.sum(F.when(F.col("_in"), F.col("qty"))).alias("_during"),
        F.sum(F.when(~F.col("_in"), F.col("qty"))).alias("_before"),
    )
    length = (F.datediff("end_date", "start_date") + 1).cast("double")
    promo_avg = F.coalesce(F.col("_during").cast("double"), F.lit(0.0)) / length
    before_avg = F.coalesce(F.col("_before").cast("double"), F.lit(0.0)) / F.lit(28.0)
    return sums.select(
        "store_id", "sku_id", "start_date", "end_date", "promo_type",
        F.col("lift_factor").alias("expected_lift"),
        promo_avg.alias("promo_avg"),
        before_avg.alias("before_avg"),
        F.when(before_avg > 0, promo_avg / before_avg).alias("realized_lift"),
    )
