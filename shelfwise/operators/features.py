"""Demand features for the per-series model, and their calendar-true variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY

FEATURE_COLUMNS = (
    "d", "store_id", "sku_id", "qty", "qty_lag1", "qty_lag7", "qty_avg7", "dow", "is_holiday", "promo_active",
)
# Model inputs, in the order the trainer uses them.
MODEL_INPUTS = ("qty_lag1", "qty_lag7", "qty_avg7", "dow", "is_holiday", "promo_active")


def demand_features(daily: DataFrame, calendar: DataFrame, position: DataFrame, include_current: bool = True) -> DataFrame:
    """Lagged and trailing-mean demand features per series and sales day.

    Steps, in this order: keep daily rows on calendar days (broadcast join, the
    calendar has a fixed size) and add weekday and holiday; repeat each row once
    per inventory-position row of its series-day, or keep it once with
    ``promo_active`` false; then, per series ordered by day, ``qty_lag1`` and
    ``qty_lag7`` are the quantities one and seven rows back and ``qty_avg7`` the
    mean of non-null quantities over the current row and six before it
    (``include_current=False``: the seven rows before it, so the feature can be
    known before the day). Rows with a null quantity are dropped only after the
    windows, so they still occupy lag slots. Lags count rows, not days.

    One window specification serves all three features, so the plan has one
    exchange and one sort for them. A series holds at most one row per day and
    snapshot, so window partitions stay small however skewed sales are.
    """
    cal = F.broadcast(calendar.select("d", "dow", "is_holiday"))
    base = daily.where(F.col("d").isNotNull()).select(*SERIES_DAY, "qty").join(cal, "d", "inner")
    promo = position.select(*SERIES_DAY, "promo_active")
    rows = base.join(promo, list(SERIES_DAY), "left").withColumn(
        "promo_active", F.coalesce("promo_active", F.lit(False))
    )
    w = Window.partitionBy(*SERIES).orderBy("d")
    frame = w.rowsBetween(-6, 0) if include_current else w.rowsBetween(-7, -1)
    featured = rows.select(
        "d", "store_id", "sku_id", "qty",
        F.lag("qty", 1).over(w).alias("qty_lag1"),
        F.lag("qty", 7).over(w).alias("qty_lag7"),
        F.avg(F.col("qty").cast("double")).over(frame).alias("qty_avg7"),
        "dow", "is_holiday", "promo_active",
    )
    return featured.where(F.col("qty").isNotNull())


def calendar_lag_features(dense: DataFrame) -> DataFrame:
    """Lags by calendar day over a dense daily series.

    ``qty_lag1`` and ``qty_lag7`` are the quantities on d-1 and d-7, and
    ``qty_avg7`` the mean of non-null quantities over d-7 .. d-1; a day outside
    the series' range gives null. Range frames over the day number make this
    exact even if a day were missing from the input.
    """
    day_no = F.datediff(F.col("d"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(*SERIES).orderBy(day_no)
    return dense.select(
        "d", "store_id", "sku_id", "qty",
        F.first("qty").over(w.rangeBetween(-1, -1)).alias("qty_lag1"),
        F.first("qty").over(w.rangeBetween(-7, -7)).alias("qty_lag7"),
        F.avg(F.col("qty").cast("double")).over(w.rangeBetween(-7, -1)).alias("qty_avg7"),
    )


def eligible_series(features: DataFrame, min_history: int) -> DataFrame:
    """Series with at least ``min_history`` feature rows (repeats counted) and non-null ids."""
    return (
        features.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_history)
    )


def eligible_rows(features: DataFrame, min_history: int) -> DataFrame:
    """Feature rows of series with at least ``min_history`` rows and non-null ids.

    The count is a window over the series partition the features are already
    clustered by, so the feature pipeline runs once and no join is needed.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    named = features.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
    return named.withColumn("_n", n).where(F.col("_n") >= min_history).drop("_n")


def training_frame(features: DataFrame, eligible: DataFrame | None = None, min_history: int | None = None) -> DataFrame:
    """The numeric matrix the trainer fits: target ``y`` and inputs ``x1`` .. ``x6``.

    Rows are those of eligible series, given either as a table of series or as
    ``min_history``. Inputs are the model inputs in order, as doubles, with null
    as 0 and flags as 1/0; rows whose target is NaN are dropped.
    """
    if eligible is not None:
        kept = features.join(eligible.select(*SERIES), list(SERIES), "left_semi")
    else:
        kept = eligible_rows(features, min_history)
    xs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x{i}") for i, c in enumerate(MODEL_INPUTS, 1)]
    framed = kept.select("store_id", "sku_id", "d", F.col("qty").cast("double").alias("y"), *xs)
    return framed.where(~F.isnan("y"))
