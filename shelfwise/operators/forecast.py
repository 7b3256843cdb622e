"""Baseline forecasts, anomalies, expected demand and multi-step forecast paths.

All of these run per series over daily rows, so a window partition holds one
series' days (hundreds of rows), however skewed the raw sales lines are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY
from shelfwise.operators import stock


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("d")


def baseline_scored_history(daily: DataFrame, calendar: DataFrame, lookback: int = 7) -> DataFrame:
    """Every past sales day scored with the trailing-mean forecast.

    The forecast of a row is the mean of the non-null quantities of the up to
    ``lookback`` rows before it (rows, not days), floored at 0, null when there
    are none. Rows with a null quantity are dropped after scoring, so they still
    take a slot among the ``lookback`` rows.
    """
    rows = daily.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull()).join(
        F.broadcast(calendar.select("d")), "d", "left_semi"
    )
    mean = F.avg(F.col("qty").cast("double")).over(_series_window().rowsBetween(-lookback, -1))
    scored = rows.select(
        *SERIES_DAY,
        F.col("qty").cast("double").alias("qty"),
        F.when(mean.isNotNull(), F.greatest(mean, F.lit(0.0))).alias("forecast"),
    ).where(F.col("qty").isNotNull())
    return scored.withColumn("residual", F.col("qty") - F.col("forecast"))


def with_anomalies(scored: DataFrame, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """``scored`` with ``z``, ``is_anomaly`` and ``direction``: days whose residual is extreme for the series.

    z is the residual's distance from the mean of the up to ``window`` residuals
    before it, in sample standard deviations; null with fewer than two prior
    residuals or zero spread. Rows without a residual form windows of their own,
    so they take no place among the others and are never flagged.
    """
    frame = Window.partitionBy(*SERIES, F.col("residual").isNull()).orderBy("d").rowsBetween(-window, -1)
    prior_n = F.count("residual").over(frame)
    prior_mean = F.avg("residual").over(frame)
    prior_sd = F.stddev_samp("residual").over(frame)
    z = F.when((prior_n >= 2) & (prior_sd > 0), (F.col("residual") - prior_mean) / prior_sd)
    return scored.select("*", z.alias("z")).select(
        "*",
        F.coalesce(F.abs("z") >= threshold, F.lit(False)).alias("is_anomaly"),
        F.when(F.col("z") >= threshold, F.lit("high")).when(F.col("z") <= -threshold, F.lit("low")).alias("direction"),
    )


def detect_anomalies(scored: DataFrame, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Every day with a residual, flagged where it is extreme against the series' previous residuals."""
    flagged = with_anomalies(scored.where(F.col("residual").isNotNull()), window, threshold)
    return flagged.select(*SERIES_DAY, "residual", "z", "is_anomaly", "direction")


def baseline_forecast_error(scored: DataFrame) -> DataFrame:
    """Per-series error of the trailing-mean baseline: n, MAE, bias and WAPE."""
    rows = scored.where(F.col("forecast").isNotNull() & F.col("qty").isNotNull())
    abs_qty = F.sum(F.abs("qty"))
    return rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("residual")).alias("mae"),
        F.avg("residual").alias("bias"),
        F.when(abs_qty != 0, F.sum(F.abs("residual")) / abs_qty).alias("wape"),
    )


def stored_forecast_error(forecasts: DataFrame, daily: DataFrame, as_of) -> DataFrame:
    """Error of stored next-day forecasts per series and method, for days up to ``as_of``.

    Of each series-day counts the last forecast made before the day began (ties:
    the greatest value, then method). A day without sales had none; a day whose
    quantity is unknown is left out. Methods are ``MODEL`` and
    ``TRAILING_MEAN``, whatever their case and blanks; anything else is null.
    """
    name = F.translate(F.trim("method"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    made = forecasts.where(
        F.col("forecast").isNotNull()
        & (F.col("d") <= F.lit(as_of).cast("date"))
        & (F.col("created_at") < F.col("d").cast("timestamp_ntz"))
    )
    counted = made.groupBy(*SERIES_DAY).agg(
        F.max(F.struct("created_at", "forecast", F.when(name.isin("MODEL", "TRAILING_MEAN"), name).alias("method"))).alias("_f")
    )
    actual = daily.select(*SERIES_DAY, "qty", F.lit(True).alias("_sold"))
    rows = (
        counted.join(actual, list(SERIES_DAY), "left")
        .withColumn("actual", F.when(F.col("_sold").isNull(), F.lit(0)).otherwise(F.col("qty")))
        .where(F.col("actual").isNotNull())
        .select(*SERIES, "_f.method", "actual", (F.col("actual") - F.col("_f.forecast")).alias("residual"))
    )
    missed, sold = F.sum(F.abs("residual")).cast("double"), F.sum(F.abs("actual")).cast("double")
    return rows.groupBy(*SERIES, "method").agg(
        F.count("*").alias("n"),
        (missed / F.count("*")).alias("mae"),
        (F.sum("residual").cast("double") / F.count("*")).alias("bias"),
        F.when(sold != 0, missed / sold).alias("wape"),
    )


def recursive_forecast(daily: DataFrame, horizon: int = 14, lookback: int = 7) -> DataFrame:
    """A ``horizon``-day demand path per series from a recursive trailing mean.

    Each step forecasts the mean of the last ``lookback`` values, actual or
    forecast, and appends it. Only the last ``lookback`` actual values of each
    series are needed; they are selected with a per-series top-k (Spark limits
    each window group before the shuffle) and the recursion runs as an array
    fold, all inside the JVM.
    """
    known = daily.where(
        F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("d").isNotNull() & F.col("qty").isNotNull()
    )
    recent = known.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("d").desc()))
    ).where(F.col("_rn") <= lookback)
    seeds = recent.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct("d", F.col("qty").cast("double").alias("q")))).alias("_pts"),
        F.max("d").alias("_last"),
    )

    def step(acc: Column, _h: Column) -> Column:
        n = F.size(acc)
        tail = F.slice(acc, F.greatest(n - (lookback - 1), F.lit(1)), lookback)
        mean = F.aggregate(tail, F.lit(0.0), lambda s, x: s + x) / F.size(tail)
        return F.concat(acc, F.array(mean))

    values = F.transform("_pts", lambda p: p["q"])
    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), values, step)
    ahead = F.slice(path, F.size("_pts") + 1, horizon)
    return seeds.select(*SERIES, "_last", F.posexplode(ahead).alias("_pos", "forecast")).select(
        *SERIES,
        (F.col("_pos") + 1).cast("int").alias("h"),
        F.date_add("_last", (F.col("_pos") + 1).cast("int")).alias("d"),
        "forecast",
    )


def expected_demand(daily: DataFrame, promos: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """Expected daily units per series for the days ``start`` .. ``end``.

    base is the series' mean daily quantity, rounded half up to 6 decimals;
    expected = max(0, floor(base x weekday boost x lift)), computed exactly in
    decimals. Boost is 1.1 on Saturday and 1.2 on Sunday; each covering
    promotion gives its own row with its lift (1 when unknown), and a day with no
    promotion one row with lift 1.
    """
    stats = (
        daily.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
        .groupBy(*SERIES)
        .agg(F.sum("qty").alias("_s"), F.count("qty").alias("_c"))
        .where(F.col("_c") > 0)
    )
    # Divide at scale 18: for fewer than a million days no intermediate rounding can
    # move the result across a half unit of the 6th decimal.
    mean = F.col("_s").cast("decimal(38,18)") / F.col("_c").cast("decimal(20,0)")
    base = stats.select(*SERIES, F.round(mean, 6).cast("decimal(24,6)").alias("base"))
    cal = F.broadcast(calendar.select("d", "dow"))
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    grid = base.select("*", F.explode(days).alias("d")).join(cal, "d", "inner")
    covering = stock.promo_days(promos, calendar).select(*SERIES_DAY, "lift_factor", F.lit(True).alias("_p"))
    rows = grid.join(covering, list(SERIES_DAY), "left")
    one = F.lit(1).cast("decimal(6,3)")
    lift = F.when(F.col("_p").isNull() | F.col("lift_factor").isNull(), one).otherwise(F.col("lift_factor"))
    boost = F.when(F.col("dow") == 6, F.lit(1.1).cast("decimal(2,1)")).when(
        F.col("dow") == 7, F.lit(1.2).cast("decimal(2,1)")
    ).otherwise(F.lit(1.0).cast("decimal(2,1)"))
    expected = F.greatest(F.lit(0).cast("bigint"), F.floor(F.col("base") * boost * lift).cast("bigint"))
    return rows.select(*SERIES_DAY, lift.alias("lift"), expected.alias("expected"))


def lost_sales_estimate(inventory: DataFrame, daily: DataFrame, skus: DataFrame, lookback: int = 7) -> DataFrame:
    """Units and revenue lost on stockout days.

    expected is the mean of the non-null quantities of the series' last
    ``lookback`` daily rows dated before the stockout day. Each daily row carries
    the mean of itself and the rows before it; a stockout day takes that value
    from the last daily row before it, found with a running ``last`` over the
    series' daily rows and stockout days merged in date order (an as-of join
    without pairs).
    """
    rows = daily.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("d").isNotNull())
    w = _series_window()
    trailing = F.avg(F.col("qty").cast("double")).over(w.rowsBetween(-(lookback - 1), 0))
    sales_rows = rows.select(
        *SERIES_DAY,
        # Wrapped in a struct so a daily row whose mean is null still hides older rows.
        F.struct(trailing.alias("m")).alias("_mean"),
        F.lit(1).alias("_kind"),
    )
    outs = stock.stockout_days(inventory).select(
        *SERIES_DAY, F.lit(None).cast("struct<m:double>").alias("_mean"), F.lit(0).alias("_kind")
    )
    merged = sales_rows.unionByName(outs)
    asof = Window.partitionBy(*SERIES).orderBy("d", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.withColumn("expected", F.last("_mean", ignorenulls=True).over(asof)["m"]).where(
        F.col("_kind") == 0
    )
    found = carried.where(F.col("expected").isNotNull()).select(*SERIES_DAY, "expected")
    actual = daily.select(*SERIES_DAY, F.col("qty").cast("double").alias("_actual"))
    priced = skus.select("sku_id", F.col("unit_price").cast("double").alias("_price"))
    joined = found.join(actual, list(SERIES_DAY), "left").join(priced, "sku_id", "left")
    lost = F.greatest(F.lit(0.0), F.col("expected") - F.col("actual"))
    return joined.select(*SERIES_DAY, "expected", F.coalesce("_actual", F.lit(0.0)).alias("actual"), "_price").select(
        *SERIES_DAY, "expected", "actual", lost.alias("lost_units"), (lost * F.col("_price")).alias("lost_revenue")
    )
