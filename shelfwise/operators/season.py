"""Seasonal demand: one regression per series on season, weekday, holidays and promotions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY
from shelfwise.operators import stock

HORIZON = 28
BASELINE_DAYS = 28
# Weight of the squared regression weights beside the squared errors.
PENALTY = 1.0
# The constant, the yearly wave, seven weekdays and the holiday; the promotion lift comes on top.
_SHARED = 11


def _day_inputs(day: dt.date, dow: int, holiday: bool, first: dt.date) -> list[float]:
    angle = 2 * math.pi * (day - first).days / 365.25
    return [1.0, math.sin(angle), math.cos(angle), *(float(dow == k) for k in range(1, 8)), float(bool(holiday))]


def _calendar_inputs(spark: SparkSession, calendar: DataFrame, first, run_days: list) -> DataFrame:
    """``run_day, d, u0 .. u10``: the inputs all series share, for every day of a run's history and horizon.

    They are turned so that their products over the history, with the penalty,
    are the unit matrix. Regressions on them then need sums of products only,
    and no equations are left to solve per series. The calendar has a fixed
    size, so this is worked out at the driver.
    """
    days = sorted((r.d, r.dow, r.is_holiday) for r in calendar.select("d", "dow", "is_holiday").collect())
    first, rows = dt.date.fromisoformat(str(first)), []
    for run in (dt.date.fromisoformat(str(r)) for r in run_days):
        near = [r for r in days if first <= r[0] <= run + dt.timedelta(days=HORIZON)]
        inputs = np.array([_day_inputs(*r, first) for r in near]).reshape(-1, _SHARED)
        past = inputs[[r[0] <= run for r in near]]
        products = past.T @ past + np.diag([0.0] + [PENALTY] * (_SHARED - 1))
        turned = np.linalg.solve(np.linalg.cholesky(products), inputs.T).T
        rows += [(run, r[0], *map(float, u)) for r, u in zip(near, turned, strict=True)]
    return spark.createDataFrame(rows, "run_day date, d date, " + ", ".join(f"u{k} double" for k in range(_SHARED)))


def _dot(left: list[Column], right: list[Column]) -> Column:
    total = left[0] * right[0]
    for a, b in zip(left[1:], right[1:], strict=True):
        total = total + a * b
    return total


def seasonal_forecast(
    daily: DataFrame, series: DataFrame, promos: DataFrame, calendar: DataFrame, first, last, run_days: list
) -> DataFrame:
    """Daily demand of each of ``series`` for the four weeks after each run day, next to the trailing mean.

    Each run fits demand since ``first`` by least squares with a small charge on
    the weights (ridge regression), knowing no sales after its own day. Days
    without sales, or with unknown ones, count 0. ``actual`` is what sold on the
    day, null after ``last`` and where it is unknown.

    Days on which a series neither sold nor was promoted add nothing to its sums
    of products, so no grid of days is built: sales and promotions meet once per
    series-day, and one aggregation holds each series' whole regression.
    """
    spark = daily.sparkSession
    inputs = _calendar_inputs(spark, calendar, first, run_days)
    lifts = stock.promo_days(promos, calendar).groupBy(*SERIES_DAY).agg((F.max("lift_factor") - 1).cast("double").alias("lift"))
    known = daily.where(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
    sold = known.select(*SERIES_DAY, F.struct("qty").alias("sold"))
    met = (
        sold.join(lifts, list(SERIES_DAY), "full")
        .join(F.broadcast(inputs), "d")
        .withColumn("lift", F.coalesce("lift", F.lit(0.0)))
        .withColumn("y", F.coalesce(F.col("sold.qty").cast("double"), F.lit(0.0)))
    )
    past = F.col("d") <= F.col("run_day")
    recent = past & (F.col("d") > F.date_sub("run_day", BASELINE_DAYS))
    shared = [f"u{k}" for k in range(_SHARED)]

    def total(value: Column, when: Column = past) -> Column:
        return F.sum(F.when(when, value))

    sums = met.groupBy("run_day", *SERIES).agg(
        *(total(F.col(u) * F.col("y")).alias(f"y_{u}") for u in shared),
        *(total(F.col(u) * F.col("lift")).alias(f"lift_{u}") for u in shared),
        total(F.col("lift") * F.col("y")).alias("lift_y"),
        total(F.col("lift") * F.col("lift")).alias("lift_lift"),
        total(F.col("y"), recent).alias("recent"),
        F.map_from_entries(F.collect_list(F.when(~past, F.struct("d", F.struct("lift", "sold"))))).alias("ahead"),
    )
    runs = F.array(*(F.lit(str(r)).cast("date") for r in run_days))
    every = series.select(*SERIES, F.explode(runs).alias("run_day")).join(sums, ["run_day", *SERIES], "left")
    numbers = [c for c in sums.columns if c not in ("run_day", *SERIES, "ahead")]
    ys, ls = ([F.col(f"{name}_{u}") for u in shared] for name in ("y", "lift"))
    # With the shared inputs solved for, one equation is left for the weight of the lift.
    weight = (F.col("lift_y") - _dot(ls, ys)) / (F.col("lift_lift") + PENALTY - _dot(ls, ls))
    fitted = every.fillna(0.0, numbers).withColumn("weight", weight)
    asked = F.broadcast(inputs.where(~past))
    day = F.col("ahead")[F.col("d")]
    us = [F.col(u) for u in shared]
    demand = _dot(us, ys) + F.col("weight") * (F.coalesce(day["lift"], F.lit(0.0)) - _dot(us, ls))
    actual = F.when(day["sold"].isNull(), F.lit(0)).otherwise(day["sold"]["qty"])
    return fitted.join(asked, "run_day").select(
        "run_day",
        *SERIES,
        "d",
        F.greatest(demand, F.lit(0.0)).alias("forecast"),
        F.greatest(F.col("recent") / BASELINE_DAYS, F.lit(0.0)).alias("baseline"),
        F.when(F.col("d") <= F.lit(last).cast("date"), actual).cast("decimal(22,3)").alias("actual"),
    )
