"""One demand model for all series of the chain: its inputs, its fit and its forecasts.

Demand is modelled relative to each series' own recent level, so a single model
serves large and small series alike, also those with little or no history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY
from shelfwise.operators import stock

# Model inputs; ``*_share`` are relative to the series' level.
INPUTS = (
    "week_share", "quarter_share", "weekday_share", "last_share", "dow", "month", "holiday", "lift", "promotions", "cover_days", "log_level",
)
# Least level of a series, in units a day, and the range of relative demand the model sees.
LEAST_LEVEL = 0.1
MOST_SHARE = 10.0


def _earlier_means(daily: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Mean quantity per series row of all stores on the last 28 sales days before each day, for each value of ``keys``."""
    by_day = daily.groupBy(*keys, "d").agg(F.sum("units").alias("units"), F.count("units").alias("rows"))
    before = Window.partitionBy(*keys).orderBy("d").rowsBetween(-28, -1)
    return by_day.select(*keys, "d", (F.sum("units").over(before) / F.nullif(F.sum("rows").over(before), F.lit(0))).alias(name))


def demand_inputs(
    daily: DataFrame, inventory: DataFrame, promos: DataFrame, calendar: DataFrame, asked: DataFrame | None = None
) -> DataFrame:
    """Model inputs for every daily-sales row with known ids on a calendar day, and for the series-days in ``asked``.

    Returns ``d, store_id, sku_id, qty`` (double, null for asked days),
    ``baseline`` (the trailing mean of the up to seven rows before, at least 0),
    ``level`` and the model inputs. Nothing sold on a day or later enters its
    inputs: they come from earlier rows and the evening stock before, from the
    promotions and from the calendar. Earlier quantities are divided by their
    day's promotion lift first. A series without earlier sales takes the mean
    of its SKU in all stores as its level, or that of the whole chain.
    """
    named = F.col("store_id").isNotNull() & F.col("sku_id").isNotNull()
    rows = daily.where(named).select(*SERIES_DAY, F.col("qty").cast("double").alias("qty"), F.lit(False).alias("asked"))
    if asked is not None:
        rows = rows.unionByName(asked.select(*SERIES_DAY, F.lit(None).cast("double").alias("qty"), F.lit(True).alias("asked")))
    days = F.broadcast(calendar.select("d", "dow", "month", F.col("is_holiday").cast("int").alias("holiday")))
    covering = stock.promo_days(promos, calendar).groupBy(*SERIES_DAY).agg(
        F.greatest(F.max(F.col("lift_factor").cast("double")), F.lit(1.0)).alias("lift"), F.count("*").alias("promotions")
    )
    evening = stock.day_snapshot(inventory).select(F.date_add("d", 1).alias("d"), *SERIES, F.col("on_hand").cast("double").alias("on_hand"))
    rows = (
        rows.join(days, "d")
        .join(covering, list(SERIES_DAY), "left")
        .join(evening, list(SERIES_DAY), "left")
        .withColumn("lift", F.coalesce("lift", F.lit(1.0)))
        .withColumn("promotions", F.coalesce("promotions", F.lit(0)))
        .withColumn("units", F.col("qty") / F.col("lift"))
    )
    # Asked rows come last on their day and hold no quantity, so they change no other row.
    series = Window.partitionBy(*SERIES).orderBy("d", "asked")
    weekday = Window.partitionBy(*SERIES, "dow").orderBy("d", "asked")

    def mean(column: str, window, n: int) -> Column:
        return F.avg(column).over(window.rowsBetween(-n, -1))

    rows = rows.select(
        "*",
        F.greatest(mean("qty", series, 7), F.lit(0.0)).alias("trailing"),
        F.when(mean("qty", series, 7).isNotNull(), True).alias("known"),
        mean("units", series, 7).alias("week"),
        mean("units", series, 28).alias("month_mean"),
        mean("units", series, 90).alias("quarter"),
        mean("units", weekday, 6).alias("weekday"),
        F.lag("units", 1).over(series).alias("last"),
    )
    alike = _earlier_means(rows, ["sku_id"], "sku_mean")
    chain = _earlier_means(rows, [], "chain_mean")
    rows = rows.join(alike, ["sku_id", "d"], "left").join(F.broadcast(chain), "d", "left")
    level = F.coalesce("month_mean", "quarter", "sku_mean", "chain_mean", F.lit(0.0))

    def share(column: str) -> Column:
        return F.least(F.greatest(F.coalesce(F.col(column) / F.col("level"), F.lit(1.0)), F.lit(0.0)), F.lit(MOST_SHARE))

    return rows.withColumn("level", F.greatest(level, F.lit(LEAST_LEVEL))).select(
        *SERIES_DAY,
        "qty",
        "asked",
        F.when(F.col("known"), F.col("trailing")).alias("baseline"),
        "level",
        share("week").alias("week_share"),
        share("quarter").alias("quarter_share"),
        share("weekday").alias("weekday_share"),
        share("last").alias("last_share"),
        "dow", "month", "holiday", "lift", "promotions",
        F.least(F.greatest(F.coalesce(F.col("on_hand") / F.col("level"), F.lit(30.0)), F.lit(0.0)), F.lit(60.0)).alias("cover_days"),
        F.log("level").alias("log_level"),
    )


def fit_chain_model(inputs: DataFrame, trees: int = 20, depth: int = 5, rate: float = 0.2, leaf_rows: int = 50) -> PipelineModel:
    """Boosted trees over the rows of all series with a quantity.

    Spark sums the statistics of every possible split across the cluster, so
    no series or store is ever gathered in one place. The fit minimises the
    absolute error in units: relative errors weigh as much as their series' level.
    """
    share = F.least(F.greatest(F.col("qty") / F.col("level"), F.lit(0.0)), F.lit(MOST_SHARE))
    rows = inputs.where(F.col("qty").isNotNull() & ~F.isnan("qty")).withColumn("share", share)
    stages = [
        VectorAssembler(inputCols=list(INPUTS), outputCol="inputs"),
        GBTRegressor(
            featuresCol="inputs", labelCol="share", weightCol="level", predictionCol="predicted",
            lossType="absolute", maxIter=trees, maxDepth=depth, stepSize=rate, minInstancesPerNode=leaf_rows, seed=1,
        ),
    ]
    return Pipeline(stages=stages).fit(rows)


def chain_forecasts(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """``inputs`` with ``forecast`` in units, never null or negative and rounded to six decimals."""
    units = F.round(F.greatest(F.col("predicted") * F.col("level"), F.lit(0.0)), 6)
    return model.transform(inputs).withColumn("forecast", units).drop("inputs", "predicted")


def compare_by_series(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the trailing mean for each series with both: ``days, model_mae, baseline_mae``."""
    scored = forecasts.where("qty is not null and baseline is not null")
    return scored.groupBy(*SERIES).agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.col("qty") - F.col("forecast"))).alias("model_mae"),
        F.avg(F.abs(F.col("qty") - F.col("baseline"))).alias("baseline_mae"),
    )
