"""Jobs around the chain-wide demand model: training, proof on held-out days and stored daily forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import SERIES
from shelfwise.operators import chain, sales
from shelfwise.plans.common import ACTIVITY_END, stored, tables
from shelfwise.sources.tables import SCHEMAS
from shelfwise.sources.versioned import VersionedTable, new_version, publish_and_read, workspace

# The newest days are held out of the fit, to choose between the model and the trailing mean.
HELD_OUT_DAYS = 28
FIRST_HELD_OUT = "2025-06-03"
RUN_AT = "2025-06-30 23:55:00"


def _inputs(t, before: str, asked: DataFrame | None = None) -> DataFrame:
    """Model inputs from the sales dated before ``before`` alone."""
    lines = t.pos_lines.where(F.col("txn_ts") < F.lit(before).cast("date").cast("timestamp_ntz"))
    return chain.demand_inputs(sales.daily_sales(lines), t.inventory, t.promos, t.calendar, asked)


def _day(text: str, days: int = 0) -> str:
    return (dt.date.fromisoformat(text) + dt.timedelta(days=days)).isoformat()


def _kept_inputs(spark: SparkSession, root: str, last: str, asked: DataFrame | None = None) -> DataFrame:
    """Model inputs from the sales up to the day ``last``, written once for the fit, its proof and the forecasts.

    An input row knows only what came before its day, so it is the same whatever later sales are read with it.
    """
    return publish_and_read(stored(spark, root, f"chain_inputs/{last}"), _inputs(tables(spark, root), _day(last, 1), asked))


def trained_model(spark: SparkSession, root: str, before: str, inputs: DataFrame | None = None) -> PipelineModel:
    """The stored model of all sales dated before ``before``; it is fitted and stored first if there is none.

    ``inputs`` are model inputs worked out before; those from ``before`` on are not learned from. The training rows are written in a fixed order before the fit, which reads
    them once for each level of its trees.
    """
    models = stored(spark, root, f"chain_models/{before}")
    found = models.latest()
    if found is None:
        inputs = _inputs(tables(spark, root), before) if inputs is None else inputs
        rows = inputs.where(F.col("qty").isNotNull() & (F.col("d") < F.lit(before).cast("date")))
        frame = stored(spark, root, f"chain_frame/{before}")
        ordered = rows.repartition(*SERIES).sortWithinPartitions(*SERIES, "d")
        kept = publish_and_read(frame, ordered)
        path = workspace(spark, root, "chain", new_version())
        chain.fit_chain_model(kept).save(path)
        # Recorded last: a run that fails before leaves no model behind.
        models.publish(spark.createDataFrame([(before, path)], "before string, path string"), meta={"path": path})
        found = models.latest()
    return PipelineModel.load(found[1]["path"])


def held_out_forecasts(spark: SparkSession, root: str, first: str, inputs: DataFrame) -> DataFrame:
    """One-day-ahead forecasts for all sales days in ``inputs`` from ``first`` on, by a model that knows no sales from ``first`` on."""
    model = trained_model(spark, root, first, inputs)
    return chain.chain_forecasts(model, inputs.where(F.col("qty").isNotNull() & (F.col("d") >= F.lit(first).cast("date"))))


def chain_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Train one model for the whole chain and hold it against the trailing mean on the four weeks it has not seen."""
    inputs = _kept_inputs(spark, root, ACTIVITY_END)
    return held_out_forecasts(spark, root, FIRST_HELD_OUT, inputs).select("d", *SERIES, "qty", "baseline", "forecast")


def next_day_forecasts(spark: SparkSession, root: str, run_at: str) -> DataFrame:
    """Forecasts for the day after ``run_at`` in the form of the stored forecasts table.

    Every series is forecast whose last seven sales rows hold a quantity. The
    stored model serves a series only where it beat the trailing mean on the
    held-out days; the others get the mean of those rows.
    """
    t = tables(spark, root)
    today = run_at[:10]
    target = F.date_add(F.lit(today).cast("date"), 1)
    first = _day(today, 1 - HELD_OUT_DAYS)
    lines = t.pos_lines.where(F.col("txn_ts") < target.cast("timestamp_ntz"))
    daily = sales.daily_sales(lines).join(F.broadcast(t.calendar.select("d")), "d", "left_semi")
    means = sales.trailing_means(daily, rows=7)
    asked = means.select(target.alias("d"), *SERIES)
    inputs = _kept_inputs(spark, root, today, asked)
    held_out = chain.compare_by_series(held_out_forecasts(spark, root, first, inputs))
    wins = held_out.where("model_mae < baseline_mae").select(*SERIES, F.lit(True).alias("wins"))
    predicted = chain.chain_forecasts(trained_model(spark, root, first, inputs), inputs.where("asked")).select(*SERIES, "forecast")
    rows = means.join(wins, list(SERIES), "left").join(predicted, list(SERIES), "left")
    by_model = F.col("wins") & F.col("forecast").isNotNull()
    return rows.select(
        target.alias("d"),
        *SERIES,
        F.when(by_model, "MODEL").otherwise("TRAILING_MEAN").alias("method"),
        F.when(by_model, F.round(F.col("forecast").cast("decimal(30,9)"), 3)).otherwise(F.col("mean")).cast("decimal(22,3)").alias("forecast"),
        F.lit(run_at).cast("timestamp_ntz").alias("created_at"),
    )


def add_forecasts(table: VersionedTable, earlier: DataFrame, new: DataFrame, run_at: str) -> DataFrame:
    """Add the forecasts of a run to the stored ones; returns the whole table as stored.

    The table is laid out by the day a run was made. Only that day's part is
    written, with whatever other runs left there; all others stay as they are.
    ``earlier`` fills the table when nothing is stored yet. A run that is
    repeated replaces its own rows, so it changes nothing.
    """
    schema, day = SCHEMAS["forecasts"], run_at[:10]
    part = F.coalesce(F.col("created_at").cast("date").cast("string"), F.lit("none")).alias("made_on")
    if table.latest() is None:
        table.publish_parts(earlier.select("*", part), "made_on", None)
    previous = table.latest()[0]
    others = table.read_parts(previous, [day], schema).where(~F.col("created_at").eqNullSafe(F.lit(run_at).cast("timestamp_ntz")))
    version = table.publish_parts(others.unionByName(new).select("*", part), "made_on", [day], previous=previous, meta={"run_at": run_at})
    return table.read(version, schema=T.StructType(schema.fields))


def store_forecasts(spark: SparkSession, root: str, run_at: str = RUN_AT) -> DataFrame:
    """Forecast the next day for every series and add the results to the stored forecasts."""
    table = stored(spark, root, "forecasts")
    return add_forecasts(table, tables(spark, root).forecasts, next_day_forecasts(spark, root, run_at), run_at)
