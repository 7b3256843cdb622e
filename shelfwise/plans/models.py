"""Nightly training, the model registry and daily inference.

The training run fits every eligible series in one Spark job, writes the fitted
results once (so later steps never refit), merges the saved models into the
model store (one artifact per series named ``<store_id>__<sku_id>``, replacing
the old one) and upserts the registry. Inference reads the newest model store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES
from shelfwise.operators import features, sales, stock, training
from shelfwise.plans.common import ACTIVITY_END, NIGHTLY_RUN_AT, stored, tables
from shelfwise.plans.derived import ELIGIBLE_SERIES_SQL
from shelfwise.session import ship_package
from shelfwise.sources.versioned import publish_and_read


def _features(t) -> DataFrame:
    daily = sales.daily_sales(t.pos_lines)
    position = stock.inventory_position(t.inventory, t.promos, t.calendar)
    return features.demand_features(daily, t.calendar, position)


def current_registry(spark: SparkSession, root: str) -> DataFrame:
    """The newest written-back registry, or the loaded one before any run."""
    table = stored(spark, root, "model_registry")
    found = table.latest()
    return table.read(found[0]) if found else tables(spark, root).model_registry


def run_training(
    spark: SparkSession,
    root: str,
    min_history: int = 30,
    run_at: str = NIGHTLY_RUN_AT,
    fail_series=(),
    params: dict | None = None,
) -> DataFrame:
    """Train, store models, upsert the registry; returns the stored per-series results."""
    ship_package(spark)
    t = tables(spark, root)
    summary = {"run_at": run_at, "min_history": min_history}
    # The matrix is written first: it cuts the lineage before the long CPU-bound
    # fit (a lost executor refits from the stored matrix, not from raw lines) and
    # keeps the fit's explicit partitioning by series from being folded into the
    # feature window's shuffle.
    frame = publish_and_read(
        stored(spark, root, "training_frame"), features.training_frame(_features(t), min_history=min_history), meta=summary
    )
    fitted = training.fit_per_series(spark, frame, params=params, fail_series=fail_series)
    results = publish_and_read(stored(spark, root, "training_results"), fitted, meta=summary)

    models = stored(spark, root, "demand_models")
    found = models.latest()
    previous = models.read(found[0]) if found else None
    models.publish(training.merge_models(previous, results, run_at), meta=summary)

    saved = results.where(F.col("status") == "saved")
    registry = training.upsert_registry(current_registry(spark, root), saved, run_at)
    stored(spark, root, "model_registry").publish(registry, meta=summary)
    return results


def training_summary(results: DataFrame) -> DataFrame:
    """Saved and failed fits of a run; skipped series count as neither."""
    return results.agg(
        F.count_if(F.col("status") == "saved").alias("saved"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )


def training_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Saved and error counts of the latest training run (training first if none has run)."""
    table = stored(spark, root, "training_results")
    found = table.latest()
    results = table.read(found[0]) if found else run_training(spark, root)
    return training_summary(results)


def train_demand_models(spark: SparkSession, root: str, min_history: int = 30) -> DataFrame:
    """Nightly training: one boosted-tree demand model per eligible series."""
    return run_training(spark, root, min_history).select(*SERIES, "n", "status", "error")


def upsert_model_registry(spark: SparkSession, root: str, min_history: int = 30, run_at: str = NIGHTLY_RUN_AT) -> DataFrame:
    """Merge every eligible series into the model registry as saved at ``run_at`` and write it back."""
    t = tables(spark, root)
    eligible = features.eligible_series(_features(t), min_history)
    registry = training.upsert_registry(current_registry(spark, root), eligible, run_at)
    return publish_and_read(stored(spark, root, "model_registry"), registry)


UPSERT_MODEL_REGISTRY_SQL = f"""
with e as ({ELIGIBLE_SERIES_SQL}),
m as (select coalesce(r.store_id, e.store_id) as store_id, coalesce(r.sku_id, e.sku_id) as sku_id,
             r.model_uri, r.created_at, r.updated_at, e.store_id is not null as saved
      from model_registry r full join e on r.store_id = e.store_id and r.sku_id = e.sku_id)
select store_id, sku_id,
       case when saved then 'models/demand/' || store_id || '__' || sku_id || '.pkl' else model_uri end as model_uri,
       case when saved then coalesce(created_at, timestamp '2025-07-01 02:00:00') else created_at end as created_at,
       case when saved then timestamp '2025-07-01 02:00:00' else updated_at end as updated_at
from m
"""


def stale_models_report(spark: SparkSession, root: str, as_of: str = NIGHTLY_RUN_AT, min_history: int = 30, max_age_days: int = 30) -> DataFrame:
    """Registered models that are older than ``max_age_days`` or whose series is no longer eligible."""
    t = tables(spark, root)
    eligible = features.eligible_series(_features(t), min_history).select(*SERIES, F.lit(True).alias("_ok"))
    now = F.lit(as_of).cast("timestamp_ntz")
    age_s = F.timestamp_diff("SECOND", F.col("updated_at"), now)
    rows = t.model_registry.join(eligible, list(SERIES), "left")
    reasons = F.array(
        F.when(F.col("_ok").isNull(), F.lit("not_eligible")),
        F.when(F.col("updated_at") < now - F.expr(f"INTERVAL {max_age_days} DAYS"), F.lit("stale")),
    )
    return rows.select(
        *SERIES,
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        F.floor(age_s / F.lit(86400)).cast("bigint").alias("days_since_update"),
    )


STALE_MODELS_REPORT_SQL = f"""
with e as ({ELIGIBLE_SERIES_SQL}),
r as (select m.*, e.store_id is not null as ok,
             floor((epoch(timestamp '2025-07-01 02:00:00') - epoch(m.updated_at)) / 86400)::bigint as days_since_update
      from model_registry m left join e on e.store_id = m.store_id and e.sku_id = m.sku_id)
select store_id, sku_id, 'not_eligible' as reason, days_since_update from r where not ok
union all
select store_id, sku_id, 'stale', days_since_update from r
where updated_at < timestamp '2025-07-01 02:00:00' - interval 30 day
"""


def model_backtest(spark: SparkSession, root: str, as_of: str = ACTIVITY_END, holdout_days: int = 28, min_history: int = 30) -> DataFrame:
    """Held-out accuracy of the per-series model against the trailing-mean baseline.

    Features exclude the current day from the trailing mean, so nothing of a
    held-out day leaks into its inputs. Each eligible series is fitted on its
    rows before the last ``holdout_days`` days up to ``as_of`` and scored on
    those days; ``model_mae`` below ``baseline_mae`` means the model beats the
    trailing mean. The matrix is written first, as for the nightly training.
    """
    t = tables(spark, root)
    daily = sales.daily_sales(t.pos_lines)
    position = stock.inventory_position(t.inventory, t.promos, t.calendar)
    feats = features.demand_features(daily, t.calendar, position, include_current=False)
    cutoff = (dt.date.fromisoformat(as_of) - dt.timedelta(days=holdout_days - 1)).isoformat()
    frame = features.training_frame(feats.where(F.col("d") <= F.lit(as_of).cast("date")), min_history=min_history)
    stored_frame = publish_and_read(stored(spark, root, "backtest_frame"), frame, meta={"cutoff": cutoff})
    return training.backtest_per_series(spark, stored_frame, cutoff)


def latest_models(spark: SparkSession, root: str) -> DataFrame:
    """The newest model store, training one first if none exists yet."""
    models = stored(spark, root, "demand_models")
    found = models.latest()
    if found is None:
        run_training(spark, root)
        found = models.latest()
    return models.read(found[0])


def forecast_next_day(spark: SparkSession, root: str, as_of: str = ACTIVITY_END, lookback: int = 7) -> DataFrame:
    """One-step-ahead demand for the day after ``as_of`` per series; later sales are not looked at.

    Inputs for the new day follow the feature table's row logic: lag 1 is the
    latest feature row's quantity and lag 7 the seventh latest. The models learn
    from a trailing mean over the day itself and the six rows before it; the day
    is not known yet, so the mean of the latest seven rows stands in for it. Weekday
    and holiday come from the calendar, the promotion flag from promotions
    covering the day. Series with a stored model use it; the others fall back
    to the trailing mean. Forecasts are floored at 0.
    """
    ship_package(spark)
    t = tables(spark, root)
    target = F.date_add(F.lit(as_of).cast("date"), 1)
    known = F.col("store_id").isNotNull() & F.col("sku_id").isNotNull() & (F.col("d") <= F.lit(as_of).cast("date"))
    feats = _features(t).where(known)
    recent = feats.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("d").desc()))
    ).where(F.col("_rn") <= lookback)
    last = recent.groupBy(*SERIES).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("qty"))).cast("double").alias("x1"),
        F.max(F.when(F.col("_rn") == 7, F.col("qty"))).cast("double").alias("x2"),
        F.avg(F.col("qty").cast("double")).alias("mean"),
        F.sum(F.when(F.col("_rn") < lookback, F.col("qty").cast("double"))).alias("_sum"),
        F.count_if(F.col("_rn") < lookback).alias("_days"),
    ).withColumn("x3", (F.col("_sum") + F.col("mean")) / (F.col("_days") + 1))
    cal = F.broadcast(t.calendar.select("d", "dow", "is_holiday"))
    promo = stock.promo_days(t.promos, t.calendar).select(*SERIES, "d").distinct().withColumn("_promo", F.lit(True))
    rows = (
        last.withColumn("d", target)
        .join(cal, "d", "left")
        .join(promo, [*SERIES, "d"], "left")
        .join(latest_models(spark, root).select(*SERIES, "model"), list(SERIES), "left")
    )
    xs = [
        F.coalesce(F.col("x1"), F.lit(0.0)),
        F.coalesce(F.col("x2"), F.lit(0.0)),
        F.coalesce(F.col("x3"), F.lit(0.0)),
        F.coalesce(F.col("dow").cast("double"), F.lit(0.0)),
        F.coalesce(F.col("is_holiday").cast("double"), F.lit(0.0)),
        F.when(F.col("_promo").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)),
    ]
    predicted = F.when(F.col("model").isNotNull(), training.predict_model(F.col("model"), *xs))
    has_model = F.col("model").isNotNull()
    raw = F.when(has_model, predicted).otherwise(F.col("mean"))
    return rows.select(
        "d", *SERIES,
        F.greatest(raw, F.lit(0.0)).alias("forecast"),
        F.when(has_model, F.lit("model")).otherwise(F.lit("trailing_mean")).alias("method"),
    )
