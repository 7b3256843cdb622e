"""Per-series demand models on Spark: parallel training, registry upsert and inference.

Training is one job: the training matrix is hash-partitioned by series with an
explicit partition count (so adaptive execution cannot fold the CPU-heavy fits
onto a few cores), Python workers fit each series on its own rows, many side by
side, and the fitted models come back as binary columns. A failing
series is reported with its error and does not stop the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import SERIES
from shelfwise.operators import boosting
from shelfwise.session import ship_package

INPUTS = ("x1", "x2", "x3", "x4", "x5", "x6")

FIT_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("model", T.BinaryType()),
    ]
)

# Boosting settings of the nightly trainer.
DEFAULT_PARAMS = {"n_trees": 200, "max_depth": 6, "learning_rate": 0.1}


def model_name(store_id: Column, sku_id: Column) -> Column:
    """Artifact name of a series' model: ``<store_id>__<sku_id>``."""
    return F.concat(store_id, F.lit("__"), sku_id)


def model_uri(store_id: Column, sku_id: Column, prefix: str = "models/demand/") -> Column:
    return F.concat(F.lit(prefix), model_name(store_id, sku_id), F.lit(".pkl"))


def _series_in_batches(batches):
    """Lists of whole series, each sorted so that its fit does not depend on the order rows arrive in.

    ``batches`` are rows sorted by series. A list holds the series that end in
    one batch, so a task's memory does not grow with the number of its series.
    """
    held: list[pd.DataFrame] = []

    def key(rows: pd.DataFrame, i: int) -> tuple:
        return tuple(rows[c].iloc[i] for c in SERIES)

    def split(rows: pd.DataFrame) -> list[pd.DataFrame]:
        return [one.sort_values(["d", "y", *INPUTS], kind="mergesort") for _, one in rows.groupby(list(SERIES), sort=False, dropna=False)]

    for rows in batches:
        if rows.empty:
            continue
        held.append(rows)
        if key(rows, -1) != key(held[0], 0):
            whole = split(pd.concat(held, ignore_index=True))
            held = [whole.pop()]
            yield whole
    if held:
        yield split(pd.concat(held, ignore_index=True))


def _fit_all(series: list[pd.DataFrame], params: dict) -> list:
    """The model of each series, or the error that its fit ended with."""
    data = [(rows[list(INPUTS)].to_numpy(dtype=np.float64), rows["y"].to_numpy(dtype=np.float64)) for rows in series]
    try:
        return boosting.fit_many(data, **params)
    except Exception as exc:
        # One series must not fail the others, so each is fitted alone.
        return [exc] if len(series) == 1 else [_fit_all([rows], params)[0] for rows in series]


def _fitter(params: dict, fail_series: frozenset):
    def fit_series(batches):
        for series in _series_in_batches(batches):
            names = [(rows["store_id"].iloc[0], rows["sku_id"].iloc[0]) for rows in series]
            fitted = dict(zip(
                [name for name in names if name not in fail_series],
                _fit_all([rows for name, rows in zip(names, series) if name not in fail_series], params),
            ))
            out = []
            for name, rows in zip(names, series):
                model = fitted.get(name, RuntimeError("fit refused for this series"))
                failed = isinstance(model, Exception)
                out.append({
                    "store_id": name[0], "sku_id": name[1], "n": len(rows),
                    "status": "error" if failed else "saved",
                    "error": f"{type(model).__name__}: {model}" if failed else None,
                    "model": None if failed else boosting.to_bytes(model),
                })
            yield pd.DataFrame(out, columns=FIT_SCHEMA.fieldNames())

    return fit_series


# Series fitted by one task: about half a minute of work, so a lost task costs little.
SERIES_PER_TASK = 64


def fit_tasks(frame: DataFrame) -> int:
    """Number of tasks for fitting the series of ``frame``: it follows their number, with a few for every core at least."""
    series = frame.select(*SERIES).distinct().count()
    return max(frame.sparkSession.sparkContext.defaultParallelism * 4, -(-series // SERIES_PER_TASK))


def fit_per_series(
    spark: SparkSession,
    frame: DataFrame,
    params: dict | None = None,
    partitions: int | None = None,
    fail_series=(),
) -> DataFrame:
    """One row per series of ``frame``: row count, status, error and the fitted model.

    ``frame`` is a training matrix (store_id, sku_id, d, y, x1..x6); each series
    must fit in one Python worker's memory, which holds for daily series.
    ``fail_series`` names series whose fit is forced to fail, to exercise error
    isolation.
    """
    ship_package(spark)
    params = {**DEFAULT_PARAMS, **(params or {})}
    inputs = frame.select(*SERIES, "d", "y", *INPUTS).repartition(partitions or fit_tasks(frame), *SERIES)
    return inputs.sortWithinPartitions(*SERIES).mapInPandas(_fitter(params, frozenset(fail_series)), FIT_SCHEMA)


BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("model_mae", T.DoubleType()),
        T.StructField("baseline_mae", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def _backtester(params: dict, cutoff, baseline_input: str):
    def backtest_series(batches):
        for whole in _series_in_batches(batches):
            series = [rows for rows in whole if (rows["d"] < cutoff).any() and (rows["d"] >= cutoff).any()]
            out = []
            for rows, model in zip(series, _fit_all([rows[rows["d"] < cutoff] for rows in series], params)):
                test = rows[rows["d"] >= cutoff]
                result = {
                    "store_id": rows["store_id"].iloc[0], "sku_id": rows["sku_id"].iloc[0],
                    "n_train": len(rows) - len(test), "n_test": len(test), "model_mae": None, "baseline_mae": None, "error": None,
                }
                try:
                    if isinstance(model, Exception):
                        raise model
                    y = test["y"].to_numpy(np.float64)
                    predicted = np.maximum(boosting.predict(model, test[list(INPUTS)].to_numpy(np.float64)), 0.0)
                    result["model_mae"] = float(np.mean(np.abs(predicted - y)))
                    result["baseline_mae"] = float(np.mean(np.abs(test[baseline_input].to_numpy(np.float64) - y)))
                except Exception as exc:
                    result["error"] = f"{type(exc).__name__}: {exc}"
                out.append(result)
            yield pd.DataFrame(out, columns=BACKTEST_SCHEMA.fieldNames())

    return backtest_series


def backtest_per_series(
    spark: SparkSession,
    frame: DataFrame,
    cutoff,
    params: dict | None = None,
    partitions: int | None = None,
    baseline_input: str = "x3",
) -> DataFrame:
    """Held-out accuracy per series: fit on rows before ``cutoff``, score the rows from it on.

    The baseline is the trailing-mean input column (``x3``), which is the
    trailing-mean forecast when the frame is built from features that exclude
    the current day. Series with no rows on one side of the cutoff are left out.
    """
    ship_package(spark)
    params = {**DEFAULT_PARAMS, **(params or {})}
    day = pd.Timestamp(cutoff).date()
    named = frame.dropna(subset=list(SERIES)).select(*SERIES, "d", "y", *INPUTS)
    inputs = named.repartition(partitions or fit_tasks(named), *SERIES)
    return inputs.sortWithinPartitions(*SERIES).mapInPandas(_backtester(params, day, baseline_input), BACKTEST_SCHEMA)


def merge_models(previous: DataFrame | None, fitted: DataFrame, trained_at) -> DataFrame:
    """The model store after a run: saved series replace their old artifact, others keep theirs."""
    saved = fitted.where(F.col("status") == "saved").select(
        *SERIES,
        model_name(F.col("store_id"), F.col("sku_id")).alias("model_name"),
        "model",
        F.lit(trained_at).cast("timestamp_ntz").alias("trained_at"),
    )
    if previous is None:
        return saved
    kept = previous.join(saved.select(*SERIES), list(SERIES), "left_anti")
    return kept.unionByName(saved)


def upsert_registry(registry: DataFrame, saved: DataFrame, as_of) -> DataFrame:
    """Merge saved series into the registry: stamp update times, keep creation times.

    A saved series gets its URI and ``updated_at = as_of``; its ``created_at`` is
    kept when it was registered, else ``as_of``. Registry rows of unsaved series
    are left exactly as they are. Matching is exact on both ids, as one full
    outer join.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    fresh = saved.select(*SERIES).distinct().withColumn("_saved", F.lit(True))
    merged = registry.join(fresh, list(SERIES), "full")
    is_saved = F.col("_saved").isNotNull()
    return merged.select(
        *SERIES,
        F.when(is_saved, model_uri(F.col("store_id"), F.col("sku_id"))).otherwise(F.col("model_uri")).alias("model_uri"),
        F.when(is_saved, F.coalesce(F.col("created_at"), ts)).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_saved, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )


@F.pandas_udf(T.DoubleType())
def predict_model(models: pd.Series, x1: pd.Series, x2: pd.Series, x3: pd.Series, x4: pd.Series, x5: pd.Series, x6: pd.Series) -> pd.Series:
    """Arrow-batched prediction: one stored model and one input row per row."""
    X = np.column_stack([s.to_numpy(dtype=np.float64) for s in (x1, x2, x3, x4, x5, x6)])
    out = np.full(len(models), np.nan)
    for i, payload in enumerate(models):
        if payload is not None:
            out[i] = boosting.predict(boosting.from_bytes(bytes(payload)), X[i : i + 1])[0]
    return pd.Series(out)
