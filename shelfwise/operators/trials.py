"""Delivery trials: arms compared after correction for how their stores did before."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_package

# Up to this many ways to deal the arms are all counted; of more, this many are drawn. The share
# of a draw then lies within 0.01 of the true one but for about one trial in a million.
DEALS = 60_000
_CHUNK = 5_000


def _deals(n: int, k: int, seed: int):
    """Blocks of ways to choose ``k`` of ``n`` stores, as arrays of their places."""
    if math.comb(n, k) <= DEALS:
        yield np.array(list(itertools.combinations(range(n), k)))
        return
    draw = np.random.default_rng(seed)
    for _ in range(DEALS // _CHUNK):
        yield np.argpartition(draw.random((_CHUNK, n)), k - 1, axis=1)[:, :k]


def chance_share(values: np.ndarray, in_b: np.ndarray, seed: int = 0) -> float:
    """Share of all ways to deal the arms whose difference of means is at least as large as the actual one.

    Arm sizes stay as they are; differences are compared without sign, to nine decimals.
    """
    n, k = len(values), int(in_b.sum())

    def gap(chosen):
        return np.round(np.abs(chosen / k - (values.sum() - chosen) / (n - k)), 9)

    actual, reached, dealt = gap(values[in_b].sum()), 0, 0
    for places in _deals(n, k, seed):
        reached += int((gap(values[places].sum(axis=1)) >= actual).sum())
        dealt += len(places)
    return reached / dealt


def _p_values(trials: pd.Series, values: pd.Series, in_b: pd.Series) -> pd.Series:
    seeds = (int.from_bytes(hashlib.sha256(t.encode()).digest()[:8], "big") for t in trials)
    return pd.Series([chance_share(np.asarray(v), np.asarray(b, dtype=bool), s) for v, b, s in zip(values, in_b, seeds, strict=True)], dtype=float)


def store_rates(trial_stores: DataFrame, trial_weeks: DataFrame) -> DataFrame:
    """OTIF rate of each trial's stores before it started and during it: ``trial_id, store_id, in_b, before, during``.

    Weeks with an unknown count are left out, as is the week in which the trial
    started; repeated rows count once. Stores without a known arm, start or one
    of the rates are left out.
    """
    arm = F.upper(F.trim("arm"))
    dealt = trial_stores.where(arm.isin("A", "B") & F.col("started_on").isNotNull()).select(
        "trial_id", "store_id", "started_on", (arm == "B").alias("in_b")
    )
    weeks = trial_weeks.where("due_lines is not null and otif_lines is not null").distinct()
    before, during = F.date_add("week_start", 7) <= F.col("started_on"), F.col("week_start") >= F.col("started_on")

    def rate(when):
        due = F.sum(F.when(when, F.col("due_lines")))
        return F.when(due > 0, F.sum(F.when(when, F.col("otif_lines"))) / due)

    rates = weeks.join(dealt, ["trial_id", "store_id"]).groupBy("trial_id", "store_id", "in_b")
    return rates.agg(rate(before).alias("before"), rate(during).alias("during")).where("before is not null and during is not null")


def adjusted_comparison(rates: DataFrame) -> DataFrame:
    """Per trial the difference in OTIF rate between arms B and A, plain and corrected for the stores' earlier rates.

    The correction takes off each store's earlier rate times the slope of the
    later on the earlier ones. ``p_value`` is the share of all ways to deal the
    arms that give at least the corrected difference. Trials with fewer than two
    stores in an arm are left out. A trial has at most some hundred stores, so
    each becomes one row; the draw depends on its name alone.
    """
    ship_package(rates.sparkSession)
    in_b = F.col("in_b")
    steady = F.max("before") == F.min("before")
    trials = (
        rates.groupBy("trial_id")
        .agg(
            F.count(F.when(~in_b, 1)).alias("stores_a"),
            F.count(F.when(in_b, 1)).alias("stores_b"),
            (F.avg(F.when(in_b, F.col("during"))) - F.avg(F.when(~in_b, F.col("during")))).alias("diff"),
            (F.avg(F.when(in_b, F.col("before"))) - F.avg(F.when(~in_b, F.col("before")))).alias("_earlier"),
            F.when(steady, 0.0).otherwise(F.regr_slope("during", "before")).alias("_slope"),
            F.array_sort(F.collect_list(F.struct("store_id", "before", "during", "in_b"))).alias("_stores"),
        )
        .where("stores_a >= 2 and stores_b >= 2")
    )
    values = F.transform("_stores", lambda s: s["during"] - F.col("_slope") * s["before"])
    share = F.pandas_udf(_p_values, "double")
    return trials.select(
        "trial_id",
        "stores_a",
        "stores_b",
        "diff",
        (F.col("diff") - F.col("_slope") * F.col("_earlier")).alias("adjusted_diff"),
        share("trial_id", values, F.col("_stores.in_b")).alias("p_value"),
    )
