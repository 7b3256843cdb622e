"""Replay of past demand under several cover targets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY
from shelfwise.session import ship_package

LEAD_DAYS = 7
MEAN_DAYS = 28
TOTALS = ("short_days", "sold", "short", "held")


def replay_target(needs: np.ndarray, target: int) -> np.ndarray:
    """Play all series through their days: totals of short days, sold, short and stock held per series.

    ``needs`` has a row per series and a column per day, the first ``MEAN_DAYS``
    of them before the replay, in whole thousandths of a unit. Levels are held
    in 28ths of that, so every comparison is exact.
    """
    unit = 1000 * MEAN_DAYS
    summed = np.pad(np.cumsum(needs, axis=1), ((0, 0), (1, 0)))
    levels = (target + LEAD_DAYS) * (summed[:, MEAN_DAYS:] - summed[:, :-MEAN_DAYS])

    def whole_units(amount: np.ndarray) -> np.ndarray:
        return -(-amount // unit) * 1000

    on_hand = whole_units(levels[:, 0])
    due = np.zeros((LEAD_DAYS, len(needs)), dtype=np.int64)
    totals = np.zeros((len(TOTALS), len(needs)), dtype=np.int64)
    for day in range(needs.shape[1] - MEAN_DAYS):
        slot, need = day % LEAD_DAYS, needs[:, MEAN_DAYS + day]
        on_hand = on_hand + due[slot]
        due[slot] = 0
        sold = np.minimum(on_hand, need)
        on_hand = on_hand - sold
        gap = levels[:, day + 1] - MEAN_DAYS * (on_hand + due.sum(axis=0))
        due[slot] = whole_units(np.maximum(gap, 0))
        totals += np.stack([sold < need, sold, need - sold, on_hand])
    return totals


def _replay(days: int, targets: tuple[int, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            needs = np.zeros((len(batch), days), dtype=np.int64)
            for row, (places, units) in enumerate(zip(batch["place"], batch["units"], strict=True)):
                if places is not None:
                    needs[row, np.asarray(places, dtype=np.int64)] = units
            for target in targets:
                totals = dict(zip(TOTALS, replay_target(needs, target), strict=True))
                # One row per store and batch: the rest of the sum is taken by Spark.
                yield pd.DataFrame({"store_id": batch["store_id"], "target": target, **totals}).groupby(["store_id", "target"], as_index=False).sum()

    return run


def replay_cover_targets(
    daily: DataFrame, series: DataFrame, calendar: DataFrame, first, last, targets: tuple[int, ...] = (3, 7, 14, 21, 28)
) -> DataFrame:
    """What each store would have sold, lacked and held from ``first`` to ``last`` under each cover target.

    Each day starts with the order of a week ago arriving; then demand is sold
    while stock lasts, and stock with open orders is filled up, in whole units,
    to the target and the lead time of a week at the mean demand of the last
    four weeks. Negative and unknown quantities are no demand.

    A series is one row with its selling days; the days follow one another for
    thousands of series at once in one array.
    """
    ship_package(daily.sparkSession)
    start = dt.date.fromisoformat(str(first)) - dt.timedelta(days=MEAN_DAYS)
    days = (dt.date.fromisoformat(str(last)) - start).days + 1
    sold = (
        daily.where(F.col("qty") > 0)
        .where(F.col("d").between(F.lit(start), F.lit(str(last)).cast("date")))
        .join(F.broadcast(calendar.select("d")), "d", "left_semi")
        .select(*SERIES_DAY, F.datediff("d", F.lit(start)).alias("place"), (F.col("qty") * 1000).cast("long").alias("units"))
    )
    listed = sold.groupBy(*SERIES).agg(F.collect_list(F.struct("place", "units")).alias("sales"))
    rows = series.select(*SERIES).join(listed, list(SERIES), "left").select("store_id", "sales.place", "sales.units")
    played = rows.mapInPandas(_replay(days, targets), "store_id string, target int, " + ", ".join(f"{t} long" for t in TOTALS))
    total = {t: F.sum(F.col(t).cast("decimal(20,0)")) for t in TOTALS}

    def units(name: str):
        return (total[name] / 1000).cast("decimal(38,3)")

    return played.groupBy("store_id", "target").agg(
        F.sum("short_days").alias("short_days"),
        units("sold").alias("units_sold"),
        units("short").alias("units_short"),
        F.when(total["sold"] > 0, total["held"].cast("double") / total["sold"].cast("double")).alias("inventory_days"),
    )
