"""Spells of low demand: a series' days cut into stretches of steady demand."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES, SERIES_DAY
from shelfwise.operators import stock
from shelfwise.session import ship_package

# Totals closer than this, relative to their size, count as equal.
TIE = 1e-9

SPELLS = "store_id string, sku_id string, start_date date, end_date date, days int, mean_qty double, usual_qty double"


def steady_parts(values: np.ndarray) -> list[int]:
    """Where each part of the best cut of ``values`` ends (exclusive); empty if the values never change.

    The best cut has the least total of squared deviations from each part's mean
    and a fixed charge per part, twice the logarithm of the length times the
    noise between neighbours. Of equal cuts the one with the earliest ends wins.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if noise == 0:
        return []
    charge = 2 * math.log(n) * noise
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))

    def totals(start: int) -> np.ndarray:
        """Least total of the values from ``start`` on, by the end of the part that begins there."""
        length = np.arange(1, n - start + 1)
        spread = squares[start + 1 :] - squares[start] - (sums[start + 1 :] - sums[start]) ** 2 / length
        return np.maximum(spread, 0) + charge + best[start + 1 :]

    best = np.zeros(n + 1)
    for start in range(n - 1, -1, -1):
        best[start] = totals(start).min()
    ends, at, spent = [], 0, 0.0
    while at < n:
        whole = spent + totals(at)
        step = int(np.argmax(whole <= max(best[0] * (1 + TIE), whole.min())))
        at, spent = at + 1 + step, whole[step] - best[at + 1 + step]
        ends.append(at)
    return ends


def _low_parts(share: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for store, sku, days, units in batch.itertuples(index=False):
                # Whole thousandths: sums are exact, so a mean at the limit is not taken for a low one.
                total, start = int(units.sum()), 0
                for end in steady_parts(units / 1000):
                    part, length = int(units[start:end].sum()), end - start
                    if part * len(units) < share * total * length:
                        first, last = (dt.date(1970, 1, 1) + dt.timedelta(days=int(days[i])) for i in (start, end - 1))
                        found.append((store, sku, first, last, length, part / length / 1000, total / len(units) / 1000))
                    start = end
            yield pd.DataFrame(found, columns=[c.split()[0] for c in SPELLS.split(", ")])

    return run


def low_demand_spells(daily: DataFrame, inventory: DataFrame, calendar: DataFrame, last_day, share: float = 0.5) -> DataFrame:
    """Stretches of days with stock on hand in which a series sold below ``share`` of its usual quantity.

    Only calendar days up to ``last_day`` whose lowest known stock is above 0
    count; a day without sales, or with unknown ones, sold 0. Each series
    becomes one row that holds its days in order, at most as many as the
    calendar has, and is cut by :func:`steady_parts`. ``days`` counts the
    stocked days of a spell; series with one such day or steady sales have none.
    """
    ship_package(daily.sparkSession)
    stocked = (
        stock.day_snapshot(inventory)
        .where((F.col("on_hand") > 0) & (F.col("d") <= F.lit(last_day).cast("date")))
        .join(F.broadcast(calendar.select("d")), "d", "left_semi")
    )
    sold = stocked.select(*SERIES_DAY).join(daily.select(*SERIES_DAY, "qty"), list(SERIES_DAY), "left")
    day = F.struct(F.unix_date("d").alias("d"), (F.coalesce("qty", F.lit(0)) * 1000).cast("long").alias("units"))
    series = sold.groupBy(*SERIES).agg(F.array_sort(F.collect_list(day)).alias("days"))
    return series.select(*SERIES, "days.d", "days.units").mapInPandas(_low_parts(share), SPELLS)
