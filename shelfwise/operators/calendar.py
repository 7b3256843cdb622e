"""Calendar building: one row per day with ISO weekday and week, month name and holidays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_calendar(spark: SparkSession, start, end, holidays=()) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with the nine calendar columns.

    ``dow`` is the ISO weekday (Monday 1 to Sunday 7), ``is_weekend`` marks days 6
    and 7, ``week_of_year`` is the ISO week and ``month_name`` the three-letter
    English abbreviation. ``holidays`` lists fixed days of the year as
    (month, day) pairs, or whole dates; other days are not holidays.
    """
    first = dt.date.fromisoformat(str(start)[:10])
    last = dt.date.fromisoformat(str(end)[:10])
    fixed = sorted({(h.month, h.day) if isinstance(h, dt.date) else (int(h[0]), int(h[1])) for h in holidays})
    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("d"))
    holiday = F.lit(False)
    for m, d in fixed:
        holiday = holiday | ((F.month("d") == m) & (F.dayofmonth("d") == d))
    dow = (F.weekday("d") + 1).cast("tinyint")
    return days.select(
        "d",
        dow.alias("dow"),
        F.dayofmonth("d").cast("tinyint").alias("dom"),
        F.month("d").cast("tinyint").alias("month"),
        F.year("d").cast("smallint").alias("year"),
        dow.isin(6, 7).alias("is_weekend"),
        F.weekofyear("d").cast("tinyint").alias("week_of_year"),
        F.date_format("d", "MMM").alias("month_name"),
        holiday.alias("is_holiday"),
    )
