"""Curated sales: ids conformed to the masters, each sale once, unusable lines set aside with their reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.sales import SALE_FIELDS
from shelfwise.sources.feed import strip_blanks

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain(column: str) -> Column:
    """An id without surrounding blanks of any kind and without the case of A-Z."""
    return F.translate(strip_blanks(F.col(column)), UPPER, LOWER)


def conform_ids(lines: DataFrame, masters: DataFrame, column: str) -> DataFrame:
    """``lines`` with ``column`` spelled as in ``masters``, or null where no master matches.

    The same id is taken first, else the smallest that differs only in
    surrounding blanks and the case of A-Z. The spellings in use are few however
    many lines there are, so they are matched on their own and those with a master
    are sent to the lines: shuffled by id, a busy store's lines would meet in one task.
    """
    known = masters.where(F.col(column).isNotNull()).select(column).distinct()
    alike = known.groupBy(_plain(column).alias("plain")).agg(F.min(column).alias("alike"))
    spellings = (
        lines.where(F.col(column).isNotNull())
        .select(F.col(column).alias("spelling"))
        .distinct()
        .join(known.select(F.col(column).alias("spelling"), F.col(column).alias("same")), "spelling", "left")
        .withColumn("plain", _plain("spelling"))
        .join(alike, "plain", "left")
        .select("spelling", F.coalesce("same", "alike").alias("master"))
        .where(F.col("master").isNotNull())
    )
    found = lines.join(F.broadcast(spellings), lines[column] == F.col("spelling"), "left")
    return found.select(*[F.col("master").alias(c) if c == column else lines[c] for c in lines.columns])


def checked_lines(lines: DataFrame, stores: DataFrame, skus: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales lines with conformed ids, their ids as written (``raw_store_id``, ``raw_sku_id``) and ``reasons``.

    ``reasons`` lists everything that makes a line unusable and is empty for a
    usable one: ``day`` (the sale time is missing or outside the calendar),
    ``store`` or ``sku`` (no master matches), ``qty`` or ``revenue`` (missing).
    """
    kept = lines.withColumn("raw_store_id", F.col("store_id")).withColumn("raw_sku_id", F.col("sku_id"))
    named = conform_ids(conform_ids(kept, stores, "store_id"), skus, "sku_id")
    days = F.broadcast(calendar.where("d is not null").select(F.col("d").alias("calendar_day")).distinct())
    dated = named.join(days, F.to_date("txn_ts") == F.col("calendar_day"), "left")
    missing = {"day": "calendar_day", "store": "store_id", "sku": "sku_id", "qty": "qty", "revenue": "revenue"}
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(reason)) for reason, c in missing.items()]))
    return dated.withColumn("reasons", reasons).drop("calendar_day")


def curated_sales(checked: DataFrame) -> DataFrame:
    """Usable lines as sales: lines that agree in time, series, quantity and revenue are one sale with ``copies``."""
    return checked.where(F.size("reasons") == 0).groupBy(*SALE_FIELDS).agg(F.count("*").alias("copies"))
