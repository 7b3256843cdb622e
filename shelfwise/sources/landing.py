"""Taking the new rows of a growing table, each exactly once.

Landing times have whole seconds, so rows may still land in the second a run
read last. A run therefore keeps the rows it took from its last second, and the
next run looks at that second again and leaves those rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.versioned import new_version


def _time(text: str):
    return F.lit(text).cast("timestamp_ntz")


def taken_up_to(rows: DataFrame, column: str, cutoff: str, folder: str) -> dict:
    """What to pass to the next :func:`take_new` after a first build from all rows with ``column`` up to ``cutoff``.

    The second of the cutoff must be over when the first build reads it.
    """
    path = f"{folder}/{new_version()}"
    rows.where(F.col(column) == _time(cutoff)).write.parquet(path)
    return {"cutoff": cutoff, "last": [path]}


def take_new(rows: DataFrame, column: str, folder: str, taken: dict, up_to: str | None = None) -> tuple[DataFrame, dict]:
    """Store the rows that landed since ``taken`` in ``folder`` and return them, with the new ``taken``.

    Equal rows count as often as they landed. Only rows from the last second on
    are read; the input is scanned once, and all later steps of a run read the
    stored rows, so they agree however fast the input grows.
    """
    spark, since = rows.sparkSession, _time(taken["cutoff"])
    known = spark.read.schema(rows.schema).parquet(*taken["last"]).where(F.col(column) == since)
    new = rows.where(F.col(column) > since).unionByName(rows.where(F.col(column) == since).exceptAll(known))
    if up_to is not None:
        new = new.where(F.col(column) <= _time(up_to))
    path = f"{folder}/{new_version()}"
    new.write.parquet(path)
    landed = spark.read.schema(rows.schema).parquet(path)
    newest, later = landed.agg(F.max(column).cast("string"), F.max(column) > since).first()
    if newest is None:
        return landed, taken
    # If no row is later than the last second, what was taken from it earlier still counts.
    return landed, {"cutoff": newest, "last": [path] if later else [path, *taken["last"]]}
