"""Shared plumbing for jobs: table access and the folders derived tables live in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import Tables
from shelfwise.sources.versioned import VersionedTable, publish_and_read, workspace

# End of the loaded activity span: the default "as of" day of the daily runs.
ACTIVITY_END = "2025-06-30"
# First day of the loaded activity span.
ACTIVITY_START = "2024-01-01"
# Nightly training and registry runs happen at 02:00 after the last day.
NIGHTLY_RUN_AT = "2025-07-01 02:00:00"


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def stored(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """The versioned table ``name`` derived from the table folder ``root``."""
    return VersionedTable(spark, workspace(spark, root, "tables", name))


def write_table(spark: SparkSession, root: str, name: str, df: DataFrame, **kwargs) -> DataFrame:
    """Publish ``df`` as the new version of derived table ``name`` and return it as stored."""
    return publish_and_read(stored(spark, root, name), df, **kwargs)
