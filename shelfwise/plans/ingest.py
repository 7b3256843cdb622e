"""Ingestion of dropped sales files into the typed sales table and the quarantine.

A run reads the feed lines of files not yet committed (a file re-sent under a
new name is a new file), classifies every line once and commits the batch. The
typed sales table is the good lines of all committed batches, the quarantine
their rejected lines, so a rerun over the same files adds nothing twice and an
interrupted run leaves no partial rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.sources import feed
from shelfwise.sources.batches import CommittedBatches
from shelfwise.sources.tables import read_table
from shelfwise.sources.versioned import new_version, workspace

FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


def ingest_store(spark: SparkSession, root: str) -> CommittedBatches:
    return CommittedBatches(spark, workspace(spark, root, "ingest", "sales_feed"))


def ingest_new_files(spark: SparkSession, feed_lines: DataFrame, store: CommittedBatches, batch: str | None = None) -> bool:
    """Classify the lines of files not yet committed in ``store`` and commit them as one batch."""
    fresh = feed_lines.join(store.read("files", FILES_SCHEMA), "source_file", "left_anti")
    return feed.commit_lines(store, batch or new_version(), fresh)


def typed_sales(store: CommittedBatches) -> DataFrame:
    """The good lines of all committed batches."""
    return store.read("sales", feed.GOOD_SCHEMA).drop("batch")


def quarantine(store: CommittedBatches) -> DataFrame:
    """The rejected lines of all committed batches."""
    return store.read("quarantine", feed.REJECT_SCHEMA).drop("batch")


def ingest_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    """Ingest new sales files and return the typed sales table (good lines of every file)."""
    store = ingest_store(spark, root)
    ingest_new_files(spark, read_table(spark, root, "sales_feed"), store)
    return typed_sales(store)


def sales_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ingest new sales files and return the quarantine of lines that failed parsing or typing."""
    store = ingest_store(spark, root)
    ingest_new_files(spark, read_table(spark, root, "sales_feed"), store)
    return quarantine(store)


def duplicate_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Sales files delivered more than once under different names."""
    return feed.duplicate_files(read_table(spark, root, "sales_feed"))
