"""Streaming refresh jobs over a table folder.

Each job streams the base tables' files from ``root`` into stored tables under
the shared folder, with its checkpoint beside them. The default trigger drains
what has landed and stops (a scheduled catch-up run); pass a processing-time
trigger from ``shelfwise.streaming.jobs`` to keep a job running. Rerunning a job
resumes from its checkpoint, so lines already counted are not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.ingest import quarantine, typed_sales
from shelfwise.sources.batches import CommittedBatches
from shelfwise.sources.tables import read_table
from shelfwise.sources.versioned import VersionedTable, workspace
from shelfwise.streaming import jobs


def _base(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = workspace(spark, root, "streams", name)
    return base, f"{base}/_checkpoint"


def stream_daily_sales(spark: SparkSession, root: str, trigger: dict = jobs.DRAIN) -> DataFrame:
    """Daily sales kept current from the stream of sales lines; late lines correct old days."""
    base, checkpoint = _base(spark, root, "daily_sales")
    table = VersionedTable(spark, f"{base}/daily_sales")
    jobs.stream_daily_sales(spark, jobs.table_stream(spark, root, "pos_lines"), table, checkpoint, trigger)
    return table.read()


def stream_otif_lines(spark: SparkSession, root: str, trigger: dict = jobs.DRAIN) -> DataFrame:
    """OTIF order lines appended as shipment versions arrive."""
    base, checkpoint = _base(spark, root, "otif_lines")
    path = f"{base}/otif_lines"
    jobs.stream_otif_lines(jobs.table_stream(spark, root, "shipments"), path, checkpoint, trigger)
    return spark.read.parquet(path)


def stream_current_shipments(spark: SparkSession, root: str, trigger: dict = jobs.DRAIN) -> DataFrame:
    """Current purchase-order lines maintained from the shipment change feed."""
    base, checkpoint = _base(spark, root, "current_shipments")
    table = VersionedTable(spark, f"{base}/current_shipments")
    jobs.stream_current_shipments(spark, jobs.table_stream(spark, root, "shipments"), table, checkpoint, trigger)
    return table.read()


def stream_inventory_position(spark: SparkSession, root: str, trigger: dict = jobs.DRAIN) -> DataFrame:
    """Inventory position kept current as stock snapshots and promotions arrive."""
    base, checkpoint = _base(spark, root, "inventory_position")
    jobs.stream_inventory_position(
        spark,
        jobs.table_stream(spark, root, "inventory"),
        jobs.table_stream(spark, root, "promos"),
        read_table(spark, root, "calendar"),
        base,
        checkpoint,
        trigger,
    )
    return VersionedTable(spark, f"{base}/inventory_position").read()


def stream_stockout_flags(spark: SparkSession, root: str, trigger: dict = jobs.DRAIN) -> DataFrame:
    """Daily stockout table kept current while sales lines and stock snapshots stream in."""
    base, checkpoint = _base(spark, root, "stockout_daily")
    jobs.stream_stockout_flags(
        spark,
        jobs.table_stream(spark, root, "pos_lines"),
        jobs.table_stream(spark, root, "inventory"),
        read_table(spark, root, "promos"),
        read_table(spark, root, "calendar"),
        base,
        checkpoint,
        trigger,
    )
    return VersionedTable(spark, f"{base}/stockout_daily").read()


def stream_demand_features(spark: SparkSession, root: str, trigger: dict = jobs.DRAIN) -> DataFrame:
    """Demand features kept current from the stream of sales lines, recomputing touched series."""
    base, checkpoint = _base(spark, root, "demand_features")
    jobs.stream_demand_features(
        spark,
        jobs.table_stream(spark, root, "pos_lines"),
        read_table(spark, root, "inventory"),
        read_table(spark, root, "promos"),
        read_table(spark, root, "calendar"),
        base,
        checkpoint,
        trigger,
    )
    return VersionedTable(spark, f"{base}/demand_features").read()


def feed_stream_store(spark: SparkSession, root: str) -> CommittedBatches:
    return CommittedBatches(spark, workspace(spark, root, "streams", "sales_feed", "batches"))


def stream_sales_feed_ingest(spark: SparkSession, root: str, trigger: dict = jobs.DRAIN) -> DataFrame:
    """Typed sales rows ingested continuously from dropped sales files; rejects go to quarantine."""
    base, checkpoint = _base(spark, root, "sales_feed")
    store = feed_stream_store(spark, root)
    jobs.stream_sales_feed(spark, jobs.table_stream(spark, root, "sales_feed"), store, checkpoint, trigger)
    return typed_sales(store)


def stream_sales_feed_rejects(spark: SparkSession, root: str, trigger: dict = jobs.DRAIN) -> DataFrame:
    """The quarantine written by the streaming feed ingestion, after draining newly landed files."""
    stream_sales_feed_ingest(spark, root, trigger)
    return quarantine(feed_stream_store(spark, root))
