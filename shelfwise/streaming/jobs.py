"""Structured Streaming jobs that keep the derived tables current.

Sources are file streams over the landing folders of the base tables. None of
the derived tables has a lateness cutoff (a late line must correct an old
day), so no watermark is used and no line is dropped. Instead of keeping the
whole table in a state store, each micro-batch is merged into the stored table
and published as a version named after its batch id: a restarted query resumes
from its checkpoint, and a replayed batch finds its version already published
and changes nothing.

* daily sales: the batch's partial sums are added to the stored sums by key.
* OTIF lines: stateless and append-only, written by the exactly-once file sink.
* current shipments: the stored lines and the batch's versions are reduced
  together to the newest version per line, so order of arrival does not matter.
* inventory position and stockouts: the batch's raw rows are recorded, then
  exactly the series-days they touch are recomputed from everything seen.
* sales feed: each batch of lines is classified and committed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import SERIES, SERIES_DAY
from shelfwise.operators import delivery, sales, stock
from shelfwise.operators import features
from shelfwise.plans.refresh import DAILY_SCHEMA as DAILY_TABLE_SCHEMA
from shelfwise.plans.refresh import add_to_daily, refresh_changed
from shelfwise.session import ship_package
from shelfwise.sources import feed
from shelfwise.sources.batches import CommittedBatches
from shelfwise.sources.tables import SCHEMAS
from shelfwise.sources.versioned import VersionedTable

# Production refresh intervals; runs that should drain what has landed and stop use availableNow.
EVERY_5_MINUTES = {"processingTime": "5 minutes"}
EVERY_15_MINUTES = {"processingTime": "15 minutes"}
EVERY_HOUR = {"processingTime": "1 hour"}
DRAIN = {"availableNow": True}


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of base table ``name``'s Parquet files in ``folder``, with its declared schema.

    The table is ``<name>.parquet`` and numbered drops ``<name>_<digits>...parquet``,
    each a file or a folder of part files; other tables whose names start alike (for
    example ``inventory_position`` next to ``inventory``) are not picked up.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}_[0-9]*.parquet}}")


def _batch_version(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _latest_or_empty(spark: SparkSession, table: VersionedTable, schema) -> DataFrame:
    return table.read(schema=schema) if table.latest() is not None else spark.createDataFrame([], schema)


def _start(stream: DataFrame, checkpoint: str, trigger: dict, handler) -> StreamingQuery:
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _finish(query: StreamingQuery, trigger: dict) -> StreamingQuery:
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def add_daily_batch(spark: SparkSession, table: VersionedTable, lines: DataFrame, batch_id: int) -> DataFrame:
    """Merge one batch of sales lines into the stored daily sales (touched months only); replay-safe."""
    version = _batch_version(batch_id)
    add_to_daily(table, sales.daily_sales(lines), version=version)
    return table.read(version, schema=DAILY_TABLE_SCHEMA)


def stream_daily_sales(
    spark: SparkSession, lines: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict = EVERY_5_MINUTES
) -> StreamingQuery:
    """Keep a stored daily sales table current from a stream of sales lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_daily_batch(spark, table, batch, batch_id)

    return _finish(_start(lines, checkpoint, trigger, handle), trigger)


def stream_otif_lines(shipments: DataFrame, path: str, checkpoint: str, trigger: dict = EVERY_15_MINUTES) -> StreamingQuery:
    """Append the OTIF flags of every arriving shipment version to a Parquet folder."""
    query = (
        delivery.otif_lines(shipments)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    return _finish(query, trigger)


def stream_current_shipments(
    spark: SparkSession, shipments: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict = EVERY_15_MINUTES
) -> StreamingQuery:
    """Upsert arriving shipment versions into the stored current-lines table."""
    schema = SCHEMAS["shipments"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        if table.has_version(version):
            return
        previous = _latest_or_empty(spark, table, schema).select(*delivery.SHIPMENT_COLUMNS)
        arrived = batch.select(*delivery.SHIPMENT_COLUMNS)
        # Only lines with a new version can change; null sku_id is a line value of its own.
        keys = arrived.select(F.col("po_id").alias("_po"), F.col("sku_id").alias("_sku")).distinct()
        on = (F.col("po_id") == F.col("_po")) & F.col("sku_id").eqNullSafe(F.col("_sku"))
        kept = previous.join(keys, on, "left_anti")
        touched = previous.join(keys, on, "left_semi")
        merged = delivery.current_shipments(touched.unionByName(arrived))
        table.publish(kept.unionByName(merged.select(*kept.columns)), version=version)

    return _finish(_start(shipments, checkpoint, trigger, handle), trigger)


def _tagged_inventory(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        F.lit("inventory").alias("_kind"), "as_of_date", "store_id", "sku_id", "on_hand", "on_order",
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(None).cast("string").alias("promo_type"), F.lit(None).cast("decimal(6,3)").alias("lift_factor"),
    )


def _tagged_promos(promos: DataFrame) -> DataFrame:
    return promos.select(
        F.lit("promos").alias("_kind"), F.lit(None).cast("date").alias("as_of_date"), "store_id", "sku_id",
        F.lit(None).cast("decimal(12,3)").alias("on_hand"), F.lit(None).cast("decimal(12,3)").alias("on_order"),
        "start_date", "end_date", "promo_type", "lift_factor",
    )


def _semi(df: DataFrame, keys: DataFrame, cols) -> DataFrame:
    return df.join(keys, list(cols), "left_semi")


def _seen_snapshots(seen: CommittedBatches, touched: DataFrame) -> DataFrame:
    """Recorded snapshots of the touched series-days.

    Snapshots are stored partitioned by day. The distinct days a batch touches
    are bounded by the calendar (a few hundred at most), so they are read on the
    driver and turned into a partition filter: each batch reads only the day
    folders it needs, not the whole history.
    """
    days = [r.d for r in touched.select("d").distinct().collect()]
    rows = seen.read("inventory", SCHEMAS["inventory"]).drop("batch").where(F.col("as_of_date").isin(days))
    return _semi(rows.withColumnRenamed("as_of_date", "d"), touched, SERIES_DAY).withColumnRenamed("d", "as_of_date")


def stream_inventory_position(
    spark: SparkSession,
    inventory: DataFrame,
    promos: DataFrame,
    calendar: DataFrame,
    base: str,
    checkpoint: str,
    trigger: dict = EVERY_5_MINUTES,
) -> StreamingQuery:
    """Keep the inventory position current as snapshots and promotions arrive.

    Both inputs travel in one unioned stream, so one batch handler owns the
    table. A batch records its raw rows, then recomputes the position rows of
    every series-day it touches (its snapshots' days and its promotions'
    covered days) from all rows seen so far; a late promotion thereby updates
    snapshots that arrived before it.
    """
    seen = CommittedBatches(spark, f"{base}/seen")
    table = VersionedTable(spark, f"{base}/inventory_position")
    position_schema = "d date, store_id string, sku_id string, on_hand decimal(12,3), on_order decimal(12,3), promo_active boolean"
    stream = _tagged_inventory(inventory).unionByName(_tagged_promos(promos))

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        if table.has_version(version):
            return
        batch = batch.persist()
        new_inv = batch.where(F.col("_kind") == "inventory").select(*SCHEMAS["inventory"].fieldNames())
        new_promos = batch.where(F.col("_kind") == "promos").select(*SCHEMAS["promos"].fieldNames())
        seen.write(version, {"inventory": new_inv, "promos": new_promos}, {"inventory": ["as_of_date"]})
        all_promos = seen.read("promos", SCHEMAS["promos"]).drop("batch")
        touched = (
            new_inv.select(F.col("as_of_date").alias("d"), *SERIES)
            .unionByName(stock.promo_days(new_promos, calendar).select(*SERIES_DAY))
            .distinct()
        )
        snaps = _seen_snapshots(seen, touched)
        recomputed = stock.inventory_position(snaps, _semi(all_promos, touched.select(*SERIES).distinct(), SERIES), calendar)
        previous = _latest_or_empty(spark, table, position_schema)
        kept = previous.join(touched, list(SERIES_DAY), "left_anti")
        table.publish(kept.unionByName(recomputed.select(*kept.columns)), version=version)
        batch.unpersist()

    return _finish(_start(stream, checkpoint, trigger, handle), trigger)


def _tagged_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.lit("sales").alias("_kind"), "txn_ts", "store_id", "sku_id", "qty", "revenue", "loaded_at",
        F.lit(None).cast("date").alias("as_of_date"), F.lit(None).cast("decimal(12,3)").alias("on_hand"),
        F.lit(None).cast("decimal(12,3)").alias("on_order"),
    )


def _tagged_snapshots(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        F.lit("inventory").alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("txn_ts"), "store_id", "sku_id",
        F.lit(None).cast("decimal(12,3)").alias("qty"), F.lit(None).cast("decimal(12,2)").alias("revenue"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"), "as_of_date", "on_hand", "on_order",
    )


def stream_stockout_flags(
    spark: SparkSession,
    lines: DataFrame,
    inventory: DataFrame,
    promos: DataFrame,
    calendar: DataFrame,
    base: str,
    checkpoint: str,
    trigger: dict = EVERY_15_MINUTES,
) -> StreamingQuery:
    """Keep the daily stockout table current while sales lines and snapshots both stream in.

    Daily sales are maintained additively; snapshots are recorded as they come.
    Each batch recomputes the stockout rows of the series-days its lines or
    snapshots touch, so a late sale updates its day's quantity and flag.
    """
    daily = VersionedTable(spark, f"{base}/daily_sales")
    seen = CommittedBatches(spark, f"{base}/seen")
    table = VersionedTable(spark, f"{base}/stockout_daily")
    out_schema = "d date, store_id string, sku_id string, qty decimal(22,3), on_hand decimal(12,3), lost_sale_flag int"
    stream = _tagged_lines(lines).unionByName(_tagged_snapshots(inventory))

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        if table.has_version(version):
            return
        batch = batch.persist()
        new_lines = batch.where(F.col("_kind") == "sales").select(*SCHEMAS["pos_lines"].fieldNames())
        new_inv = batch.where(F.col("_kind") == "inventory").select(*SCHEMAS["inventory"].fieldNames())
        seen.write(version, {"inventory": new_inv}, {"inventory": ["as_of_date"]})
        daily_now = add_daily_batch(spark, daily, new_lines, batch_id)
        touched = (
            new_lines.select(F.to_date("txn_ts").alias("d"), *SERIES)
            .unionByName(new_inv.select(F.col("as_of_date").alias("d"), *SERIES))
            .where(F.col("d").isNotNull() & F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
            .distinct()
        )
        snaps = _seen_snapshots(seen, touched)
        position = stock.inventory_position(snaps, _semi(promos, touched.select(*SERIES).distinct(), SERIES), calendar)
        rows = stock.stockout_daily(_semi(daily_now, touched, SERIES_DAY), position)
        previous = _latest_or_empty(spark, table, out_schema)
        kept = previous.join(touched, list(SERIES_DAY), "left_anti")
        table.publish(kept.unionByName(rows.select(*kept.columns)), version=version)
        batch.unpersist()

    return _finish(_start(stream, checkpoint, trigger, handle), trigger)


FEATURE_SCHEMA = (
    "d date, store_id string, sku_id string, qty decimal(22,3), qty_lag1 decimal(22,3), qty_lag7 decimal(22,3), "
    "qty_avg7 double, dow tinyint, is_holiday boolean, promo_active boolean"
)


def stream_demand_features(
    spark: SparkSession,
    lines: DataFrame,
    inventory: DataFrame,
    promos: DataFrame,
    calendar: DataFrame,
    base: str,
    checkpoint: str,
    trigger: dict = EVERY_HOUR,
) -> StreamingQuery:
    """Keep demand features current from a stream of sales lines.

    Daily sales are maintained additively; every series with a line in the
    batch is recomputed in full from its daily rows (a late day shifts the lags
    of all later rows) and the other series are carried over. Stock snapshots
    and promotions are read as they stand when the batch runs.
    """
    daily = VersionedTable(spark, f"{base}/daily_sales")
    table = VersionedTable(spark, f"{base}/demand_features")

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        if table.has_version(version):
            return
        batch = batch.persist()
        daily_now = add_daily_batch(spark, daily, batch, batch_id)
        touched = batch.select(*SERIES).distinct()
        position = stock.inventory_position(inventory, promos, calendar)
        previous = _latest_or_empty(spark, table, FEATURE_SCHEMA)
        refreshed = refresh_changed(
            previous.select(*features.FEATURE_COLUMNS),
            touched,
            lambda restrict: features.demand_features(restrict(daily_now), calendar, restrict(position)),
            SERIES,
        )
        table.publish(refreshed, version=version)
        batch.unpersist()

    return _finish(_start(lines, checkpoint, trigger, handle), trigger)


def stream_sales_feed(
    spark: SparkSession, feed_lines: DataFrame, store: CommittedBatches, checkpoint: str, trigger: dict = EVERY_5_MINUTES
) -> StreamingQuery:
    """Classify arriving sales-file lines and commit each batch once (good rows and quarantine)."""
    ship_package(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        feed.commit_lines(store, f"stream-{batch_id:012d}", batch)

    return _finish(_start(feed_lines, checkpoint, trigger, handle), trigger)
