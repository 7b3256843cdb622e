import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import sales
from shelfwise.plans import derived, ingest, streams
from shelfwise.sources.batches import CommittedBatches
from shelfwise.sources.tables import read_table
from shelfwise.sources.versioned import VersionedTable
from shelfwise.streaming import jobs
from tests.oracle import normalized


def rows(df, cols=None):
    return normalized(df.select(*(cols or df.columns)).collect())


PAIRS = [
    (streams.stream_daily_sales, derived.daily_sales),
    (streams.stream_otif_lines, derived.otif_lines),
    (streams.stream_current_shipments, derived.current_shipments),
    (streams.stream_inventory_position, derived.inventory_position),
    (streams.stream_stockout_flags, derived.stockout_daily),
    (streams.stream_sales_feed_ingest, ingest.ingest_sales_feed),
    (streams.stream_demand_features, derived.demand_features),
]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, odd, stream_job, batch_job):
    expected = batch_job(spark, odd)
    got = stream_job(spark, odd)
    assert rows(got, expected.columns) == rows(expected)
    # A second run resumes from the checkpoint and adds nothing.
    assert rows(stream_job(spark, odd), expected.columns) == rows(expected)


def _land(spark, df, folder, name, pieces, order):
    """Split a table into ``pieces`` files in arrival order, returned as (path, frame) pairs."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    return [(f"{folder}/{name}_{i:03d}.parquet", ranked.where(F.col("_piece") == i + 1).drop("_piece")) for i in range(pieces)]


def _drop_file(df, path):
    """Write ``df`` as one Parquet file at ``path``, as a store system would drop it."""
    scratch = os.path.join(os.path.dirname(path), "_scratch", uuid.uuid4().hex)
    df.coalesce(1).write.parquet(scratch)
    part = glob.glob(os.path.join(scratch, "part-*.parquet"))[0]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copyfile(part, path + ".tmp")
    os.replace(path + ".tmp", path)


def test_daily_stream_restarts_and_late_lines(spark, small, tmp_path):
    lines = read_table(spark, small, "pos_lines")
    landing = str(tmp_path / "landing")
    parts = _land(spark, lines, landing, "pos_lines", 4, ["loaded_at", "txn_ts", "store_id", "sku_id", "qty"])
    table = VersionedTable(spark, str(tmp_path / "daily"))
    checkpoint = str(tmp_path / "ck")
    for path, part in parts[:2]:
        _drop_file(part, path)
    jobs.stream_daily_sales(spark, jobs.table_stream(spark, landing, "pos_lines", 1), table, checkpoint, jobs.DRAIN)
    partial = lines.join(parts[2][1].select("loaded_at").distinct(), "loaded_at", "left_anti")
    for path, part in parts[2:]:
        _drop_file(part, path)
    jobs.stream_daily_sales(spark, jobs.table_stream(spark, landing, "pos_lines", 1), table, checkpoint, jobs.DRAIN)
    assert rows(table.read()) == rows(sales.daily_sales(lines))
    assert partial.count() > 0


def test_replayed_daily_batch_changes_nothing(spark, small, tmp_path):
    lines = read_table(spark, small, "pos_lines")
    table = VersionedTable(spark, str(tmp_path / "daily"))
    first = rows(jobs.add_daily_batch(spark, table, lines, 0))
    again = rows(jobs.add_daily_batch(spark, table, lines, 0))
    assert first == again == rows(sales.daily_sales(lines))


def test_late_promotion_updates_position(spark, small, tmp_path):
    inventory = read_table(spark, small, "inventory")
    promos = read_table(spark, small, "promos")
    landing = str(tmp_path / "landing")
    _drop_file(inventory, f"{landing}/inventory_000.parquet")
    base, checkpoint = str(tmp_path / "pos"), str(tmp_path / "ck")
    run = lambda: jobs.stream_inventory_position(
        spark,
        jobs.table_stream(spark, landing, "inventory"),
        jobs.table_stream(spark, landing, "promos"),
        read_table(spark, small, "calendar"),
        base,
        checkpoint,
        jobs.DRAIN,
    )
    _drop_file(promos.limit(0), f"{landing}/promos_000.parquet")
    run()
    before = VersionedTable(spark, f"{base}/inventory_position").read()
    assert before.where("promo_active").count() == 0
    _drop_file(promos, f"{landing}/promos_001.parquet")
    run()
    after = VersionedTable(spark, f"{base}/inventory_position").read()
    assert rows(after) == rows(derived.inventory_position(spark, small))


def test_feed_stream_restart_processes_each_file_once(spark, small, tmp_path):
    feed_lines = read_table(spark, small, "sales_feed")
    landing = str(tmp_path / "landing")
    files = [r.source_file for r in feed_lines.select("source_file").distinct().orderBy("source_file").collect()]
    half = len(files) // 2
    _drop_file(feed_lines.where(F.col("source_file").isin(files[:half])), f"{landing}/sales_feed_000.parquet")
    store = CommittedBatches(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "ck")
    jobs.stream_sales_feed(spark, jobs.table_stream(spark, landing, "sales_feed"), store, checkpoint, jobs.DRAIN)
    _drop_file(feed_lines.where(~F.col("source_file").isin(files[:half])), f"{landing}/sales_feed_001.parquet")
    jobs.stream_sales_feed(spark, jobs.table_stream(spark, landing, "sales_feed"), store, checkpoint, jobs.DRAIN)
    jobs.stream_sales_feed(spark, jobs.table_stream(spark, landing, "sales_feed"), store, checkpoint, jobs.DRAIN)
    good = ingest.typed_sales(store)
    assert rows(good) == rows(ingest.ingest_sales_feed(spark, small), good.columns)


def test_current_shipments_stream_tolerates_out_of_order_versions(spark, odd, tmp_path):
    shipments = read_table(spark, odd, "shipments")
    landing = str(tmp_path / "landing")
    # Newest versions land first, so older versions keep arriving after newer ones.
    parts = _land(spark, shipments, landing, "shipments", 3, [F.desc("updated_at"), "po_id", "sku_id"])
    for path, part in parts:
        _drop_file(part, path)
    table = VersionedTable(spark, str(tmp_path / "current"))
    jobs.stream_current_shipments(
        spark, jobs.table_stream(spark, landing, "shipments", 1), table, str(tmp_path / "ck"), jobs.DRAIN
    )
    assert table.log().count() == 3
    assert rows(table.read(), list(derived.delivery.SHIPMENT_COLUMNS)) == rows(
        derived.delivery.current_shipments(shipments)
    )


def test_stockout_stream_with_late_sales(spark, small, tmp_path):
    lines = read_table(spark, small, "pos_lines")
    inventory = read_table(spark, small, "inventory")
    landing = str(tmp_path / "landing")
    base, checkpoint = str(tmp_path / "so"), str(tmp_path / "ck")

    def run():
        jobs.stream_stockout_flags(
            spark,
            jobs.table_stream(spark, landing, "pos_lines", 1),
            jobs.table_stream(spark, landing, "inventory", 1),
            read_table(spark, small, "promos"),
            read_table(spark, small, "calendar"),
            base,
            checkpoint,
            jobs.DRAIN,
        )

    parts = _land(spark, lines, landing, "pos_lines", 3, ["loaded_at", "txn_ts", "store_id", "sku_id", "qty"])
    _drop_file(inventory, f"{landing}/inventory_000.parquet")
    _drop_file(parts[0][1], parts[0][0])
    run()
    # The later landings carry lines for days already flagged.
    for path, part in parts[1:]:
        _drop_file(part, path)
    run()
    got = VersionedTable(spark, f"{base}/stockout_daily").read()
    assert rows(got) == rows(derived.stockout_daily(spark, small), got.columns)


def test_feature_stream_restarts_with_late_lines(spark, small, tmp_path):
    lines = read_table(spark, small, "pos_lines")
    landing = str(tmp_path / "landing")
    parts = _land(spark, lines, landing, "pos_lines", 3, ["loaded_at", "txn_ts", "store_id", "sku_id", "qty"])
    base, checkpoint = str(tmp_path / "f"), str(tmp_path / "ck")

    def run():
        jobs.stream_demand_features(
            spark,
            jobs.table_stream(spark, landing, "pos_lines", 1),
            read_table(spark, small, "inventory"),
            read_table(spark, small, "promos"),
            read_table(spark, small, "calendar"),
            base,
            checkpoint,
            jobs.DRAIN,
        )

    _drop_file(parts[0][1], parts[0][0])
    run()
    for path, part in parts[1:]:
        _drop_file(part, path)
    run()
    got = VersionedTable(spark, f"{base}/demand_features").read()
    assert rows(got) == rows(derived.demand_features(spark, small), got.columns)


def test_stream_picks_only_its_own_table_files(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    inventory = read_table(spark, small, "inventory")
    _drop_file(inventory, f"{landing}/inventory_000.parquet")
    # A file of another table whose name starts like this one.
    _drop_file(inventory.limit(5), f"{landing}/inventory_position.parquet")
    q = jobs.table_stream(spark, landing, "inventory").writeStream.format("memory").queryName("inv_files").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("inv_files").count() == inventory.count()


@pytest.fixture(scope="module")
def table_folders(spark, small, tmp_path_factory):
    """The small tables, each stored as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name in ("pos_lines", "inventory", "promos", "calendar", "shipments"):
        read_table(spark, small, name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


FOLDER_JOBS = [
    "stream_current_shipments",
    "stream_daily_sales",
    "stream_demand_features",
    "stream_inventory_position",
    "stream_otif_lines",
    "stream_stockout_flags",
]


@pytest.mark.parametrize("name", FOLDER_JOBS)
def test_stream_reads_tables_stored_as_folders(spark, small, table_folders, name):
    stream_job, batch_job = next(p for p in PAIRS if p[0].__name__ == name)
    expected = batch_job(spark, small)
    assert rows(stream_job(spark, table_folders), expected.columns) == rows(expected)
