import contextlib
import io

from shelfwise.operators import features, sales, stock
from shelfwise.plans import refresh
from shelfwise.sources.tables import read_table
from shelfwise.sources.versioned import VersionedTable
from tests.oracle import normalized

# A cutoff inside the activity span, so that later lines include late arrivals for old days.
CUTOFF = "2025-03-01 00:00:00"


def _rows(df):
    return normalized(df.collect())


def test_refresh_equals_full_build_and_rerun_is_stable(spark, odd, tmp_path):
    lines = read_table(spark, odd, "pos_lines")
    table = VersionedTable(spark, str(tmp_path / "daily"))
    refresh.bootstrap_daily_sales(table, lines, CUTOFF)
    refreshed = refresh.refresh_daily_sales(table, lines, up_to="2025-12-31 00:00:00")
    assert _rows(refreshed) == _rows(sales.daily_sales(lines))
    versions = table.log().count()
    again = refresh.refresh_daily_sales(table, lines, up_to="2025-12-31 00:00:00")
    assert table.log().count() == versions
    assert _rows(again) == _rows(refreshed)


def test_refresh_reads_only_new_lines(spark, small, tmp_path):
    lines = read_table(spark, small, "pos_lines")
    since = "2025-06-01 00:00:00"
    fresh = lines.where(lines.loaded_at > since)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        fresh.explain()
    plan = buffer.getvalue()
    assert "loaded_at" in plan and "PushedFilters" in plan and "GreaterThan(loaded_at" in plan


def test_feature_refresh_recomputes_touched_series(spark, odd, tmp_path):
    t = {n: read_table(spark, odd, n) for n in ("pos_lines", "inventory", "promos", "calendar")}
    base = str(tmp_path / "state")
    refresh.bootstrap_demand_features(spark, base, t["pos_lines"], t["inventory"], t["promos"], t["calendar"], CUTOFF)
    got = refresh.incremental_demand_features_run(spark, base, t["pos_lines"], t["inventory"], t["promos"], t["calendar"])
    position = stock.inventory_position(t["inventory"], t["promos"], t["calendar"])
    full = features.demand_features(sales.daily_sales(t["pos_lines"]), t["calendar"], position)
    assert _rows(got.select(*features.FEATURE_COLUMNS)) == _rows(full.select(*features.FEATURE_COLUMNS))


def test_refresh_references_untouched_months(spark, small, tmp_path):
    from pyspark.sql import functions as F

    lines = read_table(spark, small, "pos_lines")
    table = VersionedTable(spark, str(tmp_path / "daily"))
    first = refresh.bootstrap_daily_sales(table, lines, "2025-06-01 00:00:00")
    late = lines.where(F.col("loaded_at") > "2025-06-01 00:00:00")
    touched = {r[0] for r in late.select(F.date_format(F.to_date("txn_ts"), "yyyy-MM")).distinct().collect()}
    touched = {m if m is not None else "none" for m in touched}
    refresh.refresh_daily_sales(table, lines)
    version, meta = table.latest()
    parts = meta["parts"]
    assert {m for m, v in parts.items() if v == version} == touched
    assert all(v == first for m, v in parts.items() if m not in touched)
    assert len(parts) > len(touched)
    assert _rows(table.read()) == _rows(sales.daily_sales(lines))


def test_feature_refresh_makes_up_for_a_failed_run(spark, small, tmp_path, monkeypatch):
    t = [read_table(spark, small, n) for n in ("pos_lines", "inventory", "promos", "calendar")]
    base = str(tmp_path / "state")
    refresh.bootstrap_demand_features(spark, base, *t, CUTOFF)

    def fail(*_):
        raise RuntimeError("feature step")

    with monkeypatch.context() as patched, contextlib.suppress(RuntimeError):
        patched.setattr(refresh, "refresh_demand_features", fail)
        refresh.incremental_demand_features_run(spark, base, *t)
    got = refresh.incremental_demand_features_run(spark, base, *t)
    full = features.demand_features(sales.daily_sales(t[0]), t[3], stock.inventory_position(t[1], t[2], t[3]))
    assert _rows(got.select(*features.FEATURE_COLUMNS)) == _rows(full.select(*features.FEATURE_COLUMNS))


def test_a_cutoff_in_the_future_skips_nothing(spark, small, tmp_path):
    lines = read_table(spark, small, "pos_lines")
    table = VersionedTable(spark, str(tmp_path / "daily"))
    refresh.bootstrap_daily_sales(table, lines, CUTOFF)
    refresh.refresh_daily_sales(table, lines.where("loaded_at < '2025-05-01'"), up_to="2030-01-01 00:00:00")
    assert _rows(refresh.refresh_daily_sales(table, lines)) == _rows(sales.daily_sales(lines))


def test_a_version_without_rows_reads_as_an_empty_table(spark, small, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "daily"))
    refresh.bootstrap_daily_sales(table, read_table(spark, small, "pos_lines"), "1999-01-01 00:00:00")
    assert table.read(schema=refresh.DAILY_SCHEMA).count() == 0


def test_lines_landing_in_the_last_second_count_once(spark, tmp_path):
    columns = "txn_ts string, store_id string, sku_id string, qty string, revenue string, loaded_at string"
    # Lines are made up for the test; the repeated ones are separate sales.
    batches = [
        [("2025-01-01 09:00:00", "A", "x", "1", "2", "2025-01-01 10:00:00")],
        [("2025-01-01 09:00:00", "A", "x", "1", "2", "2025-01-01 10:00:00"), ("2025-01-01 09:00:00", "A", "x", "4", None, "2025-01-01 10:00:00")],
        [("2025-01-01 09:00:00", "A", "x", "8", "2", "2025-01-01 10:00:01"), ("2025-01-02 09:00:00", "A", None, None, "2", "2025-01-01 10:00:01")],
        [("2025-01-02 09:00:00", "A", None, None, "2", "2025-01-01 10:00:01")],
        [],
    ]
    table, lines = VersionedTable(spark, str(tmp_path / "daily")), []
    for n, batch in enumerate(batches):
        lines += batch
        now = spark.createDataFrame(lines, columns).selectExpr(
            "cast(txn_ts as timestamp_ntz) txn_ts", "store_id", "sku_id", "cast(qty as decimal(12,3)) qty",
            "cast(revenue as decimal(12,2)) revenue", "cast(loaded_at as timestamp_ntz) loaded_at")
        if n == 0:
            refresh.bootstrap_daily_sales(table, now, "2025-01-01 10:00:00")
        assert _rows(refresh.refresh_daily_sales(table, now)) == _rows(sales.daily_sales(now))
    assert table.log().count() == 4
