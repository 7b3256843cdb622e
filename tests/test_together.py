"""The five derived tables refreshed together, against their full builds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import delivery, features, sales, stock
from shelfwise.plans.together import DATED, DerivedTables
from shelfwise.sources.tables import read_table
from tests.oracle import normalized

INPUTS = ("pos_lines", "inventory", "promos", "shipments", "calendar")


def _inputs(spark, root, landed=None, day=None):
    rows = {name: read_table(spark, root, name) for name in INPUTS}
    if landed:
        rows["pos_lines"] = rows["pos_lines"].where(F.col("loaded_at") <= F.lit(landed).cast("timestamp_ntz"))
        rows["shipments"] = rows["shipments"].where(F.col("updated_at") <= F.lit(landed).cast("timestamp_ntz"))
        rows["inventory"] = rows["inventory"].where(F.col("as_of_date") <= day)
        rows["promos"] = rows["promos"].where(F.col("end_date") <= day)
    return rows


def _full(t):
    daily = sales.daily_sales(t["pos_lines"])
    position = stock.inventory_position(t["inventory"], t["promos"], t["calendar"])
    return {
        "daily_sales": daily,
        "inventory_position": position,
        "otif_lines": delivery.otif_lines(t["shipments"]),
        "stockout_daily": stock.stockout_daily(daily, position),
        "demand_features": features.demand_features(daily, t["calendar"], position),
    }


def _rows(df, columns):
    return normalized(df.select(*columns).collect())


def _assert_full(tables, t):
    for name, whole in _full(t).items():
        assert _rows(tables.read(name), whole.columns) == _rows(whole, whole.columns), name


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_refresh_equals_full_builds_and_reports_every_change(spark, request, tmp_path, scale):
    root = request.getfixturevalue(scale)
    early, late = _inputs(spark, root, "2025-05-01 00:00:00", "2025-04-30"), _inputs(spark, root)
    tables = DerivedTables(spark, str(tmp_path))
    tables.build(early, "2025-05-01 00:00:00", "2025-04-30")
    report = tables.changes(*tables.refresh(late)).collect()
    _assert_full(tables, late)
    before, after = _full(early), _full(late)
    expected = {}
    for name, dated in DATED.items():
        old, new = (Counter(map(tuple, side[name].collect())) for side in (before, after))
        at = after[name].columns.index(dated)
        for sign, rows in (("rows", new), ("added", new - old), ("removed", old - new)):
            for row, n in rows.items():
                month = row[at] and row[at].replace(day=1)
                expected.setdefault((name, month), Counter())[sign] += n
    assert {(r.table_name, r.month): (r.row_count, r.added, r.removed) for r in report} == {
        k: (c["rows"], c["added"], c["removed"]) for k, c in expected.items()
    }


def test_a_failed_refresh_shows_nothing_and_can_be_repeated(spark, small, tmp_path, monkeypatch):
    early, late = _inputs(spark, small, "2025-06-01 00:00:00", "2025-05-31"), _inputs(spark, small)
    tables = DerivedTables(spark, str(tmp_path))
    tables.build(early, "2025-06-01 00:00:00", "2025-05-31")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(DerivedTables, "_refresh_features", lambda *_: (_ for _ in ()).throw(RuntimeError("features")))
        tables.refresh(late)
    _assert_full(tables, early)
    tables.refresh(late)
    _assert_full(tables, late)
    # With nothing new but the last day's snapshots, only their month is written again.
    before, after = tables.refresh(late)
    old, new = (tables.tables["daily_sales"].meta(s["versions"]["daily_sales"])["parts"] for s in (before, after))
    assert old == new and tables.changes(before, after).where("added + removed > 0").isEmpty()


def test_a_new_promotion_alone_changes_past_positions(spark, small, tmp_path):
    t = _inputs(spark, small)
    tables = DerivedTables(spark, str(tmp_path))
    tables.build(t, "2026-01-01 00:00:00", "2025-06-30")
    key = t["inventory"].where("as_of_date = '2025-06-10'").select("store_id", "sku_id").limit(1)
    new = key.selectExpr("date'2025-06-01' as start_date", "date'2025-07-02' as end_date", "*", "'DISPLAY' as promo_type", "cast(1.5 as decimal(6,3)) as lift_factor")
    t["promos"] = spark.createDataFrame(new.collect(), new.schema).unionByName(t["promos"])
    changed = tables.changes(*tables.refresh(t)).where("added > 0")
    assert {"inventory_position"} <= {r.table_name for r in changed.collect()}
    _assert_full(tables, t)
