import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import forecast, risk, sales
from shelfwise.plans import monitoring
from shelfwise.sources.tables import BASE_TABLES, read_table, table_path


def _duckdb_counts(root, tests):
    con = duckdb.connect()
    for name in BASE_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{table_path(root, name)}')")
    out = {}
    for name, sql in tests:
        try:
            out[name] = con.execute(f"select count(*) from ({sql})").fetchall()[0][0]
        except duckdb.Error:
            continue
    return out


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_data_tests_match_duckdb_where_it_parses(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {r.test_name: r for r in monitoring.run_data_tests(spark, root).collect()}
    defs = [(r.test_name, r.sql_text) for r in read_table(spark, root, "data_tests").collect()]
    assert set(got) == {n for n, _ in defs}
    assert all(r.severity in ("ERROR", "WARNING") for r in got.values())
    assert all(r.passed == (r.violations == 0) for r in got.values())
    expected = _duckdb_counts(root, defs)
    assert len(expected) >= 8
    for name, n in expected.items():
        assert got[name].violations == n, name


def test_broken_test_is_reported_not_fatal(spark, small):
    read_table(spark, small, "pos_lines").createOrReplaceTempView("pos_lines")
    # Made-up tests: one valid, one that does not parse, one that fails at run time.
    tests = [
        ("ok", "ERROR", "select * from pos_lines where qty < 0"),
        ("bad_sql", "ERROR", "select from where"),
        ("bad_cast", "WARNING", "select * from pos_lines where cast(store_id as int) > 0"),
    ]
    rows = {r.test_name: r for r in monitoring.evaluate_tests(spark, tests).collect()}
    assert rows["ok"].violations is not None and rows["ok"].error is None
    assert rows["bad_sql"].passed is False and rows["bad_sql"].violations is None and rows["bad_sql"].error
    assert rows["bad_cast"].passed is False and rows["bad_cast"].error


def test_alerts_reconcile_with_sources(spark, small):
    got = monitoring.alerts(spark, small)
    t = {n: read_table(spark, small, n) for n in ("pos_lines", "inventory", "calendar")}
    daily = sales.daily_sales(t["pos_lines"])
    cover = risk.cover_from_lines(t["inventory"], t["pos_lines"], "2025-06-30")
    at_risk = {(r.store_id, r.sku_id) for r in cover.where("at_risk").collect()}
    anomalies = forecast.detect_anomalies(forecast.baseline_scored_history(daily, t["calendar"]))
    recent = {
        (r.store_id, r.sku_id, r.d)
        for r in anomalies.where(F.col("is_anomaly") & F.col("d").between("2025-06-24", "2025-06-30")).collect()
    }
    failed = {r.test_name for r in monitoring.run_data_tests(spark, small).where(~F.col("passed")).collect()}
    rows = got.collect()
    assert {(r.store_id, r.sku_id) for r in rows if r.alert_type == "stock_risk"} == at_risk
    assert all(r.d == dt.date(2025, 6, 30) and r.test_name is None for r in rows if r.alert_type == "stock_risk")
    assert {(r.store_id, r.sku_id, r.d) for r in rows if r.alert_type == "anomaly"} == recent
    assert {r.test_name for r in rows if r.alert_type == "test_failed"} == failed
    assert all(r.store_id is None and r.d is None for r in rows if r.alert_type == "test_failed")
    assert all(r.detail for r in rows)
