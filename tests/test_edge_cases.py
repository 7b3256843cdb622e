"""Hand-built edge cases for the derived tables and the training registry (series S1/SKU1, January 2024)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfwise.operators import calendar as cal_ops
from shelfwise.operators import delivery, features, sales, stock, training
from shelfwise.session import ship_package
from shelfwise.sources.tables import SCHEMAS


def day(n):
    return dt.date(2024, 1, n)


def at(n, h=0, m=0, s=0):
    return dt.datetime(2024, 1, n, h, m, s)


@pytest.fixture(scope="module")
def january(spark):
    return cal_ops.build_calendar(spark, "2024-01-01", "2024-01-31")


def test_daily_sales_edges(spark):
    loaded = at(31)
    rows = [
        (at(1), "S1", "SKU1", D("2"), D("20"), loaded),
        (at(1, 23, 59, 59), "S1", "SKU1", D("1.5"), D("15"), loaded),
        (at(2), "S1", "SKU1", D("4"), D("40"), loaded),
        (at(2, 9), "S1", "SKU1", None, D("5"), loaded),
        (at(3, 10), "S1", "SKU1", None, None, loaded),
        (at(3, 11), None, "SKU1", D("-1"), D("-10"), loaded),
    ]
    got = {(r.d, r.store_id): (r.qty, r.revenue) for r in sales.daily_sales(spark.createDataFrame(rows, SCHEMAS["pos_lines"])).collect()}
    assert got == {
        (day(1), "S1"): (D("3.5"), D("35")),
        (day(2), "S1"): (D("4"), D("45")),
        (day(3), "S1"): (None, None),
        (day(3), None): (D("-1"), D("-10")),
    }


def test_inventory_position_edges(spark, january):
    snaps = spark.createDataFrame([(day(n), "S1", "SKU1", D(10), D(0)) for n in range(1, 6)], SCHEMAS["inventory"])
    promos = spark.createDataFrame(
        [
            (day(2), day(3), "S1", "SKU1", "DISCOUNT", D("1.2")),
            (day(3), day(4), "S1", "SKU1", "BUNDLE", D("1.3")),
            (day(5), day(4), "S1", "SKU1", "DISPLAY", D("1.4")),
            (day(1), None, "S1", "SKU1", "DISCOUNT", D("1.5")),
        ],
        SCHEMAS["promos"],
    )
    full = stock.inventory_position(snaps, promos, january).collect()
    dedup = stock.inventory_position(snaps, promos, january, dedupe_promos=True).collect()
    by_day = {n: [r.promo_active for r in full if r.d == day(n)] for n in range(1, 6)}
    assert by_day == {1: [False], 2: [True], 3: [True, True], 4: [True], 5: [False]}
    assert sorted((r.d.day, r.promo_active) for r in dedup) == [(1, False), (2, True), (3, True), (4, True), (5, False)]


def test_otif_edges(spark):
    cases = [
        (D("10"), day(5), (1, 1, 1)),
        (D("12"), day(4), (1, 1, 1)),
        (D("9.999"), day(5), (1, 0, 0)),
        (D("10"), day(6), (0, 1, 0)),
        (D("10"), None, (0, 1, 0)),
        (None, None, (0, 0, 0)),
    ]
    rows = [(f"P{i}", "S1", "SKU1", D("10"), day(5), shipped, day(1), delivered, at(1)) for i, (shipped, delivered, _) in enumerate(cases)]
    got = {r.po_id: (r.on_time, r.in_full, r.otif_flag) for r in delivery.otif_lines(spark.createDataFrame(rows, SCHEMAS["shipments"])).collect()}
    assert got == {f"P{i}": want for i, (_, _, want) in enumerate(cases)}


def test_stockout_edges(spark):
    cases = [(3, 0, 1), (3, -2, 1), (3, 1, 0), (0, 0, 0), (3, None, 0)]
    daily = [(day(i + 1), "S1", "SKU1", D(q), D(0)) for i, (q, _, _) in enumerate(cases)]
    position = [(day(i + 1), "S1", "SKU1", None if oh is None else D(oh), D(0), False) for i, (_, oh, _) in enumerate(cases)]
    # A day with stock but no sales, and a day with sales but no snapshot, give no row.
    position.append((day(10), "S1", "SKU1", D(0), D(0), False))
    daily.append((day(11), "S1", "SKU1", D(3), D(0)))
    d = spark.createDataFrame(daily, "d date, store_id string, sku_id string, qty decimal(22,3), revenue decimal(22,2)")
    p = spark.createDataFrame(position, "d date, store_id string, sku_id string, on_hand decimal(12,3), on_order decimal(12,3), promo_active boolean")
    got = {r.d.day: r.lost_sale_flag for r in stock.stockout_daily(d, p).collect()}
    assert got == {i + 1: flag for i, (_, _, flag) in enumerate(cases)}


FEATURE_DAYS = [(1, 10), (2, 20), (4, 30), (5, None), (6, 50), (7, 60), (8, 70), (9, 80), (10, 90)]


def _features(spark, january, position_rows, include_current=True):
    daily = spark.createDataFrame(
        [(day(n), "S1", "SKU1", None if q is None else D(q), D(0)) for n, q in FEATURE_DAYS],
        "d date, store_id string, sku_id string, qty decimal(22,3), revenue decimal(22,2)",
    )
    position = spark.createDataFrame(
        position_rows, "d date, store_id string, sku_id string, on_hand decimal(12,3), on_order decimal(12,3), promo_active boolean"
    )
    return features.demand_features(daily, january, position, include_current=include_current).collect()


def test_demand_feature_edges(spark, january):
    rows = {r.d.day: r for r in _features(spark, january, [])}
    want = {
        1: (None, None, 10.0), 2: (10, None, 15.0), 4: (20, None, 20.0), 6: (None, None, 27.5),
        7: (50, None, 34.0), 8: (60, None, 40.0), 9: (70, 10, 51.6667), 10: (80, 20, 63.3333),
    }
    assert set(rows) == set(want)
    for n, (lag1, lag7, avg7) in want.items():
        r = rows[n]
        assert (r.qty_lag1, r.qty_lag7) == (None if lag1 is None else D(lag1), None if lag7 is None else D(lag7))
        assert r.qty_avg7 == pytest.approx(avg7, abs=1e-4)
        assert r.promo_active is False
    no_leak = {r.d.day: r.qty_avg7 for r in _features(spark, january, [], include_current=False)}
    expected = {1: None, 2: 10, 4: 15, 6: 20, 7: 27.5, 8: 34, 9: 40, 10: 51.6667}
    for n, v in expected.items():
        assert no_leak[n] == (None if v is None else pytest.approx(v, abs=1e-4))


def test_repeated_position_rows_repeat_feature_rows(spark, january):
    position = [(day(2), "S1", "SKU1", D(5), D(0), False), (day(2), "S1", "SKU1", D(4), D(0), False)]
    rows = sorted(
        ((r.qty_lag1, round(r.qty_avg7, 4)) for r in _features(spark, january, position) if r.d == day(2)),
    )
    assert rows == [(D(10), 15.0), (D(20), pytest.approx(16.6667, abs=1e-4))]


def test_training_registry_outcomes(spark):
    ship_package(spark)
    t0, t1 = dt.datetime(2024, 2, 1, 2), "2024-03-01 02:00:00"

    def series(store, n):
        return [(store, "K", day(1) + dt.timedelta(days=i), float(i % 5), float(i), 0.0, 1.0, 1.0, 0.0, 0.0) for i in range(n)]

    cols = "store_id string, sku_id string, d date, qty double, qty_lag1 double, qty_lag7 double, qty_avg7 double, dow double, is_holiday double, promo_active double"
    feats = spark.createDataFrame(series("A", 8) + series("B", 20) + series("C", 7) + series("D", 20), cols)
    frame = features.training_frame(feats, min_history=8)
    fitted = training.fit_per_series(spark, frame, params={"n_trees": 5}, fail_series=[("D", "K")])
    out = {r.store_id: r for r in fitted.collect()}
    assert set(out) == {"A", "B", "D"}
    assert [out[s].status for s in ("A", "B", "D")] == ["saved", "saved", "error"]
    registry = spark.createDataFrame(
        [("B", "K", "old/B", t0, t0), ("C", "K", "old/C", t0, t0)],
        "store_id string, sku_id string, model_uri string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    saved = fitted.where("status = 'saved'")
    reg = {r.store_id: r for r in training.upsert_registry(registry, saved, t1).collect()}
    t1_ts = dt.datetime(2024, 3, 1, 2)
    assert (reg["A"].created_at, reg["A"].updated_at) == (t1_ts, t1_ts)
    assert (reg["B"].created_at, reg["B"].updated_at) == (t0, t1_ts)
    assert (reg["C"].created_at, reg["C"].updated_at) == (t0, t0)
    assert "D" not in reg
