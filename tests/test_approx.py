"""Approximate and recursive queries checked against brute-force computations."""

import math
from collections import Counter, defaultdict

import pytest

from shelfwise.operators import delivery
from shelfwise.plans import derived, forecasting, reports
from shelfwise.sources.tables import read_table


@pytest.fixture(scope="module")
def medium():
    from tests.conftest import data_dir

    return data_dir("sf0.01")


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_distinct_skus_within_five_percent(spark, request, scale):
    root = request.getfixturevalue(scale)
    exact = defaultdict(set)
    for r in read_table(spark, root, "pos_lines").collect():
        if r.txn_ts and r.store_id is not None and r.sku_id is not None and r.qty is not None and r.qty > 0:
            exact[(r.store_id, r.txn_ts.date().replace(day=1))].add(r.sku_id)
    got = {(r.store_id, r.month): r.skus_sold for r in reports.approx_distinct_skus_sold(spark, root).collect()}
    assert set(got) == set(exact)
    for key, skus in exact.items():
        assert abs(got[key] - len(skus)) <= 0.05 * len(skus)


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_heavy_hitters(spark, request, scale):
    root = request.getfixturevalue(scale)
    counts = Counter(r.sku_id for r in read_table(spark, root, "pos_lines").select("sku_id").collect() if r.sku_id is not None)
    total = sum(counts.values())
    got = {r.sku_id: r.lines for r in reports.approx_top_skus(spark, root).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.009 * total for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_delay_quantiles_rank_error(spark, request, scale):
    root = request.getfixturevalue(scale)
    delays = defaultdict(list)
    for r in delivery.current_shipments(read_table(spark, root, "shipments")).collect():
        if r.delivered_date and r.promised_date:
            delays[r.store_id].append((r.delivered_date - r.promised_date).days)
    got = {r.store_id: r for r in reports.delivery_delay_quantiles(spark, root).collect()}
    assert set(got) == set(delays)
    for store, values in delays.items():
        values.sort()
        n = len(values)
        assert got[store].lines == n
        for q, v in ((0.5, got[store].p50), (0.9, got[store].p90), (0.99, got[store].p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_recursive_forecast_matches_loop(spark, request, scale):
    root = request.getfixturevalue(scale)
    series = defaultdict(list)
    for r in derived.sales.daily_sales(read_table(spark, root, "pos_lines")).collect():
        if r.store_id is not None and r.sku_id is not None and r.d is not None and r.qty is not None:
            series[(r.store_id, r.sku_id)].append((r.d, float(r.qty)))
    want = {}
    for key, points in series.items():
        points.sort()
        seq = [q for _, q in points]
        last = points[-1][0]
        for h in range(1, 15):
            tail = seq[-7:]
            f = sum(tail) / len(tail)
            seq.append(f)
            want[(key[0], key[1], h)] = (last.toordinal() + h, f)
    got = {
        (r.store_id, r.sku_id, r.h): (r.d.toordinal(), r.forecast)
        for r in forecasting.recursive_forecast_14d(spark, root).collect()
    }
    assert set(got) == set(want)
    for k, (d, f) in want.items():
        assert got[k][0] == d and math.isclose(got[k][1], f, rel_tol=1e-9, abs_tol=1e-9)
