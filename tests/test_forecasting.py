import pytest

from shelfwise.plans import forecasting
from tests.oracle import assert_matches_sql

CASES = [
    (forecasting.baseline_scored_history, forecasting.BASELINE_SCORED_HISTORY_SQL),
    (forecasting.detect_anomalies, forecasting.DETECT_ANOMALIES_SQL),
    (forecasting.baseline_forecast_error, forecasting.BASELINE_FORECAST_ERROR_SQL),
    (forecasting.expected_demand, forecasting.EXPECTED_DEMAND_SQL),
    (forecasting.lost_sales_estimate, forecasting.LOST_SALES_ESTIMATE_SQL),
    (forecasting.days_of_cover, forecasting.DAYS_OF_COVER_SQL),
    (forecasting.reorder_suggestions, forecasting.REORDER_SUGGESTIONS_SQL),
    (forecasting.markdown_candidates, forecasting.MARKDOWN_CANDIDATES_SQL),
    (forecasting.exposure_candidates, forecasting.EXPOSURE_CANDIDATES_SQL),
    (forecasting.series_detail, forecasting.SERIES_DETAIL_SQL),
    (forecasting.stock_projection, forecasting.STOCK_PROJECTION_SQL),
    (forecasting.stockout_causes, forecasting.STOCKOUT_CAUSES_SQL),
    (forecasting.forecast_accuracy_by_method, forecasting.FORECAST_ACCURACY_BY_METHOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), root, sql, rel=1e-9)


def test_reorder_points_match_brute_force(spark, odd):
    import math
    from collections import defaultdict
    import datetime as dt

    from shelfwise.sources.tables import read_table

    got = {(r.store_id, r.sku_id): r for r in forecasting.reorder_points(spark, odd).collect()}
    assert got
    first, last = dt.date(2025, 6, 3), dt.date(2025, 6, 30)
    sums = defaultdict(lambda: defaultdict(lambda: None))
    for r in read_table(spark, odd, "pos_lines").collect():
        if r.txn_ts and first <= r.txn_ts.date() <= last and r.qty is not None:
            key = (r.store_id, r.sku_id)
            cur = sums[key][r.txn_ts.date()]
            sums[key][r.txn_ts.date()] = float(r.qty) + (cur or 0.0)
    opened, delivered, store = {}, {}, {}
    for r in read_table(spark, odd, "shipments").collect():
        k = (r.po_id, r.sku_id)
        opened[k] = min(opened.get(k, r.updated_at), r.updated_at)
        if r.delivered_date is not None:
            delivered[k] = max(delivered.get(k, r.delivered_date), r.delivered_date)
        store[k] = r.store_id
    leads = defaultdict(list)
    for k, d in delivered.items():
        days = (d - opened[k].date()).days
        if days >= 0:
            leads[store[k]].append(days)
    for key, r in got.items():
        values = list(sums[key].values()) + [0.0] * (28 - len(sums[key]))
        mean = sum(values) / 28
        sd = math.sqrt(max(sum((v - mean) ** 2 for v in values) / 27, 0.0))
        assert math.isclose(r.demand, mean, abs_tol=1e-9) and math.isclose(r.demand_sd, sd, rel_tol=1e-6, abs_tol=1e-9)
        lead = sorted(leads[key[0]])
        if lead and r.lead_days > 1:
            below = sum(1 for v in lead if v < r.lead_days) / len(lead)
            upto = sum(1 for v in lead if v <= r.lead_days) / len(lead)
            assert below - 0.01 <= 0.9 <= upto + 0.01
        if r.lead_days is not None:
            assert math.isclose(r.safety_stock, 1.645 * sd * math.sqrt(r.lead_days), rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(r.reorder_point, mean * r.lead_days + r.safety_stock, rel_tol=1e-6, abs_tol=1e-9)
