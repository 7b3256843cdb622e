import pytest

from shelfwise.plans import derived
from tests.oracle import assert_matches_sql

CASES = [
    (derived.daily_sales, derived.DAILY_SALES_SQL),
    (derived.inventory_position, derived.INVENTORY_POSITION_SQL),
    (derived.inventory_position_dedup, derived.INVENTORY_POSITION_DEDUP_SQL),
    (derived.otif_lines, derived.OTIF_LINES_SQL),
    (derived.stockout_daily, derived.STOCKOUT_DAILY_SQL),
    (derived.demand_features, derived.DEMAND_FEATURES_SQL),
    (derived.demand_features_no_leak, derived.DEMAND_FEATURES_NO_LEAK_SQL),
    (derived.eligible_series, derived.ELIGIBLE_SERIES_SQL),
    (derived.current_shipments, derived.CURRENT_SHIPMENTS_SQL),
    (derived.otif_current_lines, derived.OTIF_CURRENT_LINES_SQL),
    (derived.promo_days, derived.PROMO_DAYS_SQL),
    (derived.dense_daily_sales, derived.DENSE_DAILY_SALES_SQL),
    (derived.calendar_lag_features, derived.CALENDAR_LAG_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_training_frame_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_matches_sql(derived.training_frame(spark, root), root, derived.TRAINING_FRAME_SQL)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_refresh_all_counts_match_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_matches_sql(derived.refresh_all_derived(spark, root), root, derived.REFRESH_ALL_DERIVED_SQL)
