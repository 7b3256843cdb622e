import pytest

from shelfwise.plans import reports
from tests.oracle import assert_matches_sql

CASES = [
    (reports.pos_lines_dedup, reports.POS_LINES_DEDUP_SQL),
    (reports.duplicate_sales_report, reports.DUPLICATE_SALES_REPORT_SQL),
    (reports.late_arrivals_report, reports.LATE_ARRIVALS_REPORT_SQL),
    (reports.latest_sales_lines, reports.LATEST_SALES_LINES_SQL),
    (reports.top_skus_per_store, reports.TOP_SKUS_PER_STORE_SQL),
    (reports.restrict_regions, reports.RESTRICT_REGIONS_SQL),
    (reports.sample_series, reports.SAMPLE_SERIES_SQL),
    (reports.assign_store_groups, reports.ASSIGN_STORE_GROUPS_SQL),
    (reports.compare_store_groups, reports.COMPARE_STORE_GROUPS_SQL),
    (reports.intraday_snapshot_report, reports.INTRADAY_SNAPSHOT_REPORT_SQL),
    (reports.promo_overlap_report, reports.PROMO_OVERLAP_REPORT_SQL),
    (reports.stockout_episodes, reports.STOCKOUT_EPISODES_SQL),
    (reports.shipment_checks, reports.SHIPMENT_CHECKS_SQL),
    (reports.otif_kpis, reports.OTIF_KPIS_SQL),
    (reports.otif_weekly_trend, reports.OTIF_WEEKLY_TREND_SQL),
    (reports.monthly_kpi_overview, reports.MONTHLY_KPI_OVERVIEW_SQL),
    (reports.inventory_kpis, reports.INVENTORY_KPIS_SQL),
    (reports.weekly_sales_rollup, reports.WEEKLY_SALES_ROLLUP_SQL),
    (reports.inventory_days_by_category, reports.INVENTORY_DAYS_BY_CATEGORY_SQL),
    (reports.list_price_revenue, reports.LIST_PRICE_REVENUE_SQL),
    (reports.promo_realized_lift, reports.PROMO_REALIZED_LIFT_SQL),
    (reports.check_keys, reports.CHECK_KEYS_SQL),
    (reports.check_references, reports.CHECK_REFERENCES_SQL),
    (reports.column_null_profile, reports.COLUMN_NULL_PROFILE_SQL),
    (reports.profile_tables, reports.PROFILE_TABLES_SQL),
    (reports.promo_checks, reports.PROMO_CHECKS_SQL),
    (reports.mask_costs, reports.MASK_COSTS_SQL),
    (reports.approx_distinct_skus_sold, reports.APPROX_DISTINCT_SKUS_SOLD_SQL),
    (reports.delivery_delay_quantiles, reports.DELIVERY_DELAY_QUANTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), root, sql)
