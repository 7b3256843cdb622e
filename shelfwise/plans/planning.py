"""Planning jobs: seasonal and reconciled forecasts, price cuts, budgets, cover targets and trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import budget, delivery, pricing, reconcile, replay, risk, sales, season, spells, trials
from shelfwise.plans.common import ACTIVITY_END, ACTIVITY_START, tables, write_table
from shelfwise.plans.forecasting import DAYS_OF_COVER_SQL

# The run before the last four weeks can be scored in full; the other looks ahead.
SEASONAL_RUNS = ("2025-06-02", "2025-06-30")
REPLAY_START = "2025-01-01"


def low_demand_spells(spark: SparkSession, root: str, last_day: str = ACTIVITY_END) -> DataFrame:
    """Spells of unusually low demand while stock was on hand."""
    t = tables(spark, root)
    return spells.low_demand_spells(sales.daily_sales(t.pos_lines), t.inventory, t.calendar, last_day)


def seasonal_forecast(spark: SparkSession, root: str, run_days: tuple[str, ...] = SEASONAL_RUNS) -> DataFrame:
    """Demand of every series for the four weeks after each run, from season, weekday, holidays and promotions."""
    t = tables(spark, root)
    daily = sales.daily_sales(sales.lines_between(t.pos_lines, ACTIVITY_START, ACTIVITY_END))
    return season.seasonal_forecast(daily, sales.carried_series(t.inventory), t.promos, t.calendar, ACTIVITY_START, ACTIVITY_END, list(run_days))


def price_response(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each SKU's demand reacts to its price."""
    t = tables(spark, root)
    return pricing.price_response(t.pos_lines, t.skus)


PRICE_RESPONSE_SQL = """
with k as (select sku_id, upper(trim(category, ' ')) as category from skus),
days as (
  select store_id, sku_id, cast(txn_ts as date) as d, ln(sum(qty)::double) as q, ln(median(revenue::double / qty::double)) as p
  from pos_lines where qty > 0 and revenue > 0 and txn_ts is not null and store_id is not null and sku_id in (select sku_id from k)
  group by all),
dev as (select sku_id, q - avg(q) over w as q, p - avg(p) over w as p from days window w as (partition by store_id, sku_id)),
own as (select sku_id, category, count(*) as days, sum(p * p) as spp, sum(p * q) as spq from dev join k using (sku_id) group by all),
c as (select category, case when sum(spp) >= 0.000001 then sum(spq) / sum(spp) end as slope, avg(spp) as w from own group by all)
select sku_id, days, slope as category_elasticity, (spq + w * slope) / (spp + w) as elasticity
from own join c on own.category is not distinct from c.category
"""


def markdown_plan(spark: SparkSession, root: str) -> DataFrame:
    """The price cut that clears each overstocked series, with its effect on daily margin."""
    t = tables(spark, root)
    cover = risk.cover_from_lines(t.inventory, t.pos_lines, ACTIVITY_END)
    return pricing.markdown_plan(cover, pricing.price_response(t.pos_lines, t.skus), t.skus)


MARKDOWN_PLAN_SQL = f"""
with c as ({DAYS_OF_COVER_SQL}), e as ({PRICE_RESPONSE_SQL}),
m as (
  select c.*, e.elasticity, k.unit_price::double as price, k.unit_cost::double as cost,
         case when elasticity < 0 then 1 - (cover / 56) ** (1 / elasticity) end as cut
  from c left join e using (sku_id) left join skus k using (sku_id) where cover > 56)
select store_id, sku_id, cover, elasticity, cut, price * (1 - cut) as new_price,
       demand * (1 - cut) ** elasticity * (price * (1 - cut) - cost) - demand * (price - cost) as margin_change,
       coalesce(price * (1 - cut) < cost, false) as below_cost
from m
"""


def budgeted_reorders(spark: SparkSession, root: str) -> DataFrame:
    """Which suggested reorders to place within each region's budget."""
    t = tables(spark, root)
    cover = risk.cover_from_lines(t.inventory, t.pos_lines, ACTIVITY_END)
    projection = risk.stock_projection(cover, delivery.current_shipments(t.shipments), ACTIVITY_END)
    return budget.budgeted_reorders(risk.reorder_suggestions(cover), projection, t.skus, t.stores)


def reconciled_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Next-day forecasts of series, stores and regions that add up.

    The base forecasts are stored first, since every level reads them.
    """
    t = tables(spark, root)
    series = write_table(spark, root, "base_forecasts", reconcile.base_forecasts(t.forecasts, sales.daily_sales(t.pos_lines)))
    return reconcile.reconciled_forecasts(series, t.stores)


def adjusted_trial_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery trial's effect on OTIF, corrected for how its stores did before."""
    t = tables(spark, root)
    return trials.adjusted_comparison(trials.store_rates(t.trial_stores, t.trial_weeks))


def replay_cover_targets(spark: SparkSession, root: str) -> DataFrame:
    """Stockouts and inventory days of the last half year under five cover targets."""
    t = tables(spark, root)
    daily = sales.daily_sales(t.pos_lines)
    return replay.replay_cover_targets(daily, sales.carried_series(t.inventory), t.calendar, REPLAY_START, ACTIVITY_END)
