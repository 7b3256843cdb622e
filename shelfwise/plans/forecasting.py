"""Forecast and risk jobs: baseline scoring, anomalies, cover and the candidate lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES_DAY
from shelfwise.operators import delivery, forecast, risk, sales, stock
from shelfwise.plans.common import ACTIVITY_END, tables
from shelfwise.plans.derived import CURRENT_SHIPMENTS_SQL, DAILY_SALES_SQL
from shelfwise.plans.reports import STOCKOUT_EPISODES_SQL

# The four weeks that end on the default as-of day.
RECENT_START = "2025-06-03"
# The two weeks after the activity span.
HORIZON_START = "2025-07-01"
HORIZON_END = "2025-07-14"


def _scored(t) -> DataFrame:
    return forecast.baseline_scored_history(sales.daily_sales(t.pos_lines), t.calendar)


def _cover(t, as_of: str = ACTIVITY_END) -> DataFrame:
    return risk.cover_from_lines(t.inventory, t.pos_lines, as_of)


def baseline_scored_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past sales day with its trailing-mean forecast and residual."""
    return _scored(tables(spark, root))


BASELINE_SCORED_HISTORY_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
r as (
  select d, store_id, sku_id, qty::double as qty,
         avg(qty) over (partition by store_id, sku_id order by d rows between 7 preceding and 1 preceding) as m
  from daily where store_id is not null and sku_id is not null and d in (select d from calendar)
)
select d, store_id, sku_id, qty, case when m is not null then greatest(m, 0) end as forecast,
       qty - case when m is not null then greatest(m, 0) end as residual
from r where qty is not null
"""


def detect_anomalies(spark: SparkSession, root: str, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Sales days whose baseline residual is extreme for the series."""
    return forecast.detect_anomalies(_scored(tables(spark, root)), window, threshold)


DETECT_ANOMALIES_SQL = f"""
with s as ({BASELINE_SCORED_HISTORY_SQL}),
r as (
  select d, store_id, sku_id, residual,
         count(residual) over w as n, avg(residual) over w as m, stddev_samp(residual) over w as sd
  from s where residual is not null
  window w as (partition by store_id, sku_id order by d rows between 28 preceding and 1 preceding)
),
z as (select d, store_id, sku_id, residual, case when n >= 2 and sd > 0 then (residual - m) / sd end as z from r)
select d, store_id, sku_id, residual, z, coalesce(abs(z) >= 3, false) as is_anomaly,
       case when z >= 3 then 'high' when z <= -3 then 'low' end as direction
from z
"""


def baseline_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Per-series accuracy of the trailing-mean baseline."""
    return forecast.baseline_forecast_error(_scored(tables(spark, root)))


BASELINE_FORECAST_ERROR_SQL = f"""
with s as ({BASELINE_SCORED_HISTORY_SQL})
select store_id, sku_id, count(*) as n, avg(abs(residual)) as mae, avg(residual) as bias,
       case when sum(abs(qty)) <> 0 then sum(abs(residual)) / sum(abs(qty)) end as wape
from s where forecast is not null and qty is not null group by all
"""


def recursive_forecast_14d(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    """Fourteen-day recursive trailing-mean demand path per series."""
    return forecast.recursive_forecast(sales.daily_sales(tables(spark, root).pos_lines), horizon)


def expected_demand(spark: SparkSession, root: str, start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """Expected daily units for the next two weeks per series."""
    t = tables(spark, root)
    return forecast.expected_demand(sales.daily_sales(t.pos_lines), t.promos, t.calendar, start, end)


EXPECTED_DEMAND_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
b as (select store_id, sku_id, round(sum(qty)::decimal(38,18) / count(qty), 6)::decimal(24,6) as base
      from daily where store_id is not null and sku_id is not null group by all having count(qty) > 0),
g as (select b.*, c.d, c.dow from b join calendar c on c.d between date '2025-07-01' and date '2025-07-14'),
j as (select g.*, coalesce(p.lift_factor, 1.000::decimal(6,3)) as lift
      from g left join promos p on p.store_id = g.store_id and p.sku_id = g.sku_id
        and p.start_date <= g.d and g.d <= p.end_date)
select d, store_id, sku_id, lift,
       greatest(0, floor(base * (case dow when 6 then 1.1 when 7 then 1.2 else 1.0 end)::decimal(2,1) * lift))::bigint
         as expected
from j
"""


def lost_sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue lost on stockout days."""
    t = tables(spark, root)
    return forecast.lost_sales_estimate(t.inventory, sales.daily_sales(t.pos_lines), t.skus)


LOST_SALES_ESTIMATE_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
o as (select distinct as_of_date as d, store_id, sku_id from inventory where on_hand <= 0),
e as (
  select o.*, (select avg(q) from (select s.qty as q from daily s
                where s.store_id = o.store_id and s.sku_id = o.sku_id and s.d < o.d
                order by s.d desc limit 7)) as expected
  from o
),
a as (select e.*, coalesce((select s.qty from daily s where s.store_id = e.store_id and s.sku_id = e.sku_id
                            and s.d = e.d), 0)::double as actual from e where expected is not null)
select d, store_id, sku_id, expected::double as expected, actual, greatest(0, expected - actual) as lost_units,
       greatest(0, expected - actual) * k.unit_price::double as lost_revenue
from a left join skus k using (sku_id)
"""


def days_of_cover(spark: SparkSession, root: str, as_of: str = ACTIVITY_END, lead_days: int = 7) -> DataFrame:
    """Days of cover and stockout risk per series on the as-of day."""
    t = tables(spark, root)
    return risk.public_cover(risk.cover_from_lines(t.inventory, t.pos_lines, as_of, lead_days))


DAYS_OF_COVER_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
s as (select store_id, sku_id, min(on_hand) as on_hand, coalesce(max(on_order), 0) as on_order
      from inventory where as_of_date = date '2025-06-30' group by all having min(on_hand) is not null),
q as (select store_id, sku_id, sum(qty) as t from daily
      where d between date '2025-06-03' and date '2025-06-30' group by all),
c as (select s.*, coalesce(q.t, 0)::double / 28 as demand from s left join q using (store_id, sku_id))
select store_id, sku_id, on_hand, on_order, demand,
       case when demand > 0 then on_hand::double / demand end as cover,
       case when demand > 0 then (on_hand + on_order)::double / demand end as cover_with_order,
       coalesce((demand > 0 and on_hand::double / demand < 7) or (demand > 0 and on_hand <= 0), false) as at_risk
from c
"""


def reorder_suggestions(spark: SparkSession, root: str, target_days: int = 14) -> DataFrame:
    """Reorder quantities for series short of target cover."""
    return risk.reorder_suggestions(_cover(tables(spark, root)), target_days)


REORDER_SUGGESTIONS_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
s as (select store_id, sku_id, min(on_hand) as on_hand, coalesce(max(on_order), 0) as on_order
      from inventory where as_of_date = date '2025-06-30' group by all having min(on_hand) is not null),
q as (select store_id, sku_id, sum(qty) as t from daily
      where d between date '2025-06-03' and date '2025-06-30' group by all),
c as (select s.*, coalesce(q.t, 0) as t from s left join q using (store_id, sku_id))
select store_id, sku_id, t::double / 28 as demand, on_hand, on_order,
       ceil((t * 14 - (on_hand + on_order) * 28) / 28)::bigint as reorder_qty
from c where t > 0 and t * 14 - (on_hand + on_order) * 28 > 0
"""


def reorder_points(spark: SparkSession, root: str, as_of: str = ACTIVITY_END) -> DataFrame:
    """Safety stock and reorder point per series from recent demand spread and store lead times."""
    t = tables(spark, root)
    return risk.reorder_points(t.inventory, t.pos_lines, t.shipments, as_of)


def stock_projection(spark: SparkSession, root: str, as_of: str = ACTIVITY_END, horizon: int = 14) -> DataFrame:
    """Projected stock, arrivals and shortage per series and day over the next two weeks."""
    t = tables(spark, root)
    return risk.stock_projection(_cover(t, as_of), delivery.current_shipments(t.shipments), as_of, horizon)


# Walks day by day, each day starting from the stock of the one before.
STOCK_PROJECTION_SQL = f"""
with recursive daily as ({DAILY_SALES_SQL}), cur as ({CURRENT_SHIPMENTS_SQL}),
c as (
  select store_id, sku_id, greatest(min(on_hand), 0)::decimal(22,3) as first,
         greatest(round(coalesce((select sum(qty) from daily s where s.store_id = i.store_id and s.sku_id = i.sku_id
           and s.d between date '2025-06-03' and date '2025-06-30'), 0)::decimal(30,12) / 28, 3), 0)::decimal(22,3) as demand
  from inventory i where as_of_date = date '2025-06-30' group by all having min(on_hand) is not null),
a as (select store_id, sku_id, promised_date as d, sum(coalesce(shipped_qty, ordered_qty))::decimal(22,3) as arrivals
      from cur where delivered_date is null group by all),
g as (select c.*, k.d, coalesce(a.arrivals, 0)::decimal(22,3) as arrivals
      from c join calendar k on k.d between date '2025-07-01' and date '2025-07-14'
      left join a on a.store_id = c.store_id and a.sku_id = c.sku_id and a.d = k.d),
w as (
  select store_id, sku_id, date '2025-06-30' as d, demand, 0::decimal(22,3) as arrivals, first as stock, 0::decimal(22,3) as short
  from c
  union all
  select g.store_id, g.sku_id, g.d, g.demand, g.arrivals,
         greatest(0, w.stock + g.arrivals - g.demand)::decimal(22,3), greatest(0, g.demand - w.stock - g.arrivals)::decimal(22,3)
  from w join g on g.store_id = w.store_id and g.sku_id = w.sku_id and g.d = w.d + 1)
select store_id, sku_id, d, demand, arrivals, stock, short from w where d > date '2025-06-30'
"""


def stockout_causes(spark: SparkSession, root: str) -> DataFrame:
    """Each stockout episode with the order last due before it, telling late and short deliveries from other causes."""
    t = tables(spark, root)
    episodes = stock.stockout_episodes(t.inventory, sales.daily_sales(t.pos_lines))
    return stock.stockout_causes(episodes, delivery.current_shipments(t.shipments))


STOCKOUT_CAUSES_SQL = f"""
with e as ({STOCKOUT_EPISODES_SQL}), cur as ({CURRENT_SHIPMENTS_SQL}),
r as (
  select e.store_id, e.sku_id, e.start_date, e.days, l.po_id, l.promised_date, l.delivered_date, l.shipped_qty, l.ordered_qty,
         row_number() over (partition by e.store_id, e.sku_id, e.start_date order by l.promised_date desc, l.po_id desc) as place
  from e left join cur l on l.store_id = e.store_id and l.sku_id = e.sku_id and l.promised_date <= e.start_date)
select store_id, sku_id, start_date, days, po_id, promised_date, delivered_date,
       case when po_id is null then 'no_order'
            when delivered_date is null or delivered_date > start_date then 'late'
            when shipped_qty is null or shipped_qty < ordered_qty then 'short' else 'other' end as cause
from r where place = 1
"""


def forecast_accuracy_by_method(spark: SparkSession, root: str, as_of: str = ACTIVITY_END) -> DataFrame:
    """Error of the stored next-day forecasts per series, split by demand model and trailing mean."""
    t = tables(spark, root)
    return forecast.stored_forecast_error(t.forecasts, sales.daily_sales(t.pos_lines), as_of)


FORECAST_ACCURACY_BY_METHOD_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
f as (select *, case upper(trim(method)) when 'MODEL' then 'MODEL' when 'TRAILING_MEAN' then 'TRAILING_MEAN' end as label
      from forecasts where forecast is not null and d <= date '2025-06-30' and created_at < d),
p as (select *, row_number() over (partition by d, store_id, sku_id
        order by created_at desc, forecast desc, label desc nulls last) as place from f),
r as (select p.store_id, p.sku_id, p.label, case when s.d is null then 0 else s.qty end as actual, p.forecast
      from p left join daily s on s.d = p.d and s.store_id = p.store_id and s.sku_id = p.sku_id where place = 1)
select store_id, sku_id, label as method, count(*) as n, avg(abs(actual - forecast)) as mae, avg(actual - forecast) as bias,
       case when sum(abs(actual)) <> 0 then sum(abs(actual - forecast))::double / sum(abs(actual))::double end as wape
from r where actual is not null group by all
"""


def markdown_candidates(spark: SparkSession, root: str, target_days: int = 14) -> DataFrame:
    """Series with far more stock than demand needs."""
    t = tables(spark, root)
    return risk.markdown_candidates(_cover(t), t.skus, target_days)


MARKDOWN_CANDIDATES_SQL = f"""
with c as ({DAYS_OF_COVER_SQL})
select c.store_id, c.sku_id, cover, on_hand::double - 56 * demand as excess_units,
       (on_hand::double - 56 * demand) * k.unit_cost::double as excess_value
from c left join skus k using (sku_id) where cover > 56
"""


def exposure_candidates(spark: SparkSession, root: str, start: str = RECENT_START, end: str = ACTIVITY_END) -> DataFrame:
    """Series that sold unusually little recently while stock was on hand."""
    t = tables(spark, root)
    return risk.exposure_candidates(forecast.detect_anomalies(_scored(t)), _cover(t), start, end)


EXPOSURE_CANDIDATES_SQL = f"""
with a as ({DETECT_ANOMALIES_SQL}), c as ({DAYS_OF_COVER_SQL}),
l as (select store_id, sku_id, count(distinct d) as low_days, min(z) as min_z from a
      where direction = 'low' and d between date '2025-06-03' and date '2025-06-30' group by all)
select l.*, c.on_hand from l join c using (store_id, sku_id) where c.on_hand > 0
"""


def series_detail(spark: SparkSession, root: str) -> DataFrame:
    """Actual, baseline forecast, stock, open orders and anomaly flag per series-day."""
    t = tables(spark, root)
    scored = forecast.with_anomalies(_scored(t))
    return scored.join(stock.day_snapshot(t.inventory), list(SERIES_DAY), "left").select(
        *SERIES_DAY, "qty", "forecast", "on_hand", "on_order", "is_anomaly"
    )


SERIES_DETAIL_SQL = f"""
with s as ({BASELINE_SCORED_HISTORY_SQL}), a as ({DETECT_ANOMALIES_SQL}),
i as (select as_of_date as d, store_id, sku_id, min(on_hand) as on_hand, max(on_order) as on_order
      from inventory group by all)
select s.d, s.store_id, s.sku_id, s.qty, s.forecast, i.on_hand, i.on_order, coalesce(a.is_anomaly, false) as is_anomaly
from s left join i using (d, store_id, sku_id) left join a using (d, store_id, sku_id)
"""
