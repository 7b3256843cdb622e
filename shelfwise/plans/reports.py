"""Report jobs: sales and stock reports, KPI screens, data-quality checks and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import delivery, experiments, kpis, quality, sales, stock
from shelfwise.plans.common import ACTIVITY_END, tables, write_table
from shelfwise.plans.derived import CURRENT_SHIPMENTS_SQL, DAILY_SALES_SQL, OTIF_CURRENT_LINES_SQL, STOCKOUT_DAILY_SQL


# --- sales reports -----------------------------------------------------------------


def pos_lines_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with repeats removed, each kept once with its first landing time."""
    return sales.pos_lines_dedup(tables(spark, root).pos_lines)


POS_LINES_DEDUP_SQL = """
select txn_ts, store_id, sku_id, qty, revenue, min(loaded_at) as loaded_at, count(*) as copies
from pos_lines group by all
"""


def duplicate_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines present more than once, with their copies and landing times."""
    return sales.duplicate_sales_report(tables(spark, root).pos_lines)


DUPLICATE_SALES_REPORT_SQL = """
select txn_ts, store_id, sku_id, qty, revenue, count(*) as copies, count(distinct loaded_at) as loads,
       min(loaded_at) as first_loaded, max(loaded_at) as last_loaded
from pos_lines group by all having count(*) > 1
"""


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: lines landed, lines more than a day late and the worst lateness."""
    return sales.late_arrivals_report(tables(spark, root).pos_lines)


LATE_ARRIVALS_REPORT_SQL = """
select cast(loaded_at as date) as load_day, count(*) as lines,
       count(*) filter (where epoch(loaded_at) - epoch(txn_ts) > 86400) as late_lines,
       floor(max(epoch(loaded_at) - epoch(txn_ts)) / 86400) as max_late_days,
       min(cast(txn_ts as date)) as oldest_sale_day
from pos_lines group by all
"""


def latest_sales_lines(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The newest sales lines, ranked."""
    return sales.latest_lines(tables(spark, root).pos_lines, n)


LATEST_SALES_LINES_SQL = """
select row_number() over (order by txn_ts desc, loaded_at desc, store_id asc nulls last, sku_id asc nulls last,
                          qty asc nulls last, revenue asc nulls last) as rank,
       txn_ts, store_id, sku_id, qty, revenue, loaded_at
from pos_lines where txn_ts is not null
order by rank limit 20
"""


def top_skus_per_store(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The best-selling SKUs of each store by total revenue."""
    return sales.top_skus_per_store(tables(spark, root).pos_lines, n)


TOP_SKUS_PER_STORE_SQL = """
with t as (
  select store_id, sku_id, sum(revenue) as revenue from pos_lines
  where store_id is not null and sku_id is not null group by all having sum(revenue) is not null
)
select store_id, rank, sku_id, revenue from (
  select *, row_number() over (partition by store_id order by revenue desc, sku_id) as rank from t
) where rank <= 10
"""


def approx_distinct_skus_sold(spark: SparkSession, root: str) -> DataFrame:
    """Distinct SKUs sold per store and month, for assortment monitoring (counted exactly)."""
    return sales.approx_distinct_skus_sold(tables(spark, root).pos_lines)


APPROX_DISTINCT_SKUS_SOLD_SQL = """
select store_id, date_trunc('month', txn_ts)::date as month, count(distinct sku_id) as skus_sold
from pos_lines
where txn_ts is not null and store_id is not null and sku_id is not null and qty > 0
group by all
"""


def approx_top_skus(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """SKUs carrying at least 1% of all sales lines, with their line counts."""
    return sales.heavy_hitter_skus(tables(spark, root).pos_lines, share)


def restrict_regions(spark: SparkSession, root: str, regions=("NORTH", "EAST")) -> DataFrame:
    """Sales lines of stores in the given regions."""
    t = tables(spark, root)
    return sales.restrict_regions(t.pos_lines, t.stores, regions)


RESTRICT_REGIONS_SQL = """
select * from pos_lines p
where p.store_id in (select store_id from stores where region in ('NORTH', 'EAST'))
"""


def sample_series(spark: SparkSession, root: str, percent: int = 10, salt: str = "42") -> DataFrame:
    """All sales lines of a repeatable ~10% sample of series."""
    return experiments.sample_series(tables(spark, root).pos_lines, percent, salt)


def _bucket_sql(text: str) -> str:
    return f"(('0x' || substr(md5({text}), 1, 8))::bigint % 100)"


SAMPLE_SERIES_SQL = f"""
select * from pos_lines
where store_id is not null and sku_id is not null
  and {_bucket_sql("store_id || '|' || sku_id || '|42'")} < 10
"""


def assign_store_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stable A/B arm per store."""
    return experiments.assign_store_groups(tables(spark, root).stores)


ASSIGN_STORE_GROUPS_SQL = f"""
select store_id, cast({_bucket_sql("store_id || '|ab'")} as int) as bucket,
       case when {_bucket_sql("store_id || '|ab'")} < 50 then 'A' else 'B' end as arm
from stores
"""


def compare_store_groups(spark: SparkSession, root: str) -> DataFrame:
    """A/B comparison of store-level OTIF rates between the two arms."""
    t = tables(spark, root)
    metric = (
        delivery.otif_current_lines(t.shipments)
        .groupBy("store_id")
        .agg(F.avg("otif_flag").cast("double").alias("value"))
    )
    return experiments.compare_store_groups(metric, experiments.assign_store_groups(t.stores))


COMPARE_STORE_GROUPS_SQL = f"""
with o as ({OTIF_CURRENT_LINES_SQL}),
m as (select store_id, avg(otif_flag) as v from o group by all),
g as ({ASSIGN_STORE_GROUPS_SQL}),
a as (select arm, count(*) as n, avg(v) as mean, var_samp(v) as var from m join g using (store_id) group by arm),
x as (
  select coalesce((select n from a where arm = 'A'), 0) as n_a, coalesce((select n from a where arm = 'B'), 0) as n_b,
         (select mean from a where arm = 'A') as mean_a, (select mean from a where arm = 'B') as mean_b,
         (select var from a where arm = 'A') as var_a, (select var from a where arm = 'B') as var_b
)
select n_a, n_b, mean_a, mean_b, mean_b - mean_a as diff,
       case when n_a >= 2 and n_b >= 2 and var_a / n_a + var_b / n_b > 0
            then (mean_b - mean_a) / sqrt(var_a / n_a + var_b / n_b) end as t
from x
"""


# --- stock reports -----------------------------------------------------------------


def intraday_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Series-days with more than one stock snapshot."""
    return stock.intraday_snapshot_report(tables(spark, root).inventory)


INTRADAY_SNAPSHOT_REPORT_SQL = """
select as_of_date, store_id, sku_id, count(*) as snapshots, count(distinct on_hand) as distinct_on_hand,
       min(on_hand) as min_on_hand, max(on_hand) as max_on_hand
from inventory group by all having count(*) > 1
"""


def promo_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    """Series-days covered by more than one promotion."""
    t = tables(spark, root)
    return stock.promo_overlap_report(t.promos, t.calendar)


PROMO_OVERLAP_REPORT_SQL = """
select c.d, p.store_id, p.sku_id, count(*) as promos, count(distinct p.promo_type) as distinct_types,
       max(p.lift_factor) as max_lift
from promos p join calendar c on c.d between p.start_date and p.end_date
group by all having count(*) > 1
"""


def stockout_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive stockout days per series, with units sold during them."""
    t = tables(spark, root)
    return stock.stockout_episodes(t.inventory, sales.daily_sales(t.pos_lines))


STOCKOUT_EPISODES_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
s as (select distinct as_of_date as d, store_id, sku_id from inventory where on_hand <= 0),
g as (select *, d - cast(row_number() over (partition by store_id, sku_id order by d) as integer) as grp from s)
select g.store_id, g.sku_id, min(g.d) as start_date, max(g.d) as end_date, count(*) as days,
       coalesce(sum(daily.qty), 0) as units_sold
from g left join daily on daily.d = g.d and daily.store_id = g.store_id and daily.sku_id = g.sku_id
group by g.store_id, g.sku_id, g.grp
"""


# --- delivery reports --------------------------------------------------------------


def shipment_checks(spark: SparkSession, root: str, as_of: str = ACTIVITY_END) -> DataFrame:
    """Rule violations of current purchase-order lines, written to a quarantine table."""
    current = delivery.current_shipments(tables(spark, root).shipments)
    return write_table(spark, root, "shipment_quarantine", delivery.shipment_checks(current, as_of))


SHIPMENT_CHECKS_SQL = f"""
with c as ({CURRENT_SHIPMENTS_SQL})
select po_id, sku_id, 'delivered_before_shipped' as rule from c where delivered_date < shipped_date
union all select po_id, sku_id, 'no_promise' from c where promised_date is null
union all select po_id, sku_id, 'over_shipped' from c where shipped_qty > ordered_qty
union all select po_id, sku_id, 'overdue_open' from c where delivered_date is null and promised_date < date '2025-06-30'
"""


def delivery_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Delivery-delay percentiles per store, read exactly from per-store histograms."""
    return delivery.delay_quantiles(delivery.current_shipments(tables(spark, root).shipments))


DELIVERY_DELAY_QUANTILES_SQL = f"""
with c as ({CURRENT_SHIPMENTS_SQL}),
d as (select store_id, delivered_date - promised_date as delay from c
      where delivered_date is not null and promised_date is not null),
h as (select store_id, delay, count(*) as n from d group by all),
r as (select *, sum(n) over (partition by store_id order by delay) as upto,
             sum(n) over (partition by store_id) as total from h)
select store_id, max(total) as lines,
       min(delay) filter (where upto >= 0.5 * total) as p50,
       min(delay) filter (where upto >= 0.9 * total) as p90,
       min(delay) filter (where upto >= 0.99 * total) as p99
from r group by store_id
"""


# --- KPI screens -------------------------------------------------------------------


def otif_kpis(spark: SparkSession, root: str) -> DataFrame:
    """OTIF scorecard per store with region subtotals and a total."""
    t = tables(spark, root)
    return kpis.otif_kpis(delivery.otif_current_lines(t.shipments), t.stores)


OTIF_KPIS_SQL = f"""
with o as ({OTIF_CURRENT_LINES_SQL}),
j as (select s.region, o.* from o join stores s on s.store_id = o.store_id)
select cast(grouping(region) + grouping(store_id) as int) as level, region, store_id, count(*) as lines,
       avg(on_time) as on_time_rate, avg(in_full) as in_full_rate, avg(otif_flag) as otif_rate
from j group by rollup (region, store_id)
"""


def otif_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """OTIF rate per store and ISO week of the promised date."""
    t = tables(spark, root)
    return kpis.otif_weekly_trend(delivery.otif_current_lines(t.shipments), t.calendar)


OTIF_WEEKLY_TREND_SQL = f"""
with o as ({OTIF_CURRENT_LINES_SQL})
select o.store_id, c.year, c.week_of_year, count(*) as lines, avg(otif_flag) as otif_rate,
       avg(on_time) as on_time_rate, avg(in_full) as in_full_rate
from o join calendar c on c.d = o.promised_date group by all
"""


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stockout rate, lost-sale rate and inventory days per store."""
    t = tables(spark, root)
    daily = sales.daily_sales(t.pos_lines)
    position = stock.inventory_position(t.inventory, t.promos, t.calendar)
    return kpis.inventory_kpis(t.inventory, stock.stockout_daily(daily, position), daily)


INVENTORY_KPIS_SQL = f"""
with daily as ({DAILY_SALES_SQL}), so as ({STOCKOUT_DAILY_SQL}),
s as (select store_id, date_trunc('month', as_of_date)::date as month, count(on_hand) as known,
             count(*) filter (where on_hand <= 0) as out, sum(on_hand) as stock from inventory group by all),
l as (select store_id, date_trunc('month', d)::date as month, avg(lost_sale_flag) as lost_sale_rate from so group by all),
u as (select store_id, date_trunc('month', d)::date as month, sum(qty) as units from daily group by all)
select s.store_id, s.month, case when known > 0 then out / known end as stockout_rate, l.lost_sale_rate,
       case when u.units > 0 then s.stock / u.units end as inventory_days
from s left join l on l.store_id = s.store_id and l.month = s.month
left join u on u.store_id = s.store_id and u.month = s.month
"""


def monthly_kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard row per month for the whole chain."""
    t = tables(spark, root)
    return kpis.monthly_kpi_overview(t.pos_lines, delivery.otif_current_lines(t.shipments), t.inventory)


MONTHLY_KPI_OVERVIEW_SQL = f"""
with o as ({OTIF_CURRENT_LINES_SQL}),
s as (select date_trunc('month', txn_ts)::date as month, sum(qty) as units, sum(revenue) as revenue
      from pos_lines where txn_ts is not null group by all),
t as (select date_trunc('month', promised_date)::date as month, avg(otif_flag) as otif_rate
      from o where promised_date is not null group by all),
i as (select date_trunc('month', as_of_date)::date as month,
             count(*) filter (where on_hand <= 0) / nullif(count(on_hand), 0) as stockout_rate
      from inventory group by all),
m as (select month from s union select month from t union select month from i)
select m.month, s.units, s.revenue, t.otif_rate, i.stockout_rate
from m left join s using (month) left join t using (month) left join i using (month)
"""


def weekly_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue by ISO week, region and category with subtotals."""
    t = tables(spark, root)
    return kpis.weekly_sales_rollup(t.pos_lines, t.stores, t.skus, t.calendar)


WEEKLY_SALES_ROLLUP_SQL = """
with j as (
  select c.year, c.week_of_year, s.region, k.category, p.qty, p.revenue
  from pos_lines p join calendar c on c.d = cast(p.txn_ts as date)
  join stores s on s.store_id = p.store_id join skus k on k.sku_id = p.sku_id
)
select cast(grouping(region) + grouping(category) as int) as level, year, week_of_year, region, category,
       sum(qty) as units, sum(revenue) as revenue
from j group by grouping sets ((year, week_of_year, region, category), (year, week_of_year, region),
                               (year, week_of_year))
"""


def inventory_days_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Stock held against units sold per category and month."""
    t = tables(spark, root)
    return kpis.inventory_days_by_category(t.inventory, t.pos_lines, t.skus)


INVENTORY_DAYS_BY_CATEGORY_SQL = """
with st as (select k.category, date_trunc('month', i.as_of_date)::date as month, sum(i.on_hand) as stock
            from inventory i join skus k on k.sku_id = i.sku_id group by all),
un as (select k.category, date_trunc('month', p.txn_ts)::date as month, sum(p.qty) as units
       from pos_lines p join skus k on k.sku_id = p.sku_id group by all)
select coalesce(st.category, un.category) as category, coalesce(st.month, un.month) as month, st.stock, un.units,
       case when un.units > 0 then st.stock / un.units end as inventory_days
from st full join un on st.category is not distinct from un.category and st.month is not distinct from un.month
"""


def list_price_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recorded daily revenue next to revenue at list price."""
    t = tables(spark, root)
    return kpis.list_price_revenue(sales.daily_sales(t.pos_lines), t.skus)


LIST_PRICE_REVENUE_SQL = f"""
with daily as ({DAILY_SALES_SQL})
select daily.d, daily.store_id, daily.sku_id, daily.qty, daily.revenue,
       round(daily.qty * k.unit_price, 2) as list_revenue,
       round(daily.qty * k.unit_price, 2) - daily.revenue as gap
from daily join skus k on k.sku_id = daily.sku_id
where daily.qty > 0 and k.unit_price is not null
"""


def promo_realized_lift(spark: SparkSession, root: str) -> DataFrame:
    """Realized against expected lift of each promotion."""
    t = tables(spark, root)
    return kpis.promo_realized_lift(t.promos, sales.daily_sales(t.pos_lines))


PROMO_REALIZED_LIFT_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
p as (select distinct * from promos where start_date <= end_date),
a as (
  select p.*,
         coalesce((select sum(qty) from daily s where s.store_id = p.store_id and s.sku_id = p.sku_id
                   and s.d between p.start_date and p.end_date), 0)::double
           / (p.end_date - p.start_date + 1) as promo_avg,
         coalesce((select sum(qty) from daily s where s.store_id = p.store_id and s.sku_id = p.sku_id
                   and s.d between p.start_date - 28 and p.start_date - 1), 0)::double / 28 as before_avg
  from p
)
select store_id, sku_id, start_date, end_date, promo_type, lift_factor as expected_lift, promo_avg, before_avg,
       case when before_avg > 0 then promo_avg / before_avg end as realized_lift
from a
"""


# --- data quality ------------------------------------------------------------------

# Key each table should have, in order.
TABLE_KEYS = {
    "stores": ("store_id",),
    "skus": ("sku_id",),
    "calendar": ("d",),
    "inventory": ("as_of_date", "store_id", "sku_id"),
    "model_registry": ("store_id", "sku_id"),
    "shipments": ("po_id", "sku_id", "updated_at"),
    "promos": ("store_id", "sku_id", "start_date", "promo_type"),
}


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated keys of each table."""
    t = tables(spark, root)
    return quality.check_keys({name: (getattr(t, name), keys) for name, keys in TABLE_KEYS.items()})


def _check_keys_sql() -> str:
    parts = []
    for name, keys in TABLE_KEYS.items():
        cols = ", ".join(keys)
        complete = " and ".join(f"{k} is not null" for k in keys)
        parts.append(
            f"select '{name}' as table_name, '{','.join(keys)}' as key_columns, "
            f"(select count(*) from {name}) as row_count, "
            f"(select count(*) from {name} where not ({complete})) as null_keys, "
            f"(select count(*) from {name} where {complete}) - "
            f"(select count(*) from (select distinct {cols} from {name} where {complete})) as duplicate_rows"
        )
    return "\nunion all\n".join(parts)


CHECK_KEYS_SQL = _check_keys_sql()

FACT_TABLES = ("pos_lines", "inventory", "shipments", "promos", "model_registry")


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose store or SKU is missing from the master tables."""
    t = tables(spark, root)
    return quality.check_references(
        {name: getattr(t, name) for name in FACT_TABLES}, {"store_id": t.stores, "sku_id": t.skus}
    )


def _check_references_sql() -> str:
    parts = []
    for name in FACT_TABLES:
        for col, master in (("store_id", "stores"), ("sku_id", "skus")):
            orphan = f"{col} is not null and {col} not in (select {col} from {master} where {col} is not null)"
            parts.append(
                f"select '{name}' as table_name, '{col}' as column_name, "
                f"(select count(*) from {name} where {col} is null) as null_rows, "
                f"(select count(*) from {name} where {orphan}) as orphan_rows, "
                f"(select count(distinct {col}) from {name} where {orphan}) as orphan_values"
            )
    return "\nunion all\n".join(parts)


CHECK_REFERENCES_SQL = _check_references_sql()

PROFILED_TABLES = ("pos_lines", "inventory", "shipments", "promos", "skus", "stores")


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and null counts of every column of the raw tables."""
    t = tables(spark, root)
    return quality.column_null_profile({name: getattr(t, name) for name in PROFILED_TABLES})


def _column_null_profile_sql() -> str:
    from shelfwise.sources.tables import SCHEMAS

    parts = []
    for name in PROFILED_TABLES:
        for field in SCHEMAS[name].fieldNames():
            parts.append(
                f"select '{name}' as table_name, '{field}' as column_name, count(*) as rows, "
                f"count(*) filter (where {field} is null) as nulls, "
                f"count(*) filter (where {field} is null) / count(*) as null_share from {name}"
            )
    return "\nunion all\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _column_null_profile_sql()

# Date column that spans each table, None when the table has none.
TABLE_DATES = {
    "pos_lines": "txn_ts",
    "inventory": "as_of_date",
    "shipments": "promised_date",
    "promos": "start_date",
    "stores": "opened_date",
    "skus": None,
    "calendar": "d",
}


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and date spans of the raw tables."""
    t = tables(spark, root)
    return quality.profile_tables(
        {name: (getattr(t, name), F.col(col) if col else None) for name, col in TABLE_DATES.items()}
    )


def _profile_tables_sql() -> str:
    parts = []
    for name, col in TABLE_DATES.items():
        day = f"cast({col} as date)" if col else "cast(null as date)"
        parts.append(
            f"select '{name}' as table_name, count(*) as row_count, min({day}) as min_date, max({day}) as max_date "
            f"from {name}"
        )
    return "\nunion all\n".join(parts)


PROFILE_TABLES_SQL = _profile_tables_sql()


def promo_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of promotion rows."""
    return quality.promo_checks(tables(spark, root).promos)


PROMO_CHECKS_SQL = """
with r as (select start_date, end_date, store_id, sku_id, promo_type, lift_factor, count(*) as copies
           from promos group by all)
select start_date, end_date, store_id, sku_id, promo_type, lift_factor, 'missing_date' as rule from r
  where start_date is null or end_date is null
union all select start_date, end_date, store_id, sku_id, promo_type, lift_factor, 'reversed' from r
  where end_date < start_date
union all select start_date, end_date, store_id, sku_id, promo_type, lift_factor, 'unknown_type' from r
  where promo_type is null or promo_type not in ('DISCOUNT', 'BUNDLE', 'DISPLAY')
union all select start_date, end_date, store_id, sku_id, promo_type, lift_factor, 'missing_lift' from r
  where lift_factor is null
union all select start_date, end_date, store_id, sku_id, promo_type, lift_factor, 'repeated' from r
  where copies > 1
"""


def mask_costs(spark: SparkSession, root: str) -> DataFrame:
    """Product master with unit cost hidden."""
    return quality.mask_columns(tables(spark, root).skus, ["unit_cost"])


MASK_COSTS_SQL = """
select sku_id, sku_name, category, subcategory, cast(null as decimal(12,4)) as unit_cost, unit_price from skus
"""
