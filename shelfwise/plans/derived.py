"""Jobs that build the five derived tables and their close variants.

Each job takes a Spark session and the folder holding the base tables, builds
its result from the typed base tables and, where the table is meant to be
stored, publishes it as a new version (the previous version stays readable
until the new one is complete) and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import delivery, features, sales, stock
from shelfwise.plans.common import ACTIVITY_END, ACTIVITY_START, stored, tables, write_table
from shelfwise.sources.versioned import new_version


def _daily(t) -> DataFrame:
    return sales.daily_sales(t.pos_lines)


def _position(t, dedupe_promos: bool = False) -> DataFrame:
    return stock.inventory_position(t.inventory, t.promos, t.calendar, dedupe_promos=dedupe_promos)


def _features(t, include_current: bool = True) -> DataFrame:
    return features.demand_features(_daily(t), t.calendar, _position(t), include_current=include_current)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the daily sales table (day x store x SKU sums)."""
    t = tables(spark, root)
    return write_table(spark, root, "daily_sales", _daily(t))


DAILY_SALES_SQL = """
select cast(txn_ts as date) as d, store_id, sku_id, sum(qty) as qty, sum(revenue) as revenue
from pos_lines
group by all
"""


def inventory_position(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the inventory position table (one row per covering promotion)."""
    t = tables(spark, root)
    return write_table(spark, root, "inventory_position", _position(t))


# Counts the promotions that cover each snapshot and repeats the snapshot that often, without a join.
INVENTORY_POSITION_SQL = """
select as_of_date as d, store_id, sku_id, on_hand, on_order, covering > 0 as promo_active
from (
  select *, unnest(range(greatest(covering, 1))) as copy
  from (
    select i.*, case when i.as_of_date in (select d from calendar) then
      (select count(*) from promos o where o.store_id = i.store_id and o.sku_id = i.sku_id
         and o.start_date <= i.as_of_date and o.end_date >= i.as_of_date) else 0 end as covering
    from inventory i
  )
)
"""


def inventory_position_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Inventory position with overlapping promotions counted once (one row per snapshot)."""
    t = tables(spark, root)
    return _position(t, dedupe_promos=True)


INVENTORY_POSITION_DEDUP_SQL = """
select i.as_of_date as d, i.store_id, i.sku_id, i.on_hand, i.on_order,
       exists (select 1 from promos pr join calendar c on c.d between pr.start_date and pr.end_date
               where c.d = i.as_of_date and pr.store_id = i.store_id and pr.sku_id = i.sku_id) as promo_active
from inventory i
"""


def otif_lines(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the OTIF order-line table, one row per shipment row."""
    t = tables(spark, root)
    return write_table(spark, root, "otif_lines", delivery.otif_lines(t.shipments))


OTIF_LINES_SQL = """
select po_id, store_id, sku_id, ordered_qty, shipped_qty, promised_date, delivered_date,
       case when delivered_date <= promised_date then 1 else 0 end as on_time,
       case when shipped_qty >= ordered_qty then 1 else 0 end as in_full,
       case when delivered_date <= promised_date and shipped_qty >= ordered_qty then 1 else 0 end as otif_flag
from shipments
"""


def stockout_daily(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the daily stockout table (daily sales x inventory position)."""
    t = tables(spark, root)
    return write_table(spark, root, "stockout_daily", stock.stockout_daily(_daily(t), _position(t)))


STOCKOUT_DAILY_SQL = f"""
with daily as ({DAILY_SALES_SQL}), pos as ({INVENTORY_POSITION_SQL})
select s.d, s.store_id, s.sku_id, s.qty, i.on_hand,
       case when i.on_hand <= 0 and s.qty > 0 then 1 else 0 end as lost_sale_flag
from daily s join pos i on s.d = i.d and s.store_id = i.store_id and s.sku_id = i.sku_id
"""


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the demand feature table (the model's input)."""
    t = tables(spark, root)
    return write_table(spark, root, "demand_features", _features(t))


def _features_sql(newest: int) -> str:
    """Features by numbered rows: each row meets its series' rows up to 7 before it; the mean ends ``newest`` rows back."""
    return f"""
with known as (
  select series_day.*, dense_rank() over (order by store_id, sku_id) as series,
         row_number() over (partition by store_id, sku_id order by d) as n
  from (
    select d, store_id, sku_id, qty, dow, is_holiday, ifnull(promo_active, false) as promo_active
    from ({DAILY_SALES_SQL}) inner join (select d, dow, is_holiday from calendar) using (d)
    left join (select d, store_id, sku_id, promo_active from ({INVENTORY_POSITION_SQL})) using (d, store_id, sku_id)
  ) as series_day
)
select today.d, today.store_id, today.sku_id, today.qty,
       max(past.qty) filter (today.n - past.n = 1) as qty_lag1,
       max(past.qty) filter (today.n - past.n = 7) as qty_lag7,
       avg(past.qty) filter (today.n - past.n between {newest} and {newest} + 6)::double as qty_avg7,
       today.dow, today.is_holiday, today.promo_active
from known today, known past
where today.series = past.series and past.n between today.n - 7 and today.n and today.qty is not null
group by today.series, today.n, today.d, today.store_id, today.sku_id, today.qty, today.dow, today.is_holiday, today.promo_active
"""


DEMAND_FEATURES_SQL = _features_sql(newest=0)


def demand_features_no_leak(spark: SparkSession, root: str) -> DataFrame:
    """Demand features whose trailing mean covers only the seven rows before the day."""
    t = tables(spark, root)
    return _features(t, include_current=False)


DEMAND_FEATURES_NO_LEAK_SQL = _features_sql(newest=1)


def eligible_series(spark: SparkSession, root: str, min_history: int = 30) -> DataFrame:
    """Series with at least ``min_history`` demand-feature rows."""
    t = tables(spark, root)
    return features.eligible_series(_features(t), min_history)


ELIGIBLE_SERIES_SQL = f"""
with f as ({DEMAND_FEATURES_SQL})
select store_id, sku_id, count(*) as n from f
where store_id is not null and sku_id is not null
group by all having count(*) >= 30
"""


def training_frame(spark: SparkSession, root: str, min_history: int = 30) -> DataFrame:
    """The numeric matrix the trainer fits, for eligible series."""
    t = tables(spark, root)
    return features.training_frame(_features(t), min_history=min_history)


TRAINING_FRAME_SQL = f"""
with f as ({DEMAND_FEATURES_SQL}), e as ({ELIGIBLE_SERIES_SQL})
select f.store_id, f.sku_id, f.d, f.qty::double as y,
       coalesce(f.qty_lag1::double, 0) as x1, coalesce(f.qty_lag7::double, 0) as x2, coalesce(f.qty_avg7, 0) as x3,
       coalesce(f.dow::double, 0) as x4, coalesce(f.is_holiday::int::double, 0) as x5,
       coalesce(f.promo_active::int::double, 0) as x6
from f where (f.store_id, f.sku_id) in (select (store_id, sku_id) from e)
"""


def current_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Merge the shipment change feed into the stored current-lines table.

    The stored table is upserted by (po_id, sku_id): the previous version and
    the new feed rows are reduced together, and the newest version of each line
    wins, so an old version arriving late never replaces a newer one.
    """
    t = tables(spark, root)
    table = stored(spark, root, "current_shipments")
    found = table.latest()
    feed = t.shipments.select(*delivery.SHIPMENT_COLUMNS)
    if found is not None:
        feed = feed.unionByName(table.read(found[0]).select(*delivery.SHIPMENT_COLUMNS))
    merged = delivery.current_shipments(feed)
    return write_table(spark, root, "current_shipments", merged)


CURRENT_SHIPMENTS_SQL = """
select po_id, sku_id, store_id, ordered_qty, promised_date, shipped_qty, shipped_date, delivered_date, updated_at
from shipments
qualify row_number() over (partition by po_id, sku_id
  order by updated_at desc, delivered_date desc nulls last, shipped_date desc nulls last,
           shipped_qty desc nulls last) = 1
"""


def otif_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """OTIF flags per purchase-order line on its current version."""
    return delivery.otif_current_lines(tables(spark, root).shipments)


OTIF_CURRENT_LINES_SQL = f"""
with c as ({CURRENT_SHIPMENTS_SQL})
select po_id, sku_id, store_id, ordered_qty, shipped_qty, promised_date, delivered_date,
       case when delivered_date <= promised_date then 1 else 0 end as on_time,
       case when shipped_qty >= ordered_qty then 1 else 0 end as in_full,
       case when delivered_date <= promised_date and shipped_qty >= ordered_qty then 1 else 0 end as otif_flag
from c
"""


def promo_days(spark: SparkSession, root: str) -> DataFrame:
    """Promotions expanded to one row per covered calendar day."""
    t = tables(spark, root)
    return stock.promo_days(t.promos, t.calendar)


PROMO_DAYS_SQL = """
select c.d, p.store_id, p.sku_id, p.promo_type, p.lift_factor
from promos p join calendar c on c.d between p.start_date and p.end_date
"""


def dense_daily_sales(spark: SparkSession, root: str, start: str = ACTIVITY_START, end: str = ACTIVITY_END) -> DataFrame:
    """Daily sales of every carried series on every day of the span, 0 where nothing sold."""
    t = tables(spark, root)
    return sales.dense_daily_sales(_daily(t), sales.carried_series(t.inventory), t.calendar, start, end)


DENSE_DAILY_SALES_SQL = f"""
with daily as ({DAILY_SALES_SQL}),
s as (select distinct store_id, sku_id from inventory),
g as (select c.d, s.store_id, s.sku_id from s, calendar c where c.d between date '2024-01-01' and date '2025-06-30')
select g.d, g.store_id, g.sku_id,
       case when daily.d is null then 0 else daily.qty end as qty,
       case when daily.d is null then 0 else daily.revenue end as revenue
from g left join daily on daily.d = g.d and daily.store_id = g.store_id and daily.sku_id = g.sku_id
"""


def calendar_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lag features by calendar day over the dense daily series."""
    return features.calendar_lag_features(dense_daily_sales(spark, root))


CALENDAR_LAG_FEATURES_SQL = f"""
with g as ({DENSE_DAILY_SALES_SQL})
select a.d, a.store_id, a.sku_id, a.qty,
       (select b.qty from g b where b.store_id = a.store_id and b.sku_id = a.sku_id and b.d = a.d - 1) as qty_lag1,
       (select b.qty from g b where b.store_id = a.store_id and b.sku_id = a.sku_id and b.d = a.d - 7) as qty_lag7,
       (select cast(avg(b.qty) as double) from g b where b.store_id = a.store_id and b.sku_id = a.sku_id
          and b.d between a.d - 7 and a.d - 1) as qty_avg7
from g a
"""


def refresh_all_derived(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the five derived tables in dependency order and report their row counts.

    Daily sales and inventory position are stored first and the three tables
    that read them are built from the stored versions, so nothing is computed
    twice. Every table is published as a new version only after it is fully
    written, so a failure part-way leaves all previous versions readable.
    """
    t = tables(spark, root)
    run = new_version()
    daily = write_table(spark, root, "daily_sales", _daily(t), meta={"run": run})
    position = write_table(spark, root, "inventory_position", _position(t), meta={"run": run})
    otif = write_table(spark, root, "otif_lines", delivery.otif_lines(t.shipments), meta={"run": run})
    stockout = write_table(spark, root, "stockout_daily", stock.stockout_daily(daily, position), meta={"run": run})
    feats = write_table(
        spark, root, "demand_features", features.demand_features(daily, t.calendar, position), meta={"run": run}
    )
    counts = [
        (name, df.count())
        for name, df in (
            ("daily_sales", daily),
            ("inventory_position", position),
            ("otif_lines", otif),
            ("stockout_daily", stockout),
            ("demand_features", feats),
        )
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


REFRESH_ALL_DERIVED_SQL = f"""
select 'daily_sales' as table_name, count(*) as row_count from ({DAILY_SALES_SQL})
union all select 'inventory_position', count(*) from ({INVENTORY_POSITION_SQL})
union all select 'otif_lines', count(*) from ({OTIF_LINES_SQL})
union all select 'stockout_daily', count(*) from ({STOCKOUT_DAILY_SQL})
union all select 'demand_features', count(*) from ({DEMAND_FEATURES_SQL})
"""
