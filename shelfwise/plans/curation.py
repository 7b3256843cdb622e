"""Building the curated sales table from sales lines and dropped files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import curation
from shelfwise.operators.sales import SALE_FIELDS
from shelfwise.plans.common import stored, tables, write_table
from shelfwise.plans.ingest import ingest_sales_feed


def curate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the curated sales table, and the quarantine of lines it cannot use.

    The quarantine is the derived table ``curated_sales_quarantine``: each
    unusable line with its ids as written, where it came from and the reasons.
    Both tables are replaced as a whole, so a rerun adds nothing twice.
    """
    t = tables(spark, root)
    landed = t.pos_lines.select(*SALE_FIELDS, F.lit("pos_lines").alias("origin"))
    dropped = ingest_sales_feed(spark, root).select(*SALE_FIELDS, F.col("source_file").alias("origin"))
    checked = curation.checked_lines(landed.unionByName(dropped), t.stores, t.skus, t.calendar)
    unusable = checked.where(F.size("reasons") > 0).select(
        "txn_ts", F.col("raw_store_id").alias("store_id"), F.col("raw_sku_id").alias("sku_id"), "qty", "revenue", "origin", "reasons"
    )
    stored(spark, root, "curated_sales_quarantine").publish(unusable)
    return write_table(spark, root, "curated_sales", curation.curated_sales(checked))


CURATE_SALES_SQL = r"""
with blanks as (select '^[\s\p{Z}]+|[\s\p{Z}]+$' as b),
store_ids as (select store_id, lower(regexp_replace(store_id, b, '', 'g')) as plain from stores, blanks),
sku_ids as (select sku_id, lower(regexp_replace(sku_id, b, '', 'g')) as plain from skus, blanks),
lines as (
  select txn_ts, store_id, sku_id, qty, revenue from pos_lines
  union all select txn_ts, store_id, sku_id, qty, revenue from good_feed_lines
),
named as (
  select l.txn_ts, l.qty, l.revenue,
    coalesce((select store_id from stores s where s.store_id = l.store_id),
             (select min(s.store_id) from store_ids s where s.plain = lower(regexp_replace(l.store_id, b, '', 'g')))) as store_id,
    coalesce((select sku_id from skus s where s.sku_id = l.sku_id),
             (select min(s.sku_id) from sku_ids s where s.plain = lower(regexp_replace(l.sku_id, b, '', 'g')))) as sku_id
  from lines l, blanks
)
select txn_ts, store_id, sku_id, qty, revenue, count(*) as copies from named
where cast(txn_ts as date) in (select d from calendar)
  and store_id is not null and sku_id is not null and qty is not null and revenue is not null
group by all
"""
