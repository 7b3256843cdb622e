"""Curated sales against SQL over the tables, and id matching on made-up spellings."""

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import curation
from shelfwise.plans import curation as jobs
from shelfwise.plans.common import stored
from shelfwise.plans.ingest import ingest_sales_feed
from shelfwise.sources.tables import read_table, table_path
from tests.oracle import normalized


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_curated_sales_equal_sql_and_lose_no_line(spark, request, tmp_path, scale):
    root = request.getfixturevalue(scale)
    found = jobs.curate_sales(spark, root)
    good = ingest_sales_feed(spark, root)
    good.write.parquet(str(tmp_path / "good"))
    con = duckdb.connect()
    for name in ("pos_lines", "stores", "skus", "calendar"):
        con.execute(f"create view {name} as select * from read_parquet('{table_path(root, name)}')")
    con.execute(f"create view good_feed_lines as select * from read_parquet('{tmp_path}/good/*.parquet')")
    assert normalized(found.collect()) == normalized(con.execute(jobs.CURATE_SALES_SQL).fetchall())
    quarantine = stored(spark, root, "curated_sales_quarantine").read()
    copies = found.groupBy().sum("copies").first()[0]
    assert copies + quarantine.count() == read_table(spark, root, "pos_lines").count() + good.count()
    assert quarantine.where("size(reasons) = 0").isEmpty() and not quarantine.isEmpty()
    assert normalized(jobs.curate_sales(spark, root).collect()) == normalized(found.collect())


def test_ids_take_the_spelling_of_their_master(spark):
    masters = spark.createDataFrame([("AB-1",), ("ab-1",), (" Ab-2",), ("É3",), (None,)], "sku_id string")
    # Spellings are made up for the test.
    cases = {"AB-1": "AB-1", "ab-1": "ab-1", "Ab-1 ": "AB-1", " aB-2\t": " Ab-2", "é3": None, "É3": "É3", "": None, None: None, "AB-9": None}
    lines = spark.createDataFrame([(i, s) for i, s in enumerate(cases)], "n int, sku_id string")
    got = {r.n: r.sku_id for r in curation.conform_ids(lines, masters, "sku_id").collect()}
    assert list(cases.values()) == [got[i] for i in range(len(cases))]


def test_lines_of_a_busy_store_stay_spread(spark):
    # Made-up lines of one store only.
    lines = spark.range(0, 400, 1, 4).select(F.concat(F.lit(" s"), (F.col("id") % 1 + 1).cast("string")).alias("store_id"))
    masters = spark.createDataFrame([("S1",), ("S2",)], "store_id string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = curation.conform_ids(lines, masters, "store_id").groupBy("store_id", F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [(r["store_id"], r["count"]) for r in found] == [("S1", 100)] * 4
