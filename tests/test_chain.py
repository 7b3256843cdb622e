"""The chain-wide demand model and the stored forecasts."""

from pyspark.sql import functions as F

from shelfwise.operators import chain, sales
from shelfwise.plans import chain as jobs
from shelfwise.plans.common import tables
from shelfwise.sources.versioned import VersionedTable
from tests.oracle import duckdb_rows, normalized

TRAILING_MEANS_SQL = """
with daily as (
  select cast(txn_ts as date) as d, store_id, sku_id, sum(qty) as qty from pos_lines
  where store_id is not null and sku_id is not null group by all
), recent as (
  select *, row_number() over (partition by store_id, sku_id order by d desc) as place
  from daily where d in (select d from calendar) and d <= date '2025-06-30'
)
select store_id, sku_id, greatest(avg(qty), 0) as mean from recent where place <= 7 group by all having count(qty) > 0
"""


def test_model_beats_the_trailing_mean_on_days_it_has_not_seen(spark, small):
    found = jobs.chain_demand_model(spark, small)
    own, mean, missing = found.where("baseline is not null").agg(
        F.sum(F.abs(F.col("qty") - F.col("forecast"))), F.sum(F.abs(F.col("qty") - F.col("baseline"))), F.sum((F.col("forecast").isNull()).cast("int"))
    ).first()
    assert own <= mean and missing == 0
    assert found.where("forecast < 0 or forecast is null").isEmpty() and not found.isEmpty()
    assert normalized(jobs.chain_demand_model(spark, small).collect()) == normalized(found.collect())


def test_later_sales_change_no_inputs(spark, small):
    t = tables(spark, small)
    daily = sales.daily_sales(t.pos_lines)
    later = F.col("d") >= "2025-06-10"
    changed = daily.where(~later | (F.hash("sku_id") % 2 == 0)).withColumn("qty", F.when(later, F.col("qty") * 9).otherwise(F.col("qty")))

    def shown(rows):
        inputs = chain.demand_inputs(rows, t.inventory, t.promos, t.calendar)
        return normalized(inputs.where("d between '2025-05-20' and '2025-06-10'").select("d", "store_id", "sku_id", "baseline", "level", *chain.INPUTS).collect())

    before, after = shown(daily), shown(changed)
    assert set(after) <= set(before) and len(after) > 20


def test_series_without_history_are_forecast(spark, small):
    t = tables(spark, small)
    asked = spark.createDataFrame([("2025-06-20", "ST99999", "SKU-999999")], "d string, store_id string, sku_id string").withColumn("d", F.to_date("d"))
    inputs = chain.demand_inputs(sales.daily_sales(t.pos_lines), t.inventory, t.promos, t.calendar, asked).where("asked")
    (row,) = chain.chain_forecasts(jobs.trained_model(spark, small, jobs.FIRST_HELD_OUT), inputs).collect()
    assert row.baseline is None and row.qty is None and row.forecast > 0


def test_stored_forecasts_keep_earlier_runs_and_repeat_exactly(spark, odd):
    earlier = tables(spark, odd).forecasts
    first = jobs.store_forecasts(spark, odd)
    run = F.lit(jobs.RUN_AT).cast("timestamp_ntz")
    assert normalized(first.where(F.col("created_at") != run).collect()) == normalized(earlier.where(F.col("created_at") != run).collect())
    new = {(r.store_id, r.sku_id): r for r in first.where(F.col("created_at") == run).collect()}
    means = {(a, b): mean for a, b, mean in duckdb_rows(odd, TRAILING_MEANS_SQL)[1]}
    assert set(new) == set(means) and {r.method for r in new.values()} <= {"MODEL", "TRAILING_MEAN"}
    for key, row in new.items():
        assert str(row.d) == "2025-07-01" and row.forecast >= 0
        assert row.method == "MODEL" or abs(float(row.forecast) - means[key]) <= 0.0005000001
    assert normalized(jobs.store_forecasts(spark, odd).collect()) == normalized(first.collect())


def test_a_run_works_out_the_model_inputs_once(spark, small, monkeypatch):
    calls, work_out = [], chain.demand_inputs
    monkeypatch.setattr(chain, "demand_inputs", lambda *args: calls.append(1) or work_out(*args))
    jobs.next_day_forecasts(spark, small, jobs.RUN_AT)
    assert len(calls) == 1


def test_a_run_writes_only_its_own_day(spark, small, tmp_path):
    table, earlier = VersionedTable(spark, str(tmp_path / "forecasts")), tables(spark, small).forecasts
    for run in ("2025-07-02 23:00:00", "2025-07-03 23:00:00"):
        new = earlier.limit(2).withColumn("created_at", F.lit(run).cast("timestamp_ntz"))
        jobs.add_forecasts(table, earlier, new, run)
    version, meta = table.latest()
    assert [day for day, v in meta["parts"].items() if v == version] == ["2025-07-03"]
    assert table.read().count() == earlier.count() + 4
