"""Daily monitoring jobs: stored data-quality tests and the risk alert table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException, ParseException

from shelfwise.functions.columns import SERIES
from shelfwise.operators import forecast, risk, sales
from shelfwise.plans.common import ACTIVITY_END, tables, write_table

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("test_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def _count_query(spark: SparkSession, name: str, severity: str, sql_text: str) -> DataFrame:
    found = spark.sql(sql_text)
    return found.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("test_name"), F.lit(severity).alias("severity"), "violations"
    )


def evaluate_tests(spark: SparkSession, tests: list[tuple[str, str, str]]) -> DataFrame:
    """Run each (name, severity, sql) test and count the rows it returns.

    All tests that parse are run as one union, so Spark plans and schedules
    them together; if that job fails, the tests are re-run one by one so a
    single broken test is reported without stopping the others.
    """
    results, errors, plans = [], {}, []
    for name, severity, text in tests:
        try:
            plans.append((name, severity, _count_query(spark, name, severity, text)))
        except (AnalysisException, ParseException) as exc:
            errors[name] = str(exc).splitlines()[0]
    counted: dict[str, int] = {}
    if plans:
        try:
            rows = reduce(lambda a, b: a.unionByName(b), [p for _, _, p in plans]).collect()
            counted = {r.test_name: r.violations for r in rows}
        except Exception:
            for name, _, plan in plans:
                try:
                    counted[name] = plan.collect()[0].violations
                except Exception as exc:
                    errors[name] = str(exc).splitlines()[0]
    for name, severity, _ in tests:
        if name in counted:
            results.append((name, severity, int(counted[name]), counted[name] == 0, None))
        else:
            results.append((name, severity, None, False, errors.get(name)))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Run every stored data-quality test over the base tables and store the results.

    The stored tests are queries over the tables by name, so the base tables are
    registered as temporary views first. The test definitions are a small
    control table and are read on the driver; the tests themselves run on the
    cluster. Results are stored with the run time.
    """
    t = tables(spark, root)
    t.register_views()
    defs = t.data_tests.select(
        "test_name", F.upper(F.trim("severity")).alias("severity"), "sql_text"
    ).collect()
    results = evaluate_tests(spark, [(r.test_name, r.severity, r.sql_text) for r in defs])
    stamped = results.withColumn("run_at", F.localtimestamp())
    write_table(spark, root, "data_test_results", stamped)
    return results.select("test_name", "severity", "violations", "passed")


ALERT_SCHEMA = "alert_type string, store_id string, sku_id string, d date, test_name string, detail string"


def alerts(spark: SparkSession, root: str, as_of: str = ACTIVITY_END, anomaly_days: int = 7) -> DataFrame:
    """One alert table for the daily risk run, written for the day.

    Three kinds: series at risk of stocking out on ``as_of``, anomalous sales
    days in the last ``anomaly_days`` days, and data tests that did not pass.
    """
    t = tables(spark, root)
    daily = sales.daily_sales(t.pos_lines)
    day = F.lit(as_of).cast("date")
    cover = risk.public_cover(risk.cover_from_lines(t.inventory, t.pos_lines, as_of))
    stock_risk = cover.where("at_risk").select(
        F.lit("stock_risk").alias("alert_type"), *SERIES, day.alias("d"), F.lit(None).cast("string").alias("test_name"),
        F.format_string(
            "on hand %s, on order %s, %.2f days of cover at %.3f units a day",
            F.col("on_hand").cast("string"), F.col("on_order").cast("string"),
            F.coalesce("cover", F.lit(0.0)), F.col("demand"),
        ).alias("detail"),
    )
    anomalies = forecast.detect_anomalies(forecast.baseline_scored_history(daily, t.calendar))
    recent = anomalies.where(F.col("is_anomaly") & F.col("d").between(F.date_sub(day, anomaly_days - 1), day)).select(
        F.lit("anomaly").alias("alert_type"), *SERIES, "d", F.lit(None).cast("string").alias("test_name"),
        F.format_string("%s demand, z = %.2f, residual %.3f", F.col("direction"), F.col("z"), F.col("residual")).alias(
            "detail"
        ),
    )
    failed = run_data_tests(spark, root).where(~F.col("passed")).select(
        F.lit("test_failed").alias("alert_type"),
        F.lit(None).cast("string").alias("store_id"),
        F.lit(None).cast("string").alias("sku_id"),
        F.lit(None).cast("date").alias("d"),
        "test_name",
        F.format_string(
            "%s: %s violating rows", F.col("severity"), F.coalesce(F.col("violations").cast("string"), F.lit("unknown"))
        ).alias("detail"),
    )
    table = stock_risk.unionByName(recent).unionByName(failed)
    return write_table(spark, root, "alerts", table)
