"""Experiment operators: stable store arms, repeatable series samples and A/B comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import hash_bucket


def assign_bucket(df: DataFrame, keys, n: int = 100, salt: str = "") -> DataFrame:
    """``df`` with ``bucket``: a stable bucket in ``[0, n)`` from the key columns joined by ``|`` and the salt."""
    parts = [F.col(k) for k in keys] + ([F.lit(salt)] if salt else [])
    text = F.concat_ws("|", *parts)
    return df.withColumn("bucket", hash_bucket(text, n))


def sample_rows(df: DataFrame, keys, percent: int, salt: str = "") -> DataFrame:
    """Repeatable sample: rows whose key bucket (of 100) is below ``percent``; rows with a null key are left out.

    The choice depends only on the key, so rows sharing a key are kept or
    dropped together and the sample does not depend on partitioning.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return assign_bucket(df.where(complete), keys, 100, salt).where(F.col("bucket") < percent).drop("bucket")


def assign_store_groups(stores: DataFrame, salt: str = "ab", split: int = 50) -> DataFrame:
    """Arm A or B per store from a hash of its id, so the arm never changes between runs."""
    bucket = hash_bucket(F.concat(F.col("store_id"), F.lit("|" + salt)))
    return stores.select("store_id", bucket.alias("bucket")).withColumn(
        "arm", F.when(F.col("bucket") < split, F.lit("A")).otherwise(F.lit("B"))
    )


def sample_series(pos_lines: DataFrame, percent: int = 10, salt: str = "42") -> DataFrame:
    """All lines of about ``percent``% of (store, SKU) series, chosen by a key hash.

    The choice depends only on the series key, so a series is kept whole or not
    at all, whatever the partitioning; the filter runs inside the scan's stage.
    """
    return sample_rows(pos_lines, ["store_id", "sku_id"], percent, salt)


def compare_store_groups(metric: DataFrame, arms: DataFrame) -> DataFrame:
    """Welch comparison of a per-store metric between arms A and B.

    ``metric`` has one row per store (store_id, value). The per-arm moments are
    one aggregation over stores; the two arms are then pivoted into one row.
    """
    per_arm = metric.join(arms.select("store_id", "arm"), "store_id", "inner").groupBy("arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("var"),
    )
    wide = per_arm.groupBy().pivot("arm", ["A", "B"]).agg(
        F.first("n").alias("n"), F.first("mean").alias("mean"), F.first("var").alias("var")
    )
    n_a = F.coalesce(F.col("A_n"), F.lit(0)).cast("bigint")
    n_b = F.coalesce(F.col("B_n"), F.lit(0)).cast("bigint")
    var_a = F.when(n_a >= 2, F.col("A_var"))
    var_b = F.when(n_b >= 2, F.col("B_var"))
    diff = F.col("B_mean") - F.col("A_mean")
    root = F.sqrt(var_a / n_a + var_b / n_b)
    return wide.select(
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        F.col("A_mean").cast("double").alias("mean_a"),
        F.col("B_mean").cast("double").alias("mean_b"),
        diff.cast("double").alias("diff"),
        F.when(root > 0, diff / root).cast("double").alias("t"),
    )
