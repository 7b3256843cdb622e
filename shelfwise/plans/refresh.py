"""Incremental refresh of stored derived tables.

Daily sales are additive, so new lines are summed on their own and merged into
the stored table by key: only rows landed since the last refresh are read,
untouched keys are carried over unchanged, and the result equals a full rebuild.
Demand features depend on a series' whole history (a late day shifts the lags
of every later row), so every series with a new line is recomputed in full and
the others are carried over. Each refresh is published as a new version with
its cutoff, so the version being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import SERIES, SERIES_DAY
from shelfwise.operators import features, sales, stock
from shelfwise.sources.landing import take_new, taken_up_to
from shelfwise.sources.versioned import VersionedTable

_EPOCH = "1970-01-01 00:00:00"


def _add(a: Column, b: Column) -> Column:
    """Sum of two partial sums; null only when both are null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def _add_sums(previous: DataFrame, delta: DataFrame) -> DataFrame:
    p = previous.select(
        *[F.col(k).alias(f"p_{k}") for k in SERIES_DAY], F.col("qty").alias("p_qty"),
        F.col("revenue").alias("p_rev"), F.lit(True).alias("_p"),
    )
    n = delta.select(
        *[F.col(k).alias(f"n_{k}") for k in SERIES_DAY], F.col("qty").alias("n_qty"),
        F.col("revenue").alias("n_rev"), F.lit(True).alias("_n"),
    )
    on = None
    for k in SERIES_DAY:
        c = F.col(f"p_{k}").eqNullSafe(F.col(f"n_{k}"))
        on = c if on is None else on & c
    joined = p.join(n, on, "full")
    old_side = F.col("_p").isNotNull()
    return joined.select(
        *[F.when(old_side, F.col(f"p_{k}")).otherwise(F.col(f"n_{k}")).alias(k) for k in SERIES_DAY],
        _add(F.col("p_qty"), F.col("n_qty")).cast("decimal(22,3)").alias("qty"),
        _add(F.col("p_rev"), F.col("n_rev")).cast("decimal(22,2)").alias("revenue"),
    )


def merge_daily_sums(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per-key partial sums of new lines to daily sales rows (null-safe keys)."""
    return _add_sums(previous, delta).select("d", "store_id", "sku_id", "qty", "revenue")


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("d", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("qty", T.DecimalType(22, 3)),
        T.StructField("revenue", T.DecimalType(22, 2)),
    ]
)
# Stored daily tables are laid out by month of d; rows without a day form a part of their own.
MONTH_PART = "month"


def _month_part(c="d") -> Column:
    return F.coalesce(F.date_format(F.col(c), "yyyy-MM"), F.lit("none"))


def add_to_daily(table: VersionedTable, delta: DataFrame, version: str | None = None, meta: dict | None = None) -> str:
    """Merge per-key sums of new lines into a stored daily sales table; returns the new version.

    Only months that the new lines touch can change. Their stored rows are read
    (and only theirs), merged with the new sums by key and written as the new
    version's month folders; every other month is referenced from the previous
    version, so it is neither copied nor shuffled. The touched months are a
    short list (bounded by the calendar span) read on the driver.
    """
    if version is not None and table.has_version(version):
        return version
    months = [r[0] for r in delta.select(_month_part().alias("m")).distinct().collect()]
    found = table.latest()
    if found is None:
        merged = delta.select(*DAILY_SCHEMA.fieldNames())
        previous = None
    else:
        previous = found[0]
        stored = table.read_parts(previous, months, DAILY_SCHEMA)
        merged = merge_daily_sums(stored, delta)
    return table.publish_parts(
        merged.withColumn(MONTH_PART, _month_part()), MONTH_PART, months, previous=previous, version=version, meta=meta
    )


def bootstrap_daily_sales(table: VersionedTable, pos_lines: DataFrame, cutoff: str) -> str:
    """First build of a stored daily sales table (by month) from the lines landed up to ``cutoff``."""
    landed = pos_lines.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    daily = sales.daily_sales(landed).withColumn(MONTH_PART, _month_part())
    taken = taken_up_to(pos_lines, "loaded_at", cutoff, f"{table.base}/landed")
    return table.publish_parts(daily, MONTH_PART, None, meta=taken)


def refresh_daily_sales(table: VersionedTable, pos_lines: DataFrame, up_to: str | None = None) -> DataFrame:
    """Bring a stored daily sales table up to date from the lines landed since its last refresh.

    Only lines from the last landing second on are read (the filter reaches the
    Parquet scan), and each is counted once, also when it landed in that second
    after it was read. ``up_to`` leaves later lines for the next run. A run
    without new lines publishes nothing and returns the same table.
    """
    found = table.latest()
    if found is None:
        raise FileNotFoundError(f"no stored daily sales under {table.base}; bootstrap it first")
    version, meta = found
    landed, taken = take_new(pos_lines, "loaded_at", f"{table.base}/landed", meta, up_to)
    if taken == {k: meta[k] for k in taken}:
        return table.read(version, schema=DAILY_SCHEMA)
    new = add_to_daily(table, sales.daily_sales(landed), meta={**taken, "previous": version})
    return table.read(new, schema=DAILY_SCHEMA)


def touched_series(lines: DataFrame) -> DataFrame:
    """Distinct series of a set of sales lines, null ids included."""
    return lines.select(*SERIES).distinct()


def refresh_changed(previous: DataFrame, changed_keys: DataFrame, recompute, keys) -> DataFrame:
    """Replace the rows of changed keys with a recomputation; carry the other rows over.

    ``recompute(restrict)`` builds the new rows for the changed keys, where
    ``restrict(df)`` keeps the rows of ``df`` whose keys changed; inputs are
    thereby cut to the changed keys before any expensive step. Keys match null
    to null, so a null key is a key too.
    """
    keys = list(keys)
    renamed = changed_keys.select(*[F.col(k).alias(f"_c_{k}") for k in keys]).distinct()

    def condition():
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_c_{k}"))
            cond = c if cond is None else cond & c
        return cond

    def restrict(df: DataFrame) -> DataFrame:
        return df.join(renamed, condition(), "left_semi")

    kept = previous.join(renamed, condition(), "left_anti")
    fresh = recompute(restrict)
    return kept.unionByName(fresh.select(*kept.columns))


def refresh_demand_features(
    previous: DataFrame, daily_now: DataFrame, calendar: DataFrame, position: DataFrame, touched: DataFrame
) -> DataFrame:
    """Stored demand features with every touched series recomputed in full.

    ``daily_now`` is the daily sales table after the new lines; features of a
    series depend only on its own daily rows, the calendar and its own position
    rows, so recomputing touched series and carrying over the rest equals a
    full rebuild.
    """
    return refresh_changed(
        previous.select(*features.FEATURE_COLUMNS),
        touched,
        lambda restrict: features.demand_features(restrict(daily_now), calendar, restrict(position)),
        SERIES,
    )


def incremental_demand_features_run(
    spark: SparkSession,
    base: str,
    pos_lines: DataFrame,
    inventory: DataFrame,
    promos: DataFrame,
    calendar: DataFrame,
    up_to: str | None = None,
) -> DataFrame:
    """Refresh stored daily sales and demand features under ``base`` from newly landed lines.

    Touched series are counted from the features' own cutoff, so a run that
    stopped between the two tables is made up for by the next one.
    """
    daily_table = VersionedTable(spark, f"{base}/daily_sales")
    feature_table = VersionedTable(spark, f"{base}/demand_features")
    found = feature_table.latest()
    if found is None or daily_table.latest() is None:
        raise FileNotFoundError(f"no stored tables under {base}; bootstrap them first")
    since = F.lit(found[1].get("cutoff") or _EPOCH).cast("timestamp_ntz")
    daily_now = refresh_daily_sales(daily_table, pos_lines, up_to)
    cutoff = daily_table.latest()[1].get("cutoff")
    counted = F.col("loaded_at").between(since, F.lit(cutoff or _EPOCH).cast("timestamp_ntz"))
    touched = touched_series(pos_lines.where(counted))
    previous = feature_table.read()
    position = stock.inventory_position(inventory, promos, calendar)
    refreshed = refresh_demand_features(previous, daily_now, calendar, position, touched)
    version = feature_table.publish(refreshed, meta={"cutoff": cutoff})
    return feature_table.read(version)


def bootstrap_demand_features(
    spark: SparkSession, base: str, pos_lines: DataFrame, inventory: DataFrame, promos: DataFrame, calendar: DataFrame, cutoff: str
) -> None:
    """First build of stored daily sales and demand features from lines landed up to ``cutoff``."""
    daily_table = VersionedTable(spark, f"{base}/daily_sales")
    version = bootstrap_daily_sales(daily_table, pos_lines, cutoff)
    position = stock.inventory_position(inventory, promos, calendar)
    feats = features.demand_features(daily_table.read(version), calendar, position)
    VersionedTable(spark, f"{base}/demand_features").publish(feats, meta={"cutoff": cutoff})
