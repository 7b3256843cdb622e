"""Data-quality operators: key and reference checks, profiles and rule checks.

Each check reduces its table to one row per key or value before counting, so
checks over the largest fact tables cost one partial aggregation each, and the
per-table results are unioned into a single report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_keys(named: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per table: rows, rows with a null key column, and rows repeating a complete key.

    ``named`` maps a table name to (table, key columns).
    """
    frames = []
    for name, (df, keys) in named.items():
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).withColumn("_complete", complete)
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(~F.col("_complete"), F.col("_c"))), F.lit(0)).alias("null_keys"),
                (
                    F.coalesce(F.sum(F.when(F.col("_complete"), F.col("_c"))), F.lit(0))
                    - F.count(F.when(F.col("_complete"), F.lit(1)))
                ).alias("duplicate_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.col("row_count").cast("bigint"),
                F.col("null_keys").cast("bigint"),
                F.col("duplicate_rows").cast("bigint"),
            )
        )
    return _union(frames)


def check_references(facts: dict[str, DataFrame], masters: dict[str, DataFrame]) -> DataFrame:
    """Null and orphan references of each fact table's store_id and sku_id.

    ``masters`` maps a column name to the master table that defines it. The
    fact column is first reduced to its distinct values with their row counts,
    so the anti-join with the master sees each value once.
    """
    frames = []
    for table_name, fact in facts.items():
        for column, master in masters.items():
            values = fact.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
            known = master.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
            marked = values.join(known.withColumn("_known", F.lit(True)), "_v", "left")
            orphan = F.col("_v").isNotNull() & F.col("_known").isNull()
            frames.append(
                marked.agg(
                    F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).alias("null_rows"),
                    F.coalesce(F.sum(F.when(orphan, F.col("_c"))), F.lit(0)).alias("orphan_rows"),
                    F.count(F.when(orphan, F.lit(1))).alias("orphan_values"),
                ).select(
                    F.lit(table_name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col("null_rows").cast("bigint"),
                    F.col("orphan_rows").cast("bigint"),
                    F.col("orphan_values").cast("bigint"),
                )
            )
    return _union(frames)


def column_null_profile(named: dict[str, DataFrame]) -> DataFrame:
    """Row count and null count of every column of each table, one scan per table."""
    frames = []
    for name, df in named.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
        )
        frames.append(
            counts.select(F.col("_rows").alias("rows"), F.explode(pairs).alias("_p")).select(
                F.lit(name).alias("table_name"),
                F.col("_p.column_name").alias("column_name"),
                "rows",
                F.col("_p.nulls").alias("nulls"),
                F.when(F.col("rows") > 0, F.col("_p.nulls") / F.col("rows")).cast("double").alias("null_share"),
            )
        )
    return _union(frames)


def profile_tables(named: dict[str, tuple[DataFrame, object]]) -> DataFrame:
    """Row count and date span per table; ``named`` maps a name to (table, date column or None)."""
    frames = []
    for name, (df, date_col) in named.items():
        day = F.to_date(date_col) if date_col is not None else F.lit(None).cast("date")
        frames.append(
            df.select(day.alias("_d")).agg(
                F.count(F.lit(1)).alias("row_count"), F.min("_d").alias("min_date"), F.max("_d").alias("max_date")
            ).select(F.lit(name).alias("table_name"), "row_count", "min_date", "max_date")
        )
    return _union(frames)


# Promotion types the application understands, exactly as written.
PROMO_TYPES = ("DISCOUNT", "BUNDLE", "DISPLAY")


def promo_checks(promos: DataFrame) -> DataFrame:
    """One row per distinct promotion row and rule it breaks."""
    cols = promos.columns
    rows = promos.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rules = F.array(
        F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing_date")),
        F.when(F.col("end_date") < F.col("start_date"), F.lit("reversed")),
        F.when(
            F.col("promo_type").isNull() | ~F.col("promo_type").isin(*PROMO_TYPES), F.lit("unknown_type")
        ),
        F.when(F.col("lift_factor").isNull(), F.lit("missing_lift")),
        F.when(F.col("_copies") > 1, F.lit("repeated")),
    )
    return rows.select(*cols, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def mask_columns(df: DataFrame, columns) -> DataFrame:
    """``df`` with ``columns`` replaced by typed nulls, for readers not allowed to see them."""
    hidden = set(columns)
    return df.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) if c in hidden else F.col(c) for c in df.columns]
    )
