"""Delivery operators: OTIF flags and the current version of each purchase-order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import flag

LINE_KEY = ("po_id", "sku_id")
SHIPMENT_COLUMNS = (
    "po_id", "sku_id", "store_id", "ordered_qty", "promised_date",
    "shipped_qty", "shipped_date", "delivered_date", "updated_at",
)


def otif_flags(lines: DataFrame) -> list:
    """on_time, in_full and otif_flag as never-null 0/1 integers.

    on_time: delivered on or before the promise. in_full: shipped at least the
    ordered quantity (over-shipping counts). An unknown comparison gives 0, so
    undelivered lines count as late.
    """
    on_time = F.col("delivered_date") <= F.col("promised_date")
    in_full = F.col("shipped_qty") >= F.col("ordered_qty")
    return [
        flag(on_time).alias("on_time"),
        flag(in_full).alias("in_full"),
        flag(on_time & in_full).alias("otif_flag"),
    ]


def otif_lines(shipments: DataFrame) -> DataFrame:
    """One OTIF row per shipment row, every version and repeat included."""
    return shipments.select(
        "po_id", "store_id", "sku_id", "ordered_qty", "shipped_qty", "promised_date", "delivered_date",
        *otif_flags(shipments),
    )


def current_shipments(shipments: DataFrame) -> DataFrame:
    """The current version of every purchase-order line (po_id, sku_id).

    The current version has the greatest ``updated_at``; ties go to the greatest
    (delivered_date, shipped_date, shipped_qty) with nulls lowest, which is how
    Spark orders struct fields. ``max`` of one struct per line is an aggregate
    with map-side combine (planned sort-based, as the struct is variable-width),
    so the result does not depend on the order in which versions arrive and a
    line's versions are reduced before the shuffle.
    """
    ordering = F.struct(
        "updated_at", "delivered_date", "shipped_date", "shipped_qty",
        "store_id", "ordered_qty", "promised_date",
    )
    latest = shipments.groupBy(*LINE_KEY).agg(F.max(ordering).alias("_v"))
    return latest.select(
        "po_id", "sku_id",
        *[F.col(f"_v.{c}").alias(c) for c in SHIPMENT_COLUMNS if c not in LINE_KEY],
    ).select(*SHIPMENT_COLUMNS)


def otif_current_lines(shipments: DataFrame) -> DataFrame:
    """OTIF flags of each purchase-order line on its current version."""
    current = current_shipments(shipments)
    return current.select(
        "po_id", "sku_id", "store_id", "ordered_qty", "shipped_qty", "promised_date", "delivered_date",
        *otif_flags(current),
    )


def shipment_checks(current: DataFrame, as_of) -> DataFrame:
    """One row per current line and rule it breaks.

    Rules: delivered before shipped, no promised date, shipped more than
    ordered, and still undelivered after its promise as of ``as_of``.
    """
    rules = F.array(
        F.when(F.col("delivered_date") < F.col("shipped_date"), F.lit("delivered_before_shipped")),
        F.when(F.col("promised_date").isNull(), F.lit("no_promise")),
        F.when(F.col("shipped_qty") > F.col("ordered_qty"), F.lit("over_shipped")),
        F.when(
            F.col("delivered_date").isNull() & (F.col("promised_date") < F.lit(as_of).cast("date")),
            F.lit("overdue_open"),
        ),
    )
    return current.select("po_id", "sku_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def delay_quantiles(current: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """p50, p90 and p99 of delivery delay against promise per store, exactly.

    Delays are whole days in a narrow range, so each store's delays reduce to a
    histogram of (delay, lines) on the map side; a running sum over that short
    histogram gives, for each quantile q, the smallest delay with at least q of
    the store's lines at or below it. No line-level sort or sketch is needed.
    """
    delays = current.where(F.col("delivered_date").isNotNull() & F.col("promised_date").isNotNull()).select(
        "store_id", F.datediff("delivered_date", "promised_date").alias("delay")
    )
    hist = delays.groupBy("store_id", "delay").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(
        Window.partitionBy("store_id").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("_n").over(Window.partitionBy("store_id"))
    ranked = hist.select("store_id", "delay", upto.alias("_upto"), total.alias("_total"))
    picks = [
        F.min(F.when(F.col("_upto") >= F.lit(q) * F.col("_total"), F.col("delay"))).alias(f"_q{i}")
        for i, q in enumerate(quantiles)
    ]
    out = ranked.groupBy("store_id").agg(F.max("_total").alias("lines"), *picks)
    return out.select(
        "store_id",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("_q0").cast("int").alias("p50"),
        F.col("_q1").cast("int").alias("p90"),
        F.col("_q2").cast("int").alias("p99"),
    )
