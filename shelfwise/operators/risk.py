"""Stock-risk operators: days of cover and the reorder, markdown and exposure candidates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES
from shelfwise.operators import sales


def demand_window(as_of, window_days: int = 28) -> tuple[str, str]:
    """First and last day (ISO text) of the ``window_days`` days ending on ``as_of``."""
    end = dt.date.fromisoformat(str(as_of)[:10])
    return (end - dt.timedelta(days=window_days - 1)).isoformat(), end.isoformat()


def days_of_cover(inventory: DataFrame, daily: DataFrame, as_of, lead_days: int = 7, window_days: int = 28) -> DataFrame:
    """Days of cover per series on ``as_of``, with and without open orders.

    Stock is the day's lowest known on_hand and highest known on_order (0 when
    none); demand the series' sales over the ``window_days`` days ending on
    ``as_of`` divided by ``window_days``, days without sales counting 0. A
    series is at risk when cover is below ``lead_days``, or when it sells while
    showing no stock. The sales sum carries the exact decimal total (``_sold``)
    for downstream quantities that must not suffer float rounding.
    """
    day = F.lit(as_of).cast("date")
    snap = (
        inventory.where(F.col("as_of_date") == day)
        .groupBy(*SERIES)
        .agg(F.min("on_hand").alias("on_hand"), F.max("on_order").alias("_oo"))
        .where(F.col("on_hand").isNotNull())
    )
    sold = (
        daily.where(F.col("d").between(F.date_sub(day, window_days - 1), day))
        .groupBy(*SERIES)
        .agg(F.sum("qty").alias("_sum"))
    )
    joined = snap.join(sold, list(SERIES), "left")
    total = F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(22,3)"))
    demand = total.cast("double") / F.lit(float(window_days))
    on_order = F.coalesce(F.col("_oo"), F.lit(0).cast("decimal(12,3)"))
    cols = joined.select(*SERIES, "on_hand", on_order.alias("on_order"), demand.alias("demand"), total.alias("_sold"))
    cover = F.when(F.col("demand") > 0, F.col("on_hand").cast("double") / F.col("demand"))
    with_order = F.when(F.col("demand") > 0, (F.col("on_hand") + F.col("on_order")).cast("double") / F.col("demand"))
    at_risk = (cover.isNotNull() & (cover < lead_days)) | ((F.col("demand") > 0) & (F.col("on_hand") <= 0))
    return cols.select(
        *SERIES, "on_hand", "on_order", "demand",
        cover.alias("cover"), with_order.alias("cover_with_order"),
        F.coalesce(at_risk, F.lit(False)).alias("at_risk"),
        "_sold",
    )


def cover_from_lines(inventory: DataFrame, pos_lines: DataFrame, as_of, lead_days: int = 7, window_days: int = 28) -> DataFrame:
    """Days of cover straight from sales lines, reading only the lines of the demand window."""
    first, last = demand_window(as_of, window_days)
    daily = sales.daily_sales(sales.lines_between(pos_lines, first, last))
    return days_of_cover(inventory, daily, as_of, lead_days, window_days)


def public_cover(cover: DataFrame) -> DataFrame:
    return cover.drop("_sold")


def reorder_suggestions(cover: DataFrame, target_days: int = 14, window_days: int = 28) -> DataFrame:
    """Whole units to order where stock plus open orders fall short of ``target_days`` of demand.

    need = target_days x demand - on_hand - on_order, evaluated exactly in
    decimals from the sales total, so a need that is a whole number is not
    pushed up a unit by float rounding.
    """
    need = (F.col("_sold") * target_days - (F.col("on_hand") + F.col("on_order")) * window_days) / F.lit(window_days)
    return cover.where((F.col("_sold") > 0) & (need > 0)).select(
        *SERIES, "demand", "on_hand", "on_order", F.ceil(need).cast("bigint").alias("reorder_qty")
    )


def stock_projection(cover: DataFrame, current: DataFrame, as_of, horizon: int = 14, window_days: int = 28) -> DataFrame:
    """Stock of every series of ``cover`` at the end of each of the ``horizon`` days after ``as_of``.

    Each day starts with the stock of the day before (0 for a negative count),
    gains the undelivered purchase-order lines promised for it and loses the
    mean daily demand; what demand finds no stock for is ``short`` and is not
    made up later. Overdue lines and lines without a promise bring nothing.

    With P the running sum of arrivals less demand and S the first stock, stock
    that never falls below 0 is ``P - min(-S, lowest P so far)``: two running
    aggregates over one short window per series, exact in decimals.
    """
    day = F.lit(as_of).cast("date")
    units = "decimal(22,3)"
    due = current.where(F.col("delivered_date").isNull() & F.col("promised_date").between(F.date_add(day, 1), F.date_add(day, horizon)))
    arrivals = due.groupBy(*SERIES, F.col("promised_date").alias("d")).agg(
        F.sum(F.coalesce("shipped_qty", "ordered_qty")).cast(units).alias("arrivals")
    )
    demand = F.greatest(F.round(F.col("_sold") / F.lit(window_days), 3), F.lit(0)).cast(units)
    days = cover.select(
        *SERIES,
        F.greatest("on_hand", F.lit(0)).cast(units).alias("_first"),
        demand.alias("demand"),
        F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, horizon))).alias("d"),
    )
    order = Window.partitionBy(*SERIES).orderBy("d")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(arrivals, [*SERIES, "d"], "left")
        .withColumn("arrivals", F.coalesce("arrivals", F.lit(0)).cast(units))
        .withColumn("_net", F.sum(F.col("arrivals") - F.col("demand")).over(so_far))
        .withColumn("stock", (F.col("_net") - F.least(-F.col("_first"), F.min("_net").over(so_far))).cast(units))
        .withColumn("_before", F.coalesce(F.lag("stock").over(order), "_first"))
        .select(
            *SERIES, "d", "demand", "arrivals", "stock",
            (F.col("demand") + F.col("stock") - F.col("_before") - F.col("arrivals")).cast(units).alias("short"),
        )
    )


def markdown_candidates(cover: DataFrame, skus: DataFrame, target_days: int = 14, factor: int = 4) -> DataFrame:
    """Series holding more than ``factor`` x ``target_days`` of cover, with the excess and its cost."""
    limit = float(factor * target_days)
    costs = skus.select("sku_id", F.col("unit_cost").cast("double").alias("_cost"))
    over = cover.where(F.col("cover") > limit).join(costs, "sku_id", "left")
    excess = F.col("on_hand").cast("double") - F.lit(limit) * F.col("demand")
    return over.select(
        *SERIES, "cover", excess.alias("excess_units"), (excess * F.col("_cost")).alias("excess_value")
    )


def exposure_candidates(anomalies: DataFrame, cover: DataFrame, start, end) -> DataFrame:
    """Series with unusually low sales days in ``start`` .. ``end`` while stock was on hand."""
    low = (
        anomalies.where(
            (F.col("direction") == "low")
            & F.col("d").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        )
        .groupBy(*SERIES)
        .agg(F.countDistinct("d").alias("low_days"), F.min("z").alias("min_z"))
    )
    stocked = cover.where(F.col("on_hand") > 0).select(*SERIES, "on_hand")
    return low.join(stocked, list(SERIES), "inner").select(*SERIES, "low_days", "min_z", "on_hand")


def store_lead_times(shipments: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Per store, a high quantile of order-to-delivery days over purchase-order lines.

    A line is opened by its first version, so its lead time runs from the date
    of its earliest ``updated_at`` to its delivery date; lines not yet delivered
    or delivered before they were opened are left out. Lead times are whole days
    in a narrow range, so the quantile is read exactly from a per-store
    histogram: the smallest lead time with at least ``quantile`` of the store's
    lines at or below it (at least one day).
    """
    lines = shipments.groupBy("po_id", "sku_id").agg(
        F.first("store_id").alias("store_id"),
        F.to_date(F.min("updated_at")).alias("_opened"),
        F.max("delivered_date").alias("_delivered"),
    )
    days = F.datediff("_delivered", "_opened")
    timed = lines.where(F.col("_delivered").isNotNull() & (days >= 0)).select("store_id", days.alias("_days"))
    hist = timed.groupBy("store_id", "_days").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("store_id").orderBy("_days").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_n").over(Window.partitionBy("store_id"))
    ranked = hist.select("store_id", "_days", upto.alias("_upto"), total.alias("_total"))
    return ranked.groupBy("store_id").agg(
        F.max("_total").alias("lead_lines"),
        F.greatest(F.min(F.when(F.col("_upto") >= F.lit(quantile) * F.col("_total"), F.col("_days"))), F.lit(1))
        .cast("int")
        .alias("lead_days"),
    )


def reorder_points(
    inventory: DataFrame,
    pos_lines: DataFrame,
    shipments: DataFrame,
    as_of,
    window_days: int = 28,
    service_z: float = 1.645,
    lead_quantile: float = 0.9,
) -> DataFrame:
    """Safety stock and reorder point per series on ``as_of``.

    Daily demand mean and sample deviation are taken over the ``window_days``
    days ending on ``as_of``, days without sales counting 0, from the day sums
    and sums of squares (so no dense grid is built). With the store's lead time
    L: safety stock = z x deviation x sqrt(L) and reorder point = mean x L +
    safety stock; a series is below its reorder point when stock on hand plus
    open orders is.
    """
    first, last = demand_window(as_of, window_days)
    daily = sales.daily_sales(sales.lines_between(pos_lines, first, last))
    moments = daily.where(F.col("qty").isNotNull()).groupBy(*SERIES).agg(
        F.sum(F.col("qty").cast("double")).alias("_s"),
        F.sum(F.pow(F.col("qty").cast("double"), 2)).alias("_q"),
    )
    cover = days_of_cover(inventory, daily, as_of, window_days=window_days)
    n = float(window_days)
    s_ = F.coalesce(F.col("_s"), F.lit(0.0))
    q_ = F.coalesce(F.col("_q"), F.lit(0.0))
    mean = s_ / n
    sd = F.sqrt(F.greatest((q_ - s_ * s_ / n) / (n - 1), F.lit(0.0)))
    joined = cover.select(*SERIES, "on_hand", "on_order").join(moments, list(SERIES), "left").join(
        store_lead_times(shipments, lead_quantile), "store_id", "left"
    )
    safety = F.lit(service_z) * sd * F.sqrt(F.col("lead_days").cast("double"))
    point = mean * F.col("lead_days") + safety
    return joined.select(
        *SERIES,
        mean.alias("demand"),
        sd.alias("demand_sd"),
        "lead_days",
        safety.alias("safety_stock"),
        point.alias("reorder_point"),
        (F.col("on_hand") + F.col("on_order")).alias("stock_position"),
        F.coalesce((F.col("on_hand") + F.col("on_order")).cast("double") < point, F.lit(False)).alias("below_reorder_point"),
    )
