"""Replenishment recommendations: transfers, reorders, markdowns and exposure.

Rules stand in for generated text, and each action carries an estimated cost
and margin impact computed from the product master:

* transfer: surplus stock (beyond ``target_days`` of demand) of a SKU moves to
  stores of the same region that are short of it. Surplus and need are laid on
  one axis as running sums per (region, SKU); each transfer is the overlap of a
  donor's and a receiver's interval. The intervals are merged with one sort per
  (region, SKU), so no donor x receiver pairs are formed and the total moved is
  min(total surplus, total need).
* reorder: the need left after transfers.
* price: a markdown where cover exceeds ``markdown_factor`` x ``target_days``.
* exposure: more shelf space where recent low-demand anomalies coincide with stock.

Cost and impact conventions (units x per-unit amounts): a transfer costs
``handling_rate`` of unit cost and protects the unit margin; a reorder costs
unit cost and earns the unit margin; a markdown gives away ``markdown_rate`` of
the price and recovers the rest of the excess at the reduced price; an exposure
costs a fixed ``display_cost`` and earns the margin of the missed units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import SERIES

ACTION_COLUMNS = (
    "action_id", "action_type", "store_id", "sku_id", "source_store_id", "units",
    "est_cost", "est_margin_impact", "reason", "as_of",
)


def _need_and_surplus(cover: DataFrame, target_days: int, window_days: int) -> DataFrame:
    """Whole-unit need (short of target cover) and surplus (beyond it), exactly in decimals.

    Net returns count as no demand, so the surplus never exceeds the stock on hand.
    """
    target_units = F.greatest(F.col("_sold"), F.lit(0)) * target_days
    need = F.ceil((target_units - (F.col("on_hand") + F.col("on_order")) * window_days) / F.lit(window_days))
    surplus = F.floor((F.col("on_hand") * window_days - target_units) / F.lit(window_days))
    return cover.select(
        "*",
        F.when((F.col("_sold") > 0) & (need > 0), need).otherwise(F.lit(0)).cast("bigint").alias("need"),
        F.when(surplus > 0, surplus).otherwise(F.lit(0)).cast("bigint").alias("surplus"),
    )


def transfer_plan(cover: DataFrame, stores: DataFrame, target_days: int = 14, window_days: int = 28) -> DataFrame:
    """Units to move from surplus stores to short stores of the same region, per SKU."""
    sized = _need_and_surplus(cover, target_days, window_days).join(
        stores.where(F.col("region").isNotNull()).select("store_id", "region"), "store_id", "inner"
    )
    group = ("region", "sku_id")
    donors = sized.where(F.col("surplus") > 0).select(*group, "store_id", F.col("surplus").alias("_amt"))
    takers = sized.where(F.col("need") > 0).select(*group, "store_id", F.col("need").alias("_amt"))

    def intervals(df: DataFrame, role: str) -> DataFrame:
        w = Window.partitionBy(*group).orderBy(F.col("_amt").desc(), F.col("store_id"))
        end = F.sum("_amt").over(w.rowsBetween(Window.unboundedPreceding, 0))
        return df.select(
            *group, F.lit(role).alias("_role"), "store_id", (end - F.col("_amt")).alias("_start"),
            F.sum("_amt").over(Window.partitionBy(*group)).alias("_total"),
        )

    events = intervals(donors, "donor").unionByName(intervals(takers, "taker"))
    totals = events.groupBy(*group).pivot("_role", ["donor", "taker"]).agg(F.first("_total"))
    movable = totals.select(*group, F.least(F.col("donor"), F.col("taker")).alias("_movable")).where(
        F.col("_movable") > 0
    )
    marks = events.join(movable, list(group), "inner").where(F.col("_start") < F.col("_movable"))
    order = Window.partitionBy(*group).orderBy("_start", "_role")
    running = Window.partitionBy(*group).orderBy("_start", "_role").rowsBetween(Window.unboundedPreceding, 0)
    segments = marks.select(
        *group,
        "_start",
        F.last(F.when(F.col("_role") == "donor", F.col("store_id")), ignorenulls=True).over(running).alias("source_store_id"),
        F.last(F.when(F.col("_role") == "taker", F.col("store_id")), ignorenulls=True).over(running).alias("store_id"),
        F.coalesce(F.lead("_start").over(order), F.col("_movable")).alias("_next"),
    )
    moved = segments.where(F.col("source_store_id").isNotNull() & F.col("store_id").isNotNull()).groupBy(
        *group, "source_store_id", "store_id"
    ).agg(F.sum(F.col("_next") - F.col("_start")).alias("units"))
    return moved.where(F.col("units") > 0).select(
        "region", "sku_id", "source_store_id", "store_id", F.col("units").cast("bigint").alias("units")
    )


def recommend_actions(
    cover: DataFrame,
    anomalies: DataFrame,
    stores: DataFrame,
    skus: DataFrame,
    as_of,
    target_days: int = 14,
    window_days: int = 28,
    markdown_factor: int = 4,
    markdown_rate: float = 0.2,
    handling_rate: float = 0.05,
    display_cost: float = 5.0,
    anomaly_days: int = 28,
) -> DataFrame:
    """All recommended actions for the day, one row each, with cost and margin impact.

    Where the unit cost or price is unknown, so is every amount that depends on it (null).
    """
    day = F.lit(as_of).cast("date")
    prices = skus.select("sku_id", F.col("unit_cost").cast("double").alias("_cost"), F.col("unit_price").cast("double").alias("_price"))
    gain = F.col("_price") - F.col("_cost")
    margin = F.when(gain.isNotNull(), F.greatest(gain, F.lit(0.0)))
    sized = _need_and_surplus(cover, target_days, window_days)
    transfers = transfer_plan(cover, stores, target_days, window_days)

    transfer_rows = transfers.join(prices, "sku_id", "left").select(
        F.concat_ws(":", F.lit("transfer"), "source_store_id", "store_id", "sku_id").alias("action_id"),
        F.lit("transfer").alias("action_type"),
        "store_id", "sku_id", "source_store_id",
        F.col("units").cast("double").alias("units"),
        (F.col("units") * F.col("_cost") * handling_rate).alias("est_cost"),
        (F.col("units") * margin).alias("est_margin_impact"),
        F.format_string("move %d units from %s within region %s", F.col("units"), F.col("source_store_id"), F.col("region")).alias("reason"),
    )
    received = transfers.groupBy("store_id", "sku_id").agg(F.sum("units").alias("_in"))
    reorder = (
        sized.where(F.col("need") > 0)
        .join(received, list(SERIES), "left")
        .withColumn("_left", F.col("need") - F.coalesce(F.col("_in"), F.lit(0)))
        .where(F.col("_left") > 0)
        .join(prices, "sku_id", "left")
        .select(
            F.concat_ws(":", F.lit("reorder"), "store_id", "sku_id").alias("action_id"),
            F.lit("reorder").alias("action_type"),
            "store_id", "sku_id", F.lit(None).cast("string").alias("source_store_id"),
            F.col("_left").cast("double").alias("units"),
            (F.col("_left") * F.col("_cost")).alias("est_cost"),
            (F.col("_left") * margin).alias("est_margin_impact"),
            F.format_string("%.1f days of cover with open orders, target %d", F.coalesce("cover_with_order", F.lit(0.0)), F.lit(target_days)).alias("reason"),
        )
    )
    limit = float(markdown_factor * target_days)
    # Units that a transfer takes away need no markdown.
    sent = transfers.groupBy(F.col("source_store_id").alias("store_id"), "sku_id").agg(F.sum("units").alias("_out"))
    staying = F.col("on_hand").cast("double") - F.coalesce(F.col("_out"), F.lit(0))
    excess = staying - F.lit(limit) * F.col("demand")
    slow = cover.where(F.col("cover") > limit).join(sent, list(SERIES), "left").where(excess > 0)
    price = slow.join(prices, "sku_id", "left").select(
        F.concat_ws(":", F.lit("price"), "store_id", "sku_id").alias("action_id"),
        F.lit("price").alias("action_type"),
        "store_id", "sku_id", F.lit(None).cast("string").alias("source_store_id"),
        excess.alias("units"),
        (excess * F.col("_price") * markdown_rate).alias("est_cost"),
        (excess * (F.col("_price") * (1 - markdown_rate) - F.col("_cost"))).alias("est_margin_impact"),
        F.format_string("%.0f days of cover, more than %d", F.col("cover"), F.lit(int(limit))).alias("reason"),
    )
    low = (
        anomalies.where((F.col("direction") == "low") & F.col("d").between(F.date_sub(day, anomaly_days - 1), day))
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("_days"), F.sum(-F.col("residual")).alias("_missed"))
    )
    exposure = low.join(cover.where(F.col("on_hand") > 0).select(*SERIES), list(SERIES), "inner").join(
        prices, "sku_id", "left"
    ).select(
        F.concat_ws(":", F.lit("exposure"), "store_id", "sku_id").alias("action_id"),
        F.lit("exposure").alias("action_type"),
        "store_id", "sku_id", F.lit(None).cast("string").alias("source_store_id"),
        F.col("_missed").alias("units"),
        F.lit(display_cost).alias("est_cost"),
        (F.col("_missed") * margin).alias("est_margin_impact"),
        F.format_string("%d low-demand days with stock on hand", F.col("_days")).alias("reason"),
    )
    actions = transfer_rows.unionByName(reorder).unionByName(price).unionByName(exposure)
    return actions.withColumn("as_of", day).select(*ACTION_COLUMNS)


PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("action_id", T.StringType(), False),
        T.StructField("action_type", T.StringType(), False),
        T.StructField("store_id", T.StringType(), False),
        T.StructField("sku_id", T.StringType(), False),
        T.StructField("source_store_id", T.StringType(), True),
        T.StructField("units", T.DoubleType(), False),
        T.StructField("est_cost", T.DoubleType(), True),
        T.StructField("est_margin_impact", T.DoubleType(), True),
        T.StructField("reason", T.StringType(), False),
        T.StructField("as_of", T.DateType(), False),
    ]
)
ACTION_TYPES = ("transfer", "reorder", "price", "exposure")


def action_payloads(actions: DataFrame) -> DataFrame:
    """Each action as one JSON document, validated by parsing it back against the payload schema.

    A payload is valid when it parses, every required field is present, the
    action type is known, units are positive and a transfer names its source.
    """
    doc = F.to_json(F.struct(*[F.col(f.name) for f in PAYLOAD_SCHEMA.fields]))
    parsed = actions.select("action_id", doc.alias("payload")).withColumn("_p", F.from_json("payload", PAYLOAD_SCHEMA))
    required = [F.col(f"_p.{f.name}").isNotNull() for f in PAYLOAD_SCHEMA.fields if not f.nullable]
    ok = required[0]
    for r in required[1:]:
        ok = ok & r
    ok = (
        ok
        & F.col("_p.action_type").isin(*ACTION_TYPES)
        & (F.col("_p.units") > 0)
        & ((F.col("_p.action_type") != "transfer") | F.col("_p.source_store_id").isNotNull())
    )
    return parsed.select("action_id", "payload", F.coalesce(ok, F.lit(False)).alias("valid"))


def action_backlog(actions: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` actions per store by estimated impact minus cost, ties by action id, unknown amounts last."""
    net = F.col("est_margin_impact") - F.col("est_cost")
    w = Window.partitionBy("store_id").orderBy(net.desc_nulls_last(), F.col("action_id"))
    return (
        actions.withColumn("net_impact", net)
        .withColumn("priority", F.row_number().over(w))
        .where(F.col("priority") <= top_n)
        .select("store_id", "priority", *[c for c in ACTION_COLUMNS if c != "store_id"], "net_impact")
    )
