"""Price response: how demand reacts to price, and the price cuts that clear overstock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import SERIES

# A category whose prices varied less than this in total (squared logarithms) tells nothing.
LEAST_VARIATION = 1e-6


def category_name(category: Column) -> Column:
    """``category`` without surrounding spaces and with A-Z in upper case."""
    return F.translate(F.trim(category), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def price_response(pos_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Price elasticity per SKU: ``sku_id, days, category_elasticity, elasticity``.

    Per series and day, the logarithm of the quantity sold is held against that
    of the day's median price, both as deviations from the series' own mean, so
    that large and small stores count alike. The slope over all stores is drawn
    towards that of the category, with the weight of an average SKU of it: where
    a price hardly varied, the category decides. Returns and lines without a
    price, day, store or listed SKU are left out. Variances are merged across
    the cluster, one row per series and task.
    """
    listed = skus.select("sku_id", category_name(F.col("category")).alias("category"))
    lines = pos_lines.where("qty > 0 and revenue > 0 and txn_ts is not null and store_id is not null")
    price = F.col("revenue").cast("double") / F.col("qty").cast("double")
    days = lines.groupBy(*SERIES, F.to_date("txn_ts").alias("d")).agg(
        F.log(F.sum("qty").cast("double")).alias("q"), F.log(F.median(price)).alias("p")
    )
    series = days.groupBy(*SERIES).agg(
        F.count("*").alias("days"),
        (F.var_pop("p") * F.count("*")).alias("spp"),
        (F.covar_pop("p", "q") * F.count("*")).alias("spq"),
    )
    own = series.groupBy("sku_id").agg(*(F.sum(c).alias(c) for c in ("days", "spp", "spq"))).join(listed, "sku_id")
    slope = F.when(F.sum("spp") >= LEAST_VARIATION, F.sum("spq") / F.sum("spp"))
    shared = own.groupBy(F.col("category").alias("_category")).agg(slope.alias("category_elasticity"), F.avg("spp").alias("_weight"))
    drawn = (F.col("spq") + F.col("_weight") * F.col("category_elasticity")) / (F.col("spp") + F.col("_weight"))
    return own.join(shared, F.col("category").eqNullSafe(F.col("_category"))).select(
        "sku_id", "days", "category_elasticity", F.when(F.col("category_elasticity").isNotNull(), drawn).alias("elasticity")
    )


def markdown_plan(cover: DataFrame, response: DataFrame, skus: DataFrame, limit_days: float = 56) -> DataFrame:
    """The price cut that brings each series above ``limit_days`` of cover down to it, and what it does to daily margin.

    Demand moves with the price to the power of the SKU's elasticity. Without a
    negative elasticity no cut clears the stock, and cut, price and margin are
    null, as they are where the master knows no price or cost.
    """
    priced = skus.select("sku_id", *(F.col(c).cast("double") for c in ("unit_price", "unit_cost")))
    over = cover.where(F.col("cover") > limit_days).join(response.select("sku_id", "elasticity"), "sku_id", "left").join(priced, "sku_id", "left")
    growth = F.col("cover") / limit_days
    kept = F.when(F.col("elasticity") < 0, F.pow(growth, 1 / F.col("elasticity")))
    new_price = F.col("unit_price") * kept
    change = F.col("demand") * (growth * (new_price - F.col("unit_cost")) - (F.col("unit_price") - F.col("unit_cost")))
    return over.select(
        *SERIES,
        "cover",
        "elasticity",
        (1 - kept).alias("cut"),
        new_price.alias("new_price"),
        change.alias("margin_change"),
        F.coalesce(new_price < F.col("unit_cost"), F.lit(False)).alias("below_cost"),
    )
