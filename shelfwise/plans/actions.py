"""Daily recommendation run: actions, their JSON payloads and the per-store backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import actions, forecast, risk, sales
from shelfwise.plans.common import ACTIVITY_END, stored, tables, write_table
from shelfwise.sources.versioned import publish_and_read


def _cover(spark: SparkSession, root: str, t, as_of: str) -> DataFrame:
    """Days of cover, written once: every kind of action reads it, and the raw lines are scanned only here."""
    cover = risk.cover_from_lines(t.inventory, t.pos_lines, as_of)
    return publish_and_read(stored(spark, root, "action_cover"), cover, meta={"as_of": as_of})


def recommend_actions(spark: SparkSession, root: str, as_of: str = ACTIVITY_END) -> DataFrame:
    """Transfer, reorder, price and exposure actions for the day, written as the day's action table."""
    t = tables(spark, root)
    anomalies = forecast.detect_anomalies(forecast.baseline_scored_history(sales.daily_sales(t.pos_lines), t.calendar))
    table = actions.recommend_actions(_cover(spark, root, t, as_of), anomalies, t.stores, t.skus, as_of)
    return write_table(spark, root, "actions", table)


def transfer_plan(spark: SparkSession, root: str, as_of: str = ACTIVITY_END) -> DataFrame:
    """Stock moves between stores of one region, before reordering."""
    t = tables(spark, root)
    return actions.transfer_plan(_cover(spark, root, t, as_of), t.stores)


def action_payloads(spark: SparkSession, root: str, as_of: str = ACTIVITY_END) -> DataFrame:
    """Each recommended action as a validated JSON document for the application."""
    return actions.action_payloads(recommend_actions(spark, root, as_of))


def action_backlog(spark: SparkSession, root: str, as_of: str = ACTIVITY_END, top_n: int = 5) -> DataFrame:
    """The top actions per store by estimated impact minus cost."""
    return actions.action_backlog(recommend_actions(spark, root, as_of), top_n)
