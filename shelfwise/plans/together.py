"""The five stored derived tables as one: refreshed from what is new, and visible together.

Each table is stored by month. A refresh finds the keys that new sales lines,
snapshots, promotions or shipment versions touch, works out these keys alone and
writes the months they lie in; all other months stay as they are. Tables that
depend on others read them as stored. Which version of each table is current is
recorded in a single entry at the end, so readers see all new tables or none,
and a run that fails can simply be repeated.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.columns import SERIES, SERIES_DAY
from shelfwise.operators import delivery, features, sales, stock
from shelfwise.plans.refresh import merge_daily_sums
from shelfwise.sources.landing import take_new, taken_up_to
from shelfwise.sources.versioned import VersionedTable, new_version

# Each derived table and the date that says which month a row belongs to.
DATED = {
    "daily_sales": "d", "inventory_position": "d", "otif_lines": "promised_date", "stockout_daily": "d", "demand_features": "d",
}
PART = "part_month"


def _month(column: str):
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))


def _match(rows: DataFrame, keys: DataFrame, names: tuple[str, ...], how: str) -> DataFrame:
    """Semi- or anti-join on keys that match null to null."""
    known = keys.select(*[F.col(n).alias(f"key_{n}") for n in names]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"key_{n}")) for n in names])
    return rows.join(known, same, how)


class DerivedTables:
    """The derived tables under one folder. ``inputs`` maps pos_lines, inventory, promos, shipments and calendar to their rows."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self.tables = {name: VersionedTable(spark, f"{base}/{name}") for name in DATED}
        self.log = VersionedTable(spark, f"{base}/current")

    def current(self) -> dict:
        """Versions and schemas of the tables, and how far each input has been taken in."""
        found = self.log.latest()
        if found is None:
            raise FileNotFoundError(f"no derived tables under {self.base}; build them first")
        return found[1]

    def read(self, name: str, state: dict | None = None) -> DataFrame:
        """A table as it was when ``state`` was current, by default now."""
        state = state or self.current()
        return self.tables[name].read(state["versions"][name], schema=_schema(state, name))

    def build(self, inputs: dict[str, DataFrame], landed_up_to: str, dated_up_to: str) -> None:
        """Build all tables in full from ``inputs``.

        Later refreshes take in the sales lines and shipment versions that land
        after the time ``landed_up_to``, and the snapshots and promotions that are
        dated, or end, on the day ``dated_up_to`` or later.
        """
        taken = {
            name: taken_up_to(inputs[name], column, landed_up_to, f"{self.base}/landed/{name}")
            for name, column in (("pos_lines", "loaded_at"), ("shipments", "updated_at"))
        }
        state = {"versions": {}, "schemas": {}, "taken": taken, "day": dated_up_to}
        self._write(state, "daily_sales", sales.daily_sales(inputs["pos_lines"]))
        self._write(state, "inventory_position", stock.inventory_position(inputs["inventory"], inputs["promos"], inputs["calendar"]))
        self._write(state, "otif_lines", delivery.otif_lines(inputs["shipments"]))
        daily, position = self.read("daily_sales", state), self.read("inventory_position", state)
        self._write(state, "stockout_daily", stock.stockout_daily(daily, position))
        self._write(state, "demand_features", features.demand_features(daily, inputs["calendar"], position))
        self._publish(state)

    def refresh(self, inputs: dict[str, DataFrame]) -> tuple[dict, dict]:
        """Take in everything new in ``inputs``; returns the states before and after for :meth:`changes`.

        Afterwards each table equals its full build over all rows.
        """
        before = self.current()
        state = {**before, "versions": dict(before["versions"]), "taken": dict(before["taken"])}
        lines, state["taken"]["pos_lines"] = self._take(inputs, "pos_lines", "loaded_at", before)
        versions, state["taken"]["shipments"] = self._take(inputs, "shipments", "updated_at", before)

        sums = self._keep(sales.daily_sales(lines), "sums")
        months = self._months(sums, "d")
        self._write(state, "daily_sales", merge_daily_sums(self._stored(before, "daily_sales", months), sums), months)

        flags = delivery.otif_lines(versions)
        months = self._months(flags, "promised_date")
        self._write(state, "otif_lines", self._stored(before, "otif_lines", months).unionByName(flags), months)

        position = self._keep(self._touched_position(inputs, before["day"]), "position")
        self._replace(before, state, "inventory_position", position, position)

        touched = self._keep(sums.select(*SERIES_DAY).unionByName(position.select(*SERIES_DAY)).distinct(), "touched")
        months = self._months(touched, "d")
        daily, known = (self._stored(state, name, months) for name in ("daily_sales", "inventory_position"))
        stockouts = stock.stockout_daily(_match(daily, touched, SERIES_DAY, "left_semi"), _match(known, touched, SERIES_DAY, "left_semi"))
        self._replace(before, state, "stockout_daily", stockouts, touched)

        self._refresh_features(inputs["calendar"], before, state, touched)
        newest = inputs["inventory"].agg(F.max("as_of_date").cast("string")).first()[0]
        state["day"] = max(before["day"], newest or before["day"])
        self._publish(state)
        return before, state

    def _touched_position(self, inputs: dict[str, DataFrame], day: str) -> DataFrame:
        """Position rows of all snapshots that are new or that a new promotion covers."""
        since, inventory, promos = F.lit(day).cast("date"), inputs["inventory"], inputs["promos"]
        snapshots = inventory.where(F.col("as_of_date") >= since).select(F.col("as_of_date").alias("d"), *SERIES)
        fresh = promos.where(F.col("end_date").isNull() | (F.col("end_date") >= since))
        keys = snapshots.unionByName(stock.promo_days(fresh, inputs["calendar"]).select(*SERIES_DAY)).distinct()
        own = inventory.withColumn("d", F.col("as_of_date"))
        return stock.inventory_position(_match(own, keys, SERIES_DAY, "left_semi"), promos, inputs["calendar"])

    def _refresh_features(self, calendar: DataFrame, before: dict, state: dict, touched: DataFrame) -> None:
        """Features of whole touched series are worked out anew, but only months in which they differ are written."""
        series = touched.select(*SERIES)
        daily, position = (_match(self.read(name, state), series, SERIES, "left_semi") for name in ("daily_sales", "inventory_position"))
        new = self._keep(features.demand_features(daily, calendar, position), "features")
        old = _match(self.read("demand_features", before), series, SERIES, "left_semi")

        def digest(rows: DataFrame, name: str) -> DataFrame:
            every = F.sum(F.xxhash64(*new.columns).cast("decimal(20,0)"))
            return rows.groupBy(_month("d").alias("month")).agg(F.struct(F.count("*"), every).alias(name))

        both = digest(old, "was").join(digest(new, "is"), "month", "full")
        months = [r[0] for r in both.where(~F.col("was").eqNullSafe(F.col("is"))).select("month").collect()]
        others = _match(self._stored(before, "demand_features", months), series, SERIES, "left_anti")
        self._write(state, "demand_features", others.unionByName(new.where(_month("d").isin(months))), months)

    def _replace(self, before: dict, state: dict, name: str, rows: DataFrame, keys: DataFrame) -> None:
        """Write ``rows`` in place of all stored rows with one of ``keys``."""
        months = self._months(keys, "d")
        others = _match(self._stored(before, name, months), keys, SERIES_DAY, "left_anti")
        self._write(state, name, others.unionByName(rows), months)

    def _take(self, inputs: dict[str, DataFrame], name: str, column: str, before: dict) -> tuple[DataFrame, dict]:
        return take_new(inputs[name], column, f"{self.base}/landed/{name}", before["taken"][name])

    def _keep(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written once, for the steps that read them several times."""
        path = f"{self.base}/steps/{name}/{new_version()}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _months(self, rows: DataFrame, column: str) -> list[str]:
        """The months that rows lie in: a short list, however many rows there are."""
        return [r[0] for r in rows.select(_month(column)).distinct().collect()]

    def _stored(self, state: dict, name: str, months: list[str]) -> DataFrame:
        return self.tables[name].read_parts(state["versions"][name], months, _schema(state, name))

    def _write(self, state: dict, name: str, rows: DataFrame, months: list[str] | None = None) -> None:
        """Write the given months of a table, or all of it, and note the new version in ``state``."""
        if months == []:
            return
        parted = rows.withColumn(PART, _month(DATED[name]))
        previous = state["versions"].get(name)
        state["versions"][name] = self.tables[name].publish_parts(parted, PART, months, previous=previous)
        state["schemas"].setdefault(name, rows.schema.json())

    def _publish(self, state: dict) -> None:
        rows = [(name, version) for name, version in sorted(state["versions"].items())]
        self.log.publish(self.spark.createDataFrame(rows, "table_name string, version string"), meta=state)

    def changes(self, before: dict, after: dict) -> DataFrame:
        """What a refresh did to each table and month: ``table_name, month, row_count, added, removed``.

        ``row_count`` counts the rows afterwards. Each copy of a row counts, and only months that were written are compared.
        """
        return reduce(DataFrame.unionByName, [self._changes(name, before, after) for name in DATED])

    def _changes(self, name: str, before: dict, after: dict) -> DataFrame:
        table, month = self.tables[name], F.trunc(DATED[name], "month").alias("month")
        old, new = (table.meta(state["versions"][name])["parts"] for state in (before, after))
        written = [part for part in {*old, *new} if old.get(part) != new.get(part)]
        sides = [self._stored(state, name, written).withColumn("side", F.lit(side)) for state, side in ((before, -1), (after, 1))]
        columns = [c for c in sides[0].columns if c != "side"]
        # How many copies of each row came or went.
        balance = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("side").alias("n"))
        moved = balance.select(month, F.greatest("n", F.lit(0)).alias("added"), F.greatest(-F.col("n"), F.lit(0)).alias("removed"))
        counted = self.read(name, after).select(month, F.lit(1).alias("row_count"))
        every = counted.select("month", "row_count", F.lit(0).alias("added"), F.lit(0).alias("removed")).unionByName(
            moved.select("month", F.lit(0).alias("row_count"), "added", "removed")
        )
        sums = [F.sum(c).cast("long").alias(c) for c in ("row_count", "added", "removed")]
        return every.groupBy("month").agg(*sums).select(F.lit(name).alias("table_name"), "month", "row_count", "added", "removed")


def _schema(state: dict, name: str):
    return StructType.fromJson(json.loads(state["schemas"][name]))
