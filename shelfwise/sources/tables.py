"""Declared schemas of the base tables and typed readers.

Every job reads its inputs through :func:`read_table`, so a file whose physical
types drift (for example a timestamp written with a time zone) fails loudly at
the scan instead of silently changing a result type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_QTY = T.DecimalType(12, 3)
_MONEY = T.DecimalType(12, 2)
_PRICE = T.DecimalType(12, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stores": _schema(
        ("store_id", _STR), ("store_name", _STR), ("region", _STR), ("cluster", _STR), ("opened_date", _DATE)
    ),
    "skus": _schema(
        ("sku_id", _STR), ("sku_name", _STR), ("category", _STR), ("subcategory", _STR),
        ("unit_cost", _PRICE), ("unit_price", _PRICE),
    ),
    "calendar": _schema(
        ("d", _DATE), ("dow", T.ByteType()), ("dom", T.ByteType()), ("month", T.ByteType()),
        ("year", T.ShortType()), ("is_weekend", T.BooleanType()), ("week_of_year", T.ByteType()),
        ("month_name", _STR), ("is_holiday", T.BooleanType()),
    ),
    "pos_lines": _schema(
        ("txn_ts", _TS), ("store_id", _STR), ("sku_id", _STR), ("qty", _QTY), ("revenue", _MONEY),
        ("loaded_at", _TS),
    ),
    "inventory": _schema(
        ("as_of_date", _DATE), ("store_id", _STR), ("sku_id", _STR), ("on_hand", _QTY), ("on_order", _QTY)
    ),
    "shipments": _schema(
        ("po_id", _STR), ("store_id", _STR), ("sku_id", _STR), ("ordered_qty", _QTY), ("promised_date", _DATE),
        ("shipped_qty", _QTY), ("shipped_date", _DATE), ("delivered_date", _DATE), ("updated_at", _TS),
    ),
    "promos": _schema(
        ("start_date", _DATE), ("end_date", _DATE), ("store_id", _STR), ("sku_id", _STR),
        ("promo_type", _STR), ("lift_factor", T.DecimalType(6, 3)),
    ),
    "model_registry": _schema(
        ("store_id", _STR), ("sku_id", _STR), ("model_uri", _STR), ("created_at", _TS), ("updated_at", _TS)
    ),
    "data_tests": _schema(("test_name", _STR), ("severity", _STR), ("sql_text", _STR)),
    "sales_feed": _schema(("source_file", _STR), ("line_no", T.IntegerType()), ("payload", _STR)),
    "forecasts": _schema(
        ("d", _DATE), ("store_id", _STR), ("sku_id", _STR), ("method", _STR), ("forecast", T.DecimalType(22, 3)),
        ("created_at", _TS),
    ),
    "trial_stores": _schema(("trial_id", _STR), ("store_id", _STR), ("arm", _STR), ("started_on", _DATE)),
    "trial_weeks": _schema(
        ("trial_id", _STR), ("store_id", _STR), ("week_start", _DATE), ("due_lines", T.LongType()), ("otif_lines", T.LongType())
    ),
}

BASE_TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of base table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read base table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the base tables of one table folder.

    ``Tables(spark, root).pos_lines`` reads ``<root>/pos_lines.parquet`` with its
    declared schema. Each access builds a fresh scan, so Spark can prune columns
    and push filters for every consumer separately.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def register_views(self, names=BASE_TABLES) -> None:
        """Register the base tables as temporary views under their own names."""
        for name in names:
            read_table(self.spark, self.root, name).createOrReplaceTempView(name)
