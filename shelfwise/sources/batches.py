"""Append-only tables made of committed batches.

Each batch is written to its own ``batch=<id>`` folder and becomes visible only
once its id is appended to the commit log; readers keep only committed
batches. A batch that failed half-way is never read, and writing a batch id
that is already committed does nothing, so retries and replays are harmless.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch", T.StringType()), T.StructField("committed_at_ms", T.LongType())]
)


class CommittedBatches:
    """A set of tables under ``base`` that grow by committed batches."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.base}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def is_committed(self, batch: str) -> bool:
        return self.commits().where(F.col("batch") == batch).limit(1).count() > 0

    def write(self, batch: str, outputs: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> bool:
        """Write every output of ``batch`` and then commit it; False when it was already committed.

        ``partition_by`` names, per output, columns to partition its files by, so
        later reads that filter or semi-join on them prune whole folders.
        """
        if self.is_committed(batch):
            return False
        for name, df in outputs.items():
            writer = df.write.mode("overwrite")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{self.base}/{name}/batch={batch}")
        entry = [(batch, int(time.time() * 1000))]
        self.spark.createDataFrame(entry, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        return True

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of table ``name`` from committed batches, with the ``batch`` column."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
        try:
            rows = self.spark.read.schema(full).parquet(f"{self.base}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], full)
        return rows.join(self.commits().select("batch"), "batch", "left_semi").select(*full.fieldNames())
