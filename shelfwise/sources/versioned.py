"""Versioned Parquet tables in the cluster's shared folder.

A derived table is written to a fresh version directory and only then recorded
in an append-only version log, so readers keep reading the previous complete
version while a new one is written, and a failed write leaves nothing visible.
Streaming jobs name versions after their batch id, which makes a replayed batch
a no-op.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("published_at_ms", T.LongType()),
        T.StructField("meta", T.StringType()),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without that setting a private folder is created and
    recorded in the session, so later calls agree; on a cluster the setting is
    required, since a machine-local folder would not be visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shelfwise-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession, root: str, *parts: str) -> str:
    """Folder for the outputs derived from the table folder ``root``.

    The folder is keyed by the data folder and the library version, so stored
    tables and stream checkpoints written by another release are never resumed
    with different semantics.
    """
    from shelfwise import __version__

    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_dir(spark), "shelfwise", __version__, tag, *parts])


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A table stored as immutable version directories plus a version log."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.base}/_versions"

    def data_path(self, version: str) -> str:
        return f"{self.base}/data/v={version}"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return None

    def latest(self) -> tuple[str, dict] | None:
        """(version, meta) of the newest published version, or None."""
        log = self.log()
        if log is None:
            return None
        row = log.orderBy(F.desc("version")).select("version", "meta").first()
        if row is None:
            return None
        return row["version"], json.loads(row["meta"] or "{}")

    def has_version(self, version: str) -> bool:
        log = self.log()
        return log is not None and log.where(F.col("version") == version).limit(1).count() > 0

    def publish(
        self,
        df: DataFrame,
        version: str | None = None,
        meta: dict | None = None,
        partition_by: list[str] | None = None,
    ) -> str:
        """Write ``df`` as a new version and record it; returns the version name.

        Publishing a version that is already recorded does nothing, so a retried
        or replayed step with the same version name is harmless. A freshly
        generated name cannot be recorded yet, so only given names are checked.
        """
        if version is None:
            version = new_version()
        elif self.has_version(version):
            return version
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.data_path(version))
        entry = [(version, int(time.time() * 1000), json.dumps(meta or {}, sort_keys=True))]
        self.spark.createDataFrame(entry, _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        return version

    def meta(self, version: str) -> dict:
        log = self.log()
        row = None if log is None else log.where(F.col("version") == version).select("meta").first()
        return json.loads(row["meta"] or "{}") if row else {}

    def publish_parts(
        self,
        df: DataFrame,
        key: str,
        touched: list[str] | None,
        previous: str | None = None,
        version: str | None = None,
        meta: dict | None = None,
    ) -> str:
        """Publish a version that rewrites only the ``touched`` values of part column ``key``.

        ``df`` holds the rows of the touched parts (with column ``key``); every
        other part is taken over from version ``previous`` by reference, so its
        files are neither copied nor shuffled. The version's metadata maps each
        part to the version folder holding it. ``touched=None`` takes the parts
        from what was written (a first build).
        """
        if version is None:
            version = new_version()
        elif self.has_version(version):
            return version
        parts = dict(self.meta(previous).get("parts", {})) if previous else {}
        df.write.mode("overwrite").partitionBy(key).parquet(self.data_path(version))
        written = {str(r[0]) for r in self.spark.read.schema(df.schema).parquet(self.data_path(version)).select(key).distinct().collect()}
        # A touched part without rows any more is gone.
        parts = {value: v for value, v in parts.items() if value not in (touched or [])} | dict.fromkeys(sorted(written), version)
        entry_meta = {**(meta or {}), "parts": parts, "part_key": key}
        entry = [(version, int(time.time() * 1000), json.dumps(entry_meta, sort_keys=True))]
        self.spark.createDataFrame(entry, _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        return version

    def read_parts(self, version: str, values: list[str], schema: T.StructType) -> DataFrame:
        """Rows of the given parts of a part-referencing version (empty when none exist)."""
        meta = self.meta(version)
        parts, key = meta.get("parts", {}), meta.get("part_key")
        paths = [f"{self.data_path(parts[v])}/{key}={v}" for v in sorted(values) if v in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: str | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Read a version (the newest when none is given)."""
        if version is None:
            found = self.latest()
            if found is None:
                raise FileNotFoundError(f"no published version under {self.base}")
            version, meta = found
        else:
            meta = self.meta(version)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        parts = meta.get("parts")
        if parts is None:
            return reader.parquet(self.data_path(version))
        key = meta["part_key"]
        paths = [f"{self.data_path(v)}/{key}={value}" for value, v in sorted(parts.items())]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"version {version} under {self.base} holds no parts; reading it needs a schema")
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*paths)


def publish_and_read(table: VersionedTable, df: DataFrame, **kwargs) -> DataFrame:
    """Publish ``df`` and return the published rows, with ``df``'s column order."""
    version = table.publish(df, **kwargs)
    return table.read(version, schema=df.schema).select(*df.columns)
