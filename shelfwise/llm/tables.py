"""Reading the corpus tables and cutting long lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import ship_package
from shelfwise.sources.tables import table_path
from shelfwise.sources.versioned import shared_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Corpus table ``name`` (documents, pages, embeddings) of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor never repeats what came before.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


# Bytes of rows handed to a Python worker at once, unless the session sets its own limit. Long texts
# make the usual 10,000 rows a batch large, and each worker holds a batch several times over.
BATCH_BYTES = 8 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def workers_ready(df: DataFrame) -> None:
    """Make this package importable in the Python workers that serve ``df``, and bound what they receive at once."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))
