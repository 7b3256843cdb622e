"""Session helpers: making the package importable by Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_FLAG = "shelfwise.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``shelfwise`` importable on every Python worker of the session.

    Grouped-map and pandas functions run in Python workers, which may not have
    the package on their path. The package is zipped once on the driver and
    added with ``addPyFile``, which distributes it to executors.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shelfwise-pkg-"), "shelfwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")


def recommended_settings(input_bytes: int, total_cores: int, executor_memory_bytes: int = 16 * 2**30) -> dict[str, str]:
    """Session settings sized for the jobs of this library at a given scale.

    * Parquet splits of 256 MiB (512 MiB beyond 10 TiB of input) keep scan tasks
      long enough to amortise scheduling while one split fits comfortably in a
      task's share of executor memory.
    * Shuffle partitions start at about 200 MiB of line-level input each (the
      upper bound of what a line-level aggregation or join shuffles) and never
      below two per core; adaptive execution then coalesces them to its advisory
      size, so small inputs do not pay for the large count.
    * Skewed partitions beyond four advisory sizes are split (a hot SKU or store
      in a sort-merge join), and dimension joins broadcast only below 64 MiB,
      checked by Spark on measured sizes.
    """
    tib = 2**40
    split = 512 * 2**20 if input_bytes > 10 * tib else 256 * 2**20
    advisory = 256 * 2**20
    shuffle_partitions = max(total_cores * 2, -(-input_bytes // (200 * 2**20)))
    # Per-task memory share: the split and a shuffle block must both fit.
    per_task = executor_memory_bytes // 8
    split = min(split, max(per_task // 2, 64 * 2**20))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * advisory),
        "spark.sql.shuffle.partitions": str(int(shuffle_partitions)),
        "spark.sql.files.maxPartitionBytes": str(int(split)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 2**20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 2**20),
    }
