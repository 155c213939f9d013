"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app_name: str = "basketry") -> SparkSession:
    """A local session with the settings this library expects.

    Timestamps are rendered in UTC, adaptive execution is on (runtime
    broadcast of small join sides, skew splitting, partition coalescing) and
    the web UI is off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write intermediate and warehouse tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage.  Only a local session without one gets
    a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "intermediate tables survive executor loss"
        )
    folder = tempfile.mkdtemp(prefix="basketry-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unique sub-folder name under the work root (not yet created)."""
    root = work_root(spark)
    if "://" not in root:
        root = root.replace("file:", "", 1) if root.startswith("file:") else root
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, prefix: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the work root and return a DataFrame reading it.

    Cuts the lineage in one pass (an eager RDD checkpoint computes its input
    twice) and keeps columnar storage, so later scans prune columns.  The
    folder is shared storage on a cluster, so a lost executor loses nothing.
    """
    path = new_folder(df.sparkSession, prefix)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def recommended_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at about one per ``partition_bytes`` of input
    (at least two waves of tasks) and adaptive execution coalesces them to
    the same advisory size; scans split files at that size; skewed join
    partitions above five times the median are split.
    """
    by_size = -(-max(input_bytes, 1) // partition_bytes)
    shuffle = max(2 * total_cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
