"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder taken from the cluster's settings."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from .config import HOT_GROUP_ROWS, HOT_GROUP_ROWS_CONF


def local_session(cores: int = 8, app: str = "starloom", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, AQE on,
    no web UI."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names a folder every executor can reach and it is
    used as is.  Where it is unset, a local session gets a fresh local folder, and
    a cluster an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="starloom-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for tables a job writes to
    cut lineage or to stage results."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


def hot_group_rows(spark: SparkSession) -> int:
    """Row count above which a group is handled as skewed."""
    value = spark.conf.get(HOT_GROUP_ROWS_CONF, None)
    return int(value) if value else HOT_GROUP_ROWS
