"""Session helpers: a tuned local session for tests and tools, and shared folders.

Library functions never change the caller's session settings. They only read
``spark.checkpoint.dir`` (for lineage cuts in iterative jobs) and
``spark.sql.warehouse.dir`` (where jobs that must write place their output when
the caller gives no path).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sportlake") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are designed for.

    AQE re-plans joins at run time (broadcasting small sides it has measured,
    splitting skewed partitions) and coalesces small shuffle partitions.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_root(spark: SparkSession) -> str:
    """The shared warehouse folder named by the session."""
    return spark.conf.get("spark.sql.warehouse.dir")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job that writes, under the warehouse root.

    Each call gets its own folder, so concurrent or repeated runs never see
    each other's files and nothing has to be cleared.
    """
    return _join(warehouse_root(spark), "sportlake_runs", f"{job}-{uuid.uuid4().hex[:12]}")


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context has a checkpoint folder and return it.

    The folder named by ``spark.checkpoint.dir`` is used when the session sets
    it; otherwise a folder under the shared warehouse root is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(warehouse_root(spark), "sportlake_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
