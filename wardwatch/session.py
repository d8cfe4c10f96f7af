"""Session helpers: a configured local session for tests and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "wardwatch") -> SparkSession:
    """A local session with adaptive execution, UTC time zone and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder shared by the cluster, as named by ``spark.checkpoint.dir``.

    When the setting is unset, an explicitly set checkpoint folder's parent is
    used. Only a local session may fall back to a fixed folder under the
    machine's temporary folder; on a cluster a machine-local folder would not
    be visible to executors. The session's checkpoint folder is set when it
    is missing, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root is None and current is not None:
        root = os.path.dirname(current.rstrip("/"))
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = os.path.join(tempfile.gettempdir(), "wardwatch-shared")
    if root.startswith("file:"):
        root = root[len("file:"):]
    if current is None:
        sc.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root (see ``shared_root``)."""
    root = shared_root(spark)
    return os.path.join(root, *parts) if parts else root


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared root, for one run's outputs."""
    return shared_dir(spark, "wardwatch-runs", f"{kind}-{uuid.uuid4().hex[:12]}")
