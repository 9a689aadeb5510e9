"""Session settings and shared storage locations.

Jobs interpret every timestamp in UTC and write their durable state (warehouse tables,
streaming checkpoints, lineage cuts) under the cluster's shared checkpoint folder, which
is read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for durable job state.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).
    Only a local-mode session without one gets a fresh folder of its own; a cluster
    session without a shared folder is a configuration error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for job state")
    folder = tempfile.mkdtemp(prefix="feedkiln-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared storage and read back.

    For small tables derived from large ones, such as one row per file: the planner then
    knows their size and picks the join by it, and later steps do not compute them again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
