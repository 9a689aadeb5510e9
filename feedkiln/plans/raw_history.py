"""Removal of superseded versions from the raw video tables.

Every run restates all history, so the raw tables grow with each of them, while staging reads
one version per key. Pruning keeps all rows of recent runs and, of the older ones, the version
that staging would choose among them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkiln.operators.latest import latest_per_key
from feedkiln.plans import video_runs as vr
from feedkiln.plans.video_staging import DAILY_KEYS, DEVICE_KEYS, VERSION
from feedkiln.registry import DAILY_VIDEO_COLUMNS
from feedkiln.session import new_work_dir
from feedkiln.sources.warehouse import read_or_empty
from feedkiln.tables import read_table

#: Runs from this time on are kept whole.
CUTOFF = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)
KEYS = {"video_daily_raw": DAILY_KEYS, "video_device_raw": DEVICE_KEYS}
#: Rows of one run and load that differ rank by these texts, then by all others.
TIES = ("wh_loaded_at", "views", "engagedViews", "estimatedMinutesWatched", "comments")


def prune_history(raw: DataFrame, keys: Sequence[str], cutoff: dt.datetime) -> DataFrame:
    """``raw`` without the versions before ``cutoff`` that no staging model needs any more.

    Rows without a stamp and those of later runs all stay, repeated ones too.
    """
    old = F.coalesce(F.col(VERSION) < F.lit(cutoff), F.lit(False))
    others = [c for c in raw.columns if c not in (*TIES, *keys, VERSION)]
    ties = [c for c in TIES if c in raw.columns] + others
    return raw.where(~old).unionByName(latest_per_key(raw.where(old), keys, VERSION, ties))


def prune_table(spark: SparkSession, raw: DataFrame, warehouse_root: str, table: str,
                cutoff: dt.datetime) -> DataFrame:
    """Store the pruned version of a raw table and return it.

    The stamps of all runs that ``raw`` holds are written down first, so that the run loader
    does not load a pruned run again. The version counts once it is written whole; ``raw``
    itself is left as it is, so a failure midway loses nothing.
    """
    vr.held_stamps(spark, warehouse_root, {table: raw}, vr.run_ledger(spark, warehouse_root))
    versions = os.path.join(warehouse_root, "_pruned", table)
    done = read_or_empty(spark, os.path.join(versions, "_done"), "version int")
    version = (done.agg(F.max("version")).first()[0] or 0) + 1
    path = os.path.join(versions, f"v{version}")
    prune_history(raw, KEYS[table], cutoff).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(
        os.path.join(versions, "_done"))
    return spark.read.schema(raw.schema).parquet(path)


def prune_raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw video tables after pruning, in one frame."""
    root = new_work_dir(spark, "pruned-raw")
    daily, device = (prune_table(spark, read_table(spark, tables_dir, table), root, table, CUTOFF)
                     .withColumn("table_name", F.lit(table)) for table in KEYS)
    columns = sorted([*DAILY_VIDEO_COLUMNS, "deviceType"])
    return daily.unionByName(device, allowMissingColumns=True).select(
        "table_name", *columns, "s3_run_ts", "wh_loaded_at")
