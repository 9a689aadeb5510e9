"""Stored staging tables kept current by merging each raw load into them.

Instead of recomputing the latest row per key over all history, the stored table (raw
text rows, one per key) is merged with each new load of the raw table in load order:
an incoming row replaces the stored row of its key only if it wins under the staging
order (NULL stamp highest, then newer stamp, then later load); new keys are inserted.
The order is total, so merging load by load gives exactly the full recomputation, and so
does merging several loads at once.

The stored table is bucketed by its key, so a merge shuffles the incoming rows only.
Every merge writes a new version of it (cutting the plan's lineage) and then records the
merged loads in a ledger; the ledger is the commit. A restart resumes after the last recorded
load, and merging a recorded load again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedkiln.operators.casting import ColumnSpec, cast_and_rename
from feedkiln.operators.latest import latest_per_key
from feedkiln.plans import video_staging as vs
from feedkiln.session import new_work_dir
from feedkiln.sources.bucketed import read_bucketed, write_bucketed
from feedkiln.sources.warehouse import read_or_empty
from feedkiln.tables import read_table

LOAD = "wh_loaded_at"
MERGED = f"{LOAD} timestamp, version int, folder string, buckets int"


def merge_load(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], tiebreak: Sequence[str],
               buckets: int) -> DataFrame:
    """The winning row of every key; a ``stored`` side in as many buckets stays where it is."""
    return latest_per_key(stored.unionByName(incoming.repartition(buckets, *keys)), keys, vs.VERSION, tiebreak)


def loads_per_merge(pending: Sequence[Row], merged_rows: int) -> Iterator[list[Row]]:
    """Deal ``pending`` loads (with their ``n_rows``), in order, to merges.

    A merge writes the whole table anew, which holds at most the ``merged_rows`` so far. So it
    takes the next loads until they have as many rows: then all merges together write no more
    than twice the rows of all loads, however many loads there are.
    """
    merge, rows = [], 0
    for load in pending:
        merge.append(load)
        rows += load["n_rows"]
        if rows >= merged_rows:
            yield merge
            merge, rows, merged_rows = [], 0, merged_rows + rows
    if merge:
        yield merge


def rows_of_loads(raw: DataFrame, loads: Sequence[dt.datetime | None]) -> DataFrame:
    wanted = F.col(LOAD).isin([load for load in loads if load is not None])
    return raw.where(wanted | F.col(LOAD).isNull() if None in loads else wanted)


def merge_loads(spark: SparkSession, raw: DataFrame, root: str, keys: Sequence[str],
                tiebreak: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Merge every load of ``raw`` not yet in the ledger at ``root``; return the stored rows.

    Loads are identified by their ``wh_loaded_at``; the list of loads is a small manifest
    collected to the driver. Large loads are merged one by one, small ones together with the
    loads after them (see ``loads_per_merge``). A new table gets
    ``buckets`` parts, by default as many as the session's shuffles, and keeps that number:
    choose it for the size that the table will reach.
    """
    ledger_path = os.path.join(root, "_merged")
    merged = read_or_empty(spark, ledger_path, MERGED)
    done = {row[LOAD] for row in merged.select(LOAD).collect()}
    loads = raw.groupBy(LOAD).agg(F.count(F.lit(1)).alias("n_rows")).orderBy(LOAD).collect()
    pending = [load for load in loads if load[LOAD] not in done]
    merged_rows = sum(load["n_rows"] for load in loads if load[LOAD] in done)
    last = merged.orderBy(F.desc("version")).first()
    version, folder = (last["version"], last["folder"]) if last else (0, None)
    buckets = last["buckets"] if last else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored() -> DataFrame:
        if folder is None:
            return spark.createDataFrame([], raw.schema)
        return read_bucketed(spark, os.path.join(root, folder), raw.schema, keys, buckets)

    for merge in loads_per_merge(pending, merged_rows):
        stamps = [load[LOAD] for load in merge]
        rows = merge_load(stored(), rows_of_loads(raw, stamps), keys, tiebreak, buckets)
        version += 1
        # A merge that broke off leaves a folder that no record names.
        folder = f"v{version}-{uuid.uuid4().hex[:8]}"
        write_bucketed(rows, os.path.join(root, folder), keys, buckets)
        # One file names all loads of a merge, so they are recorded together.
        spark.createDataFrame([(stamp, version, folder, buckets) for stamp in stamps], MERGED).coalesce(
            1).write.mode("append").parquet(ledger_path)
    return stored()


def upsert_staging(spark: SparkSession, raw: DataFrame, root: str, keys: Sequence[str],
                   spec: list[ColumnSpec]) -> DataFrame:
    stored = merge_loads(spark, raw, root, keys, vs._tiebreak(spec))
    return cast_and_rename(stored, spec)


def upsert_stg_daily_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "video_daily_raw")
    return upsert_staging(spark, raw, new_work_dir(spark, "stg-daily-video"), vs.DAILY_KEYS,
                          vs.DAILY_SPEC)


def upsert_stg_daily_video_devicetype(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "video_device_raw")
    return upsert_staging(spark, raw, new_work_dir(spark, "stg-daily-video-devicetype"),
                          vs.DEVICE_KEYS, vs.DEVICE_SPEC)
