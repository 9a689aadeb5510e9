"""Continuous loading of fetched time-based runs into the raw table as responses arrive.

Responses are buffered per run and micro-batch. The open runs (buffered, not yet held) are
a manifest from the buffer's folder listing, bounded by the runs in flight. A run is
complete once a response of a later run has arrived, once it has been quiet for
``quiet_for`` of stream time, or when the input is exhausted; complete runs are handed to
the run loader, which appends each run wholly or not at all and skips runs the raw table
already holds. A response that arrives after its run was appended makes the loader replace
that run by all its responses, so the raw table holds every run once, across replays and
restarts alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedkiln.functions.stamps import stamp_to_ts
from feedkiln.plans import video_runs as vr
from feedkiln.session import new_work_dir
from feedkiln.sources import landing
from feedkiln.sources.warehouse import read_or_empty
from feedkiln.streaming.common import child, overwrite_partitions, start, table_stream, utc_now
from feedkiln.tables import read_table, table_path

REPORT = "report-timebased"
TARGET = "video_daily_raw"


def _complete_runs(buffer: DataFrame, newest_run: str, quiet_for: dt.timedelta,
                   exhausted: bool, late: list[str]) -> DataFrame:
    runs = buffer.groupBy("run_ts").agg(F.max("fetched_at").alias("last_fetch"))
    if exhausted:
        return runs.select("run_ts")
    newest_fetch = buffer.select(F.max("fetched_at")).scalar()
    return runs.where(F.col("run_ts").isin(late) | (F.col("run_ts") < F.lit(newest_run)) |
                      (F.col("last_fetch") < newest_fetch - F.lit(quiet_for))).select("run_ts")


def _landed_runs_query(spark: SparkSession, source: str, base: DataFrame, state_root: str,
                       quiet_for: dt.timedelta,
                       max_files_per_trigger: int | None, every: str | None):
    schema = spark.read.parquet(source).schema
    buffer_path, warehouse = child(state_root, "responses"), child(state_root, "warehouse")

    def load_complete(exhausted: bool, arrived: tuple[str, ...] = ()) -> None:
        # Buffered runs come from the folder listing; only those not yet held are read,
        # through partition pruning, so the work per batch does not grow with the buffer.
        buffered = landing.landed_stamps(spark, buffer_path, "run_ts")
        ledger = vr.run_ledger(spark, warehouse)
        late = sorted(r["run_ts"] for r in buffered.where(F.col("run_ts").isin(*arrived)).join(
            ledger, stamp_to_ts(F.col("run_ts")) == F.col("s3_run_ts"), "left_semi").collect())
        held = vr.loaded_stamps({TARGET: base}, ledger)
        open_runs = sorted(r["run_ts"] for r in buffered.join(
            held, stamp_to_ts(F.col("run_ts")) == F.col("s3_run_ts"), "left_anti").collect())
        if not open_runs and not late:
            return
        newest_run = buffered.select(F.max("run_ts")).first()[0]
        buffer = (read_or_empty(spark, buffer_path, schema)
                  .where(F.col("run_ts").isin(open_runs + late)).drop("batch_id"))
        complete = _complete_runs(buffer, newest_run, quiet_for, exhausted, late)
        ready = buffer.join(complete, "run_ts", "left_semi")
        vr.ingest_runs(spark, ready, {TARGET: base}, warehouse, utc_now(),
                       reports=[REPORT], reload=late)

    def apply(batch: DataFrame, batch_id: int) -> None:
        responses = batch.where(F.col("report") == REPORT).withColumn("batch_id",
                                                                      F.lit(batch_id))
        overwrite_partitions(responses, buffer_path, ["run_ts", "batch_id"])
        arrived = responses.select("run_ts").distinct().collect()
        load_complete(exhausted=False, arrived=tuple(r["run_ts"] for r in arrived))

    stream = table_stream(spark, source, schema, max_files_per_trigger)
    query = start(stream, apply, child(state_root, "checkpoint"), every)
    return query, load_complete, warehouse


def start_landed_runs_stream(spark: SparkSession, source: str, base: DataFrame,
                             state_root: str, every: str = "5 minutes",
                             quiet_for: dt.timedelta = dt.timedelta(hours=1),
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep loading complete runs as files of responses are added to the table at ``source``,
    checking every ``every``."""
    query, _, _ = _landed_runs_query(spark, source, base, state_root, quiet_for,
                                     max_files_per_trigger, every)
    return query


def landed_runs_stream(spark: SparkSession, source: str, base: DataFrame, state_root: str,
                       quiet_for: dt.timedelta = dt.timedelta(hours=1),
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run until caught up, flush the runs left open by the end of input, and return the
    rows appended to the raw table."""
    query, load_complete, warehouse = _landed_runs_query(
        spark, source, base, state_root, quiet_for, max_files_per_trigger, None)
    query.awaitTermination()
    load_complete(exhausted=True)
    return vr.read_appended_runs(spark, warehouse, TARGET)


def stream_landed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_runs_stream(spark, table_path(tables_dir, "api_responses"),
                              read_table(spark, tables_dir, TARGET), new_work_dir(spark, "stream-landed-runs"))
