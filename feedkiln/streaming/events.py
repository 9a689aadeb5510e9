"""Continuous daily reports from the viewer event stream.

Each micro-batch adds its events to a log partitioned by report day, then computes the
days it touched anew from the log, with the batch rollup. So an event counts however late
it arrives, and a redelivered copy counts once however long after the first.

A day's new version is written beside the old one and becomes current with the batch's
record in ``versions``. Readers therefore see every day whole, also after a stop halfway;
the restarted stream replays that batch and overwrites what it left. Superseded versions
stay on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from feedkiln.operators import rollup
from feedkiln.session import new_work_dir
from feedkiln.sources.warehouse import read_or_empty
from feedkiln.streaming.common import child, overwrite_partitions, start, table_stream
from feedkiln.tables import table_path

DAILY_KEYS = ["video_id", "day"]
VERSIONS = "day date, version bigint"


def _daily(coded: DataFrame) -> DataFrame:
    once = rollup.once_per_event(coded, DAILY_KEYS)
    return rollup.finish_daily(rollup.daily_partials(once, DAILY_KEYS))


def _device(coded: DataFrame) -> DataFrame:
    once = rollup.once_per_event(coded, rollup.DEVICE_KEYS)
    return rollup.finish_device(rollup.device_partials(once))


# Kind -> (coded events, report from coded events).
KINDS = {"daily": (rollup.daily_events, _daily), "device": (rollup.device_events, _device)}


def read_report(spark: SparkSession, state_root: str, schema: StructType) -> DataFrame:
    """The current version of every day of a streamed report."""
    versions = read_or_empty(spark, child(state_root, "versions"), VERSIONS)
    current = versions.groupBy("day").agg(F.max("version").alias("version"))
    report = read_or_empty(spark, child(state_root, "report"), StructType([*schema.fields]).add(
        "version", LongType()))
    return report.join(current, ["day", "version"], "left_semi").select(*schema.names)


def _report_query(spark: SparkSession, source: str, state_root: str, kind: str,
                  max_files_per_trigger: int | None, every: str | None):
    code, report = KINDS[kind]
    schema = spark.read.parquet(source).schema
    coded_schema = code(spark.createDataFrame([], schema)).schema
    report_schema = report(spark.createDataFrame([], coded_schema)).schema
    log, versions = child(state_root, "events"), child(state_root, "versions")
    log_schema = StructType([*coded_schema.fields]).add("batch_id", LongType())

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = read_or_empty(spark, versions, VERSIONS).where(F.col("version") == batch_id)
        if not done.isEmpty():
            return
        overwrite_partitions(code(batch).withColumn("batch_id", F.lit(batch_id)), log,
                             ["batch_id", "day"])
        events = read_or_empty(spark, log, log_schema)
        days = [r["day"] for r in events.where(F.col("batch_id") == batch_id)
                .select("day").distinct().collect()]
        if not days:
            return
        touched = report(events.where(F.col("day").isin(days)).drop("batch_id"))
        overwrite_partitions(touched.withColumn("version", F.lit(batch_id)),
                             child(state_root, "report"), ["version", "day"])
        # One file, so the batch's days become current together.
        (spark.createDataFrame([(day,) for day in days], "day date").coalesce(1)
         .write.mode("overwrite").parquet(child(versions, f"version={batch_id}")))

    events = table_stream(spark, source, schema, max_files_per_trigger)
    return start(events, apply, child(state_root, "checkpoint"), every), report_schema


def start_report_stream(spark: SparkSession, source: str, state_root: str, kind: str,
                        every: str = "5 minutes",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the ``kind`` report current with the event table at ``source`` (a file, or a
    folder to which files are added), processing new files every ``every``.

    ``read_report`` reads it at any time."""
    query, _ = _report_query(spark, source, state_root, kind, max_files_per_trigger, every)
    return query


def report_stream(spark: SparkSession, source: str, state_root: str, kind: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ``kind`` ('daily' or 'device') report stream until caught up; return the
    report table."""
    query, schema = _report_query(spark, source, state_root, kind, max_files_per_trigger, None)
    query.awaitTermination()
    return read_report(spark, state_root, schema)


def stream_report_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_stream(spark, table_path(tables_dir, "view_events"),
                         new_work_dir(spark, "stream-report-daily"), "daily")


def stream_report_daily_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_stream(spark, table_path(tables_dir, "view_events"),
                         new_work_dir(spark, "stream-report-device"), "device")
