"""Staging models of the video feed and the reports built on them.

The raw tables are append-only text: each run restates all history, so a
``(video_id, day)`` appears once per run. Staging keeps the newest row per key
(``latest_per_key``) and only then casts it strictly, so a malformed value in a
superseded row never fails the job while one in a kept row does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkiln.operators.casting import ColumnSpec, cast_and_rename
from feedkiln.operators.latest import latest_per_key
from feedkiln.operators.views import staging_view
from feedkiln.session import configure
from feedkiln.tables import read_table, table_path

DAILY_KEYS = ["video_id", "day"]
DEVICE_KEYS = ["video_id", "day", "deviceType"]
VERSION = "s3_run_ts"
TIEBREAK = ["wh_loaded_at"]

DAILY_SPEC = [
    ColumnSpec("activity_date", "day", "date"),
    ColumnSpec("video_id", "video_id"),
    ColumnSpec("views", "views", "int"),
    ColumnSpec("engaged_views", "engagedViews", "int"),
    ColumnSpec("minutes_watched", "estimatedMinutesWatched", "int"),
    ColumnSpec("ad_revenue_usd", "estimatedRevenue", "money"),
    ColumnSpec("likes", "likes", "int"),
    ColumnSpec("dislikes", "dislikes", "int"),
    ColumnSpec("shares", "shares", "int"),
    ColumnSpec("subscribers_gained", "subscribersGained", "int"),
    ColumnSpec("subscribers_lost", "subscribersLost", "int"),
    ColumnSpec("last_refreshed_utc", "s3_run_ts", "keep"),
]
DEVICE_SPEC = [
    ColumnSpec("activity_date", "day", "date"),
    ColumnSpec("video_id", "video_id"),
    ColumnSpec("device_type", "deviceType"),
    ColumnSpec("views", "views", "int"),
    ColumnSpec("engaged_views", "engagedViews", "int"),
    ColumnSpec("minutes_watched", "estimatedMinutesWatched", "int"),
    ColumnSpec("last_refreshed_utc", "s3_run_ts", "keep"),
]

# Parameters of the published jobs.
ASOF_CUTOFF = dt.datetime(2024, 2, 26, 6, 0, 5, tzinfo=dt.UTC)
RANGE_START = "2024-02-01"
RANGE_END = "2024-02-29"


def _tiebreak(spec: list[ColumnSpec]) -> list[str]:
    """Load time first; rows tied on stamp and load time then order by their text,
    so the kept row is deterministic even where such rows are not exact copies."""
    return TIEBREAK + [c.source for c in spec if c.kind != "keep" and c.source != "day"
                       and c.source != "video_id"]


def stage_daily_video(raw: DataFrame) -> DataFrame:
    """Latest row per (video_id, day) of the time-based raw table, cast and renamed."""
    latest = latest_per_key(raw, DAILY_KEYS, VERSION, _tiebreak(DAILY_SPEC))
    return cast_and_rename(latest, DAILY_SPEC)


def stage_daily_video_devicetype(raw: DataFrame) -> DataFrame:
    """Latest row per (video_id, day, deviceType) of the device raw table, cast and renamed."""
    latest = latest_per_key(raw, DEVICE_KEYS, VERSION, _tiebreak(DEVICE_SPEC))
    return cast_and_rename(latest, DEVICE_SPEC)


def stg_daily_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return staging_view(spark, "stg_daily_video", table_path(tables_dir, "video_daily_raw"),
                        DAILY_KEYS, VERSION, _tiebreak(DAILY_SPEC), DAILY_SPEC)


def stg_daily_video_devicetype(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return staging_view(spark, "stg_daily_video_devicetype",
                        table_path(tables_dir, "video_device_raw"),
                        DEVICE_KEYS, VERSION, _tiebreak(DEVICE_SPEC), DEVICE_SPEC)


def stage_as_of(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The time-based staging model as it stood when the run at ``cutoff`` was newest.

    Only stamped rows at or before the cutoff qualify; the filter reaches the Parquet scan.
    """
    qualifying = raw.where(F.col(VERSION).isNotNull() & (F.col(VERSION) <= F.lit(cutoff)))
    return stage_daily_video(qualifying)


def stg_daily_video_asof(spark: SparkSession, tables_dir: str,
                         cutoff: dt.datetime = ASOF_CUTOFF) -> DataFrame:
    return stage_as_of(read_table(spark, tables_dir, "video_daily_raw"), cutoff)


def filter_key_date_range(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                          end: str = RANGE_END) -> DataFrame:
    """Staging rows of the seed-list videos whose day lies in [start, end].

    Both restrictions are on key columns, so they are applied to the raw rows before the
    latest-per-key window: the day range reaches the Parquet scan and the seed list is a
    semi-join (broadcast by the planner when the list is small, shuffled otherwise).
    """
    raw = read_table(spark, tables_dir, "video_daily_raw")
    seeds = read_table(spark, tables_dir, "channel_videos").select(
        F.col("youtube_id").alias("video_id"))
    in_range = raw.where(F.col("day").between(start, end))
    wanted = in_range.join(seeds, "video_id", "left_semi")
    staged = stage_daily_video(wanted)
    return staged.where(F.col("activity_date").between(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date")))


def device_daily_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views of the time-based model against the device model's sum per video-day.

    Both models are stacked and aggregated once by (video_id, activity_date), which
    costs one shuffle with map-side combining instead of a full outer join's two.
    """
    daily = stage_daily_video(read_table(spark, tables_dir, "video_daily_raw"))
    device = stage_daily_video_devicetype(read_table(spark, tables_dir, "video_device_raw"))
    keys = ["video_id", "activity_date"]
    present = F.col("video_id").isNotNull() & F.col("activity_date").isNotNull()
    stacked = daily.where(present).select(
        *keys, F.col("views").alias("daily_views"),
        F.lit(None).cast("bigint").alias("device_views"),
    ).unionByName(device.where(present).select(
        *keys, F.lit(None).cast("int").alias("daily_views"),
        F.col("views").cast("bigint").alias("device_views"),
    ))
    out = stacked.groupBy(*keys).agg(F.max("daily_views").alias("daily_views"),
                                     F.sum("device_views").alias("device_views"))
    return out.withColumn(
        "difference", (F.col("daily_views").cast("bigint") - F.col("device_views")))


def restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each video-day was restated and whether its view count changed.

    Groups are (video_id, day), at most one row per run each, so the per-group sets
    below hold at most one entry per run.
    """
    raw = read_table(spark, tables_dir, "video_daily_raw").where(
        F.col("video_id").isNotNull() & F.col("s3_run_ts").isNotNull())
    # Oldest run first (newest load, then greater text, among its rows); newest run last.
    oldest = F.struct(-F.unix_micros("s3_run_ts"), F.unix_micros("wh_loaded_at"), "views")
    newest = F.struct(F.unix_micros("s3_run_ts"), F.unix_micros("wh_loaded_at"), "views")
    return raw.groupBy("video_id", "day").agg(
        F.size(F.collect_set("s3_run_ts")).cast("bigint").alias("n_runs"),
        F.min("s3_run_ts").alias("first_run"),
        F.max("s3_run_ts").alias("last_run"),
        F.max_by("views", oldest).alias("first_views"),
        F.max_by("views", newest).alias("last_views"),
        F.size(F.collect_set("views")).cast("bigint").alias("n_view_texts"),
    )


def _vanished(raw: DataFrame, table_name: str) -> DataFrame:
    stamped = raw.where(F.col("video_id").isNotNull() & F.col("s3_run_ts").isNotNull())
    # The newest stamp is an uncorrelated scalar subquery, computed once as its own job.
    newest_run = stamped.select(F.max("s3_run_ts")).scalar()
    per_run = stamped.groupBy("video_id", "s3_run_ts").agg(
        F.count_distinct("day").alias("n_days"))
    per_video = per_run.groupBy("video_id").agg(
        F.max("s3_run_ts").alias("last_run"),
        F.max_by("n_days", "s3_run_ts").alias("n_days_last_run"))
    return (per_video.where(F.col("last_run") < newest_run)
            .select(F.lit(table_name).alias("table_name"), "video_id", "last_run",
                    F.col("n_days_last_run").cast("bigint")))


def vanished_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos reported by earlier runs but absent from the newest run of each raw table."""
    return _vanished(read_table(spark, tables_dir, "video_daily_raw"), "video_daily_raw") \
        .unionByName(_vanished(read_table(spark, tables_dir, "video_device_raw"),
                               "video_device_raw"))
