"""Reports computed from the viewer event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkiln.functions.days import normalize_device
from feedkiln.operators import rollup
from feedkiln.tables import read_table

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_events")


def report_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.report_daily(_events(spark, tables_dir))


def report_daily_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.report_daily_device(_events(spark, tables_dir))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.dedupe_events(_events(spark, tables_dir))


def late_events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Pacific day, events arriving more than 24 hours after they happened.

    Deduplication shuffles on event id; the per-day counts are then combined map-side,
    so no task ever holds a whole day.
    """
    once = rollup.dedupe_events(_events(spark, tables_dir).select(
        "event_id", "event_ts", "received_ts"))
    late = F.col("received_ts") > F.col("event_ts") + F.expr("INTERVAL 24 HOURS")
    per_day = rollup.with_report_day(once).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(late).alias("n_late"))
    return per_day.withColumn("late_share", F.col("n_late") / F.col("n_events"))


def approx_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct videos viewed per Pacific day, from mergeable sketches."""
    views = _events(spark, tables_dir).where(
        (F.col("event_type") == "view") & F.col("video_id").isNotNull())
    return rollup.with_report_day(views).groupBy("day").agg(
        F.approx_count_distinct("video_id", rsd=DISTINCT_RSD).cast("double")
        .alias("approx_videos"))


def approx_watch_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of watch time per normalised device."""
    views = _events(spark, tables_dir).where(
        (F.col("event_type") == "view") & F.col("watch_seconds").isNotNull()).select(
        "event_id", "device_type", "watch_seconds")
    once = rollup.dedupe_events(views).withColumn("device_type",
                                                  normalize_device("device_type"))
    q = F.percentile_approx("watch_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return once.groupBy("device_type").agg(q.alias("q")).select(
        "device_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))
