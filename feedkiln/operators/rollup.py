"""Rollups of viewer events into the analytics reports.

Events are redelivered now and then as exact copies, so each ``event_id`` is counted
once. Deduplication is a hash aggregation on (report keys, event id) over fixed-width
coded columns (event-type code, engaged flag, exact decimal amounts): it spreads even a
video holding a third of all events over every task, combines copies map-side, and
avoids the sort that a ``first()`` over text would force. Metrics are then additive
partial sums (counts and exact decimal sums) aggregated map-side per report key; the
same partials serve the batch and the streaming rollups, so both give identical numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkiln.functions.days import normalize_device, report_day

# Exact sums: watch time has one decimal and revenue six; 18 digits leave ample headroom.
AMOUNT = "decimal(18,6)"

# Event type -> report metric counted by the time-based report.
COUNTED_EVENTS = {
    "like": "likes", "dislike": "dislikes", "share": "shares", "comment": "comments",
    "subscribe": "subscribers_gained", "unsubscribe": "subscribers_lost",
}
# Small integer codes of the event types (0 for any other type).
TYPE_CODES = {"view": 1, **{t: i + 2 for i, t in enumerate(COUNTED_EVENTS)}}


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event: copies share every column, so distinct rows are distinct events.

    Planned as a hash aggregation keyed on the row, spread evenly over tasks."""
    return events.distinct()


def with_report_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", report_day("event_ts"))


def type_code(event_type: Column) -> Column:
    code = F.lit(0)
    for name, value in reversed(list(TYPE_CODES.items())):
        code = F.when(event_type == name, F.lit(value)).otherwise(code)
    return code


def daily_events(events: DataFrame) -> DataFrame:
    """Coded events with a video, one column per fact the time-based report needs."""
    rows = events.where(F.col("video_id").isNotNull())
    return with_report_day(rows).select(
        "video_id", "day", "event_id",
        type_code(F.col("event_type")).alias("type_code"),
        F.col("engaged").cast("int").alias("engaged"),
        F.col("watch_seconds").cast(AMOUNT).alias("watch"),
        F.col("revenue_usd").cast(AMOUNT).alias("revenue"))


def once_per_event(coded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse copies: group by report keys and event id (copies agree on every value)."""
    facts = [c for c in coded.columns if c not in (*keys, "event_id")]
    return coded.groupBy(*keys, "event_id").agg(*[F.max(c).alias(c) for c in facts])


def daily_partials(once: DataFrame, keys: Sequence[str] = ("video_id", "day")) -> DataFrame:
    """Additive partial metrics of deduplicated coded events per ``keys``."""
    is_view = F.col("type_code") == TYPE_CODES["view"]
    aggs = [
        F.count_if(is_view).alias("views"),
        F.count_if(is_view & (F.col("engaged") == 1)).alias("engaged_views"),
        F.sum(F.when(is_view, F.col("watch"))).alias("watch_sum"),
        F.sum(F.when(is_view, F.col("revenue"))).alias("revenue_sum"),
    ]
    aggs += [F.count_if(F.col("type_code") == TYPE_CODES[t]).alias(m)
             for t, m in COUNTED_EVENTS.items()]
    return once.groupBy(*keys).agg(*aggs)


def minutes_from_seconds(total: Column) -> Column:
    return F.floor(F.coalesce(total, F.lit(0)) / 60).cast("bigint")


def finish_daily(partials: DataFrame) -> DataFrame:
    """Final time-based report columns from partial metrics."""
    return partials.select(
        "video_id", "day", "views", "engaged_views",
        minutes_from_seconds(F.col("watch_sum")).alias("minutes_watched"),
        F.coalesce(F.col("revenue_sum"), F.lit(0)).cast("double").alias("revenue_usd"),
        *COUNTED_EVENTS.values())


def report_daily(events: DataFrame) -> DataFrame:
    """Ten metrics per video and Pacific day from raw viewer events."""
    keys = ["video_id", "day"]
    return finish_daily(daily_partials(once_per_event(daily_events(events), keys), keys))


DEVICE_KEYS = ["video_id", "day", "device_type"]


def device_events(events: DataFrame) -> DataFrame:
    """Coded view events with a video, keyed by Pacific day and normalised device.

    The view filter and the projection reach the Parquet scan."""
    views = events.where((F.col("event_type") == "view") & F.col("video_id").isNotNull())
    return with_report_day(views).select(
        "video_id", "day", normalize_device("device_type").alias("device_type"), "event_id",
        F.col("engaged").cast("int").alias("engaged"),
        F.col("watch_seconds").cast(AMOUNT).alias("watch"))


def device_partials(once: DataFrame) -> DataFrame:
    return once.groupBy(*DEVICE_KEYS).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("engaged") == 1).alias("engaged_views"),
        F.sum("watch").alias("watch_sum"))


def finish_device(partials: DataFrame) -> DataFrame:
    return partials.select(*DEVICE_KEYS, "views", "engaged_views",
                           minutes_from_seconds(F.col("watch_sum")).alias("minutes_watched"))


def report_daily_device(events: DataFrame) -> DataFrame:
    """Views, engaged views and minutes per video, Pacific day and normalised device."""
    return finish_device(device_partials(once_per_event(device_events(events), DEVICE_KEYS)))
