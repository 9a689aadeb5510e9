"""Fetched video runs, published to the staging models once they pass their tests.

A load counts the rows that fail each test while it writes them. If there are none, all its
runs are published without reading them again; otherwise the appended rows tell which runs
fail what. The verdicts are stored last and are what readers go by: a run without one, or one
that was held back, stays in the raw tables and out of the staging models.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedkiln.plans import video_runs as vr
from feedkiln.plans.video_quality import row_tests
from feedkiln.plans.video_staging import stage_daily_video, stage_daily_video_devicetype
from feedkiln.session import new_work_dir
from feedkiln.sources.warehouse import read_or_empty
from feedkiln.tables import read_table

VERDICTS = "target_table string, s3_run_ts timestamp, status string, failed_tests array<string>"
MODELS = {"video_daily_raw": ("stg_daily_video", stage_daily_video),
          "video_device_raw": ("stg_daily_video_devicetype", stage_daily_video_devicetype)}


def run_verdicts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Every appended run as ``published`` or ``held back``, with the tests that it failed."""
    return read_or_empty(spark, os.path.join(warehouse_root, "_verdicts"), VERDICTS)


def _failures(rows: DataFrame, table: str) -> DataFrame:
    """(s3_run_ts, failed_tests) of each run in ``rows``."""
    tests = row_tests(table)
    counted = rows.groupBy("s3_run_ts").agg(*[F.count_if(bad).alias(name) for name, bad in tests.items()])
    return counted.select("s3_run_ts", F.array_compact(F.array(
        *[F.when(F.col(f"`{name}`") > 0, name) for name in tests])).alias("failed_tests"))


def load_and_test(spark: SparkSession, responses: DataFrame, bases: dict[str, DataFrame],
                  warehouse_root: str, loaded_at: dt.datetime) -> DataFrame:
    """Append the fetched runs that the raw tables do not hold and judge them; return the
    verdicts so far. A run that an earlier call appended but did not judge is judged now."""
    seen = {table: Observation(f"failures of {table}") for table in bases}

    def watch(table: str, rows: DataFrame) -> DataFrame:
        return rows.observe(seen[table], *[F.count_if(bad).alias(name) for name, bad in row_tests(table).items()])

    before = vr.run_ledger(spark, warehouse_root).select("target_table", "s3_run_ts")
    judged = run_verdicts(spark, warehouse_root)
    left_over = not before.join(judged, before.columns, "left_anti").isEmpty()
    vr.ingest_runs(spark, responses, bases, warehouse_root, loaded_at, watch=watch)
    for table in bases:
        new = vr.run_ledger(spark, warehouse_root).where(F.col("target_table") == table).select(
            "target_table", "s3_run_ts").distinct().join(judged, before.columns, "left_anti")
        verdicts = new.withColumn("failed_tests", F.array().cast("array<string>"))
        if left_over or any(seen[table].get.values()):
            failures = _failures(vr.read_appended_runs(spark, warehouse_root, table), table)
            verdicts = new.join(failures, "s3_run_ts", "left")
        failed = F.size("failed_tests") > 0
        (verdicts.select("target_table", "s3_run_ts", F.when(failed, "held back").otherwise("published").alias("status"),
                         F.coalesce("failed_tests", F.array().cast("array<string>")).alias("failed_tests"))
         .coalesce(1).write.mode("append").parquet(os.path.join(warehouse_root, "_verdicts")))
    return run_verdicts(spark, warehouse_root)


def published_rows(spark: SparkSession, base: DataFrame, warehouse_root: str, table: str) -> DataFrame:
    """A raw video table as far as it may be read: its existing rows and the published runs."""
    passed = run_verdicts(spark, warehouse_root).where(
        (F.col("target_table") == table) & (F.col("status") == "published")).select("s3_run_ts")
    return base.unionByName(vr.read_appended_runs(spark, warehouse_root, table).join(passed, "s3_run_ts", "left_semi"))


def publish_audited_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both staging models after the fetched runs were loaded and those that fail held back."""
    root = new_work_dir(spark, "audited-runs")
    bases = {table: read_table(spark, tables_dir, table) for table in MODELS}
    load_and_test(spark, read_table(spark, tables_dir, "api_responses"), bases, root, vr.RUNS_LOADED_AT)
    models = [stage(published_rows(spark, bases[table], root, table)).withColumn("table_name", F.lit(name))
              for table, (name, stage) in MODELS.items()]
    return models[0].unionByName(models[1], allowMissingColumns=True).select(
        "table_name", "activity_date", "video_id", "device_type", "views", "engaged_views", "minutes_watched",
        "last_refreshed_utc")
