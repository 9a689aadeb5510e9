"""Video report runs: landing listing, payload decoding, landing and the run loader.

Fetched report payloads (``api_responses``) are landed as immutable run partitions and
appended, run by run, to the append-only raw text tables. A run is the unit of loading:
it loads wholly or not at all, and a run whose stamp the target already holds is
skipped, by set membership, so a late older run still loads.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType, DoubleType)

from feedkiln.functions.stamps import stamp_to_ts
from feedkiln.operators import payload as pl
from feedkiln.operators.lineage import stamp_run_lineage, union_reports
from feedkiln.registry import VIDEO_REPORT_COLUMNS, VIDEO_REPORTS, VIDEO_SOURCE
from feedkiln.session import new_work_dir
from feedkiln.sources import landing
from feedkiln.sources.warehouse import LOAD_COLUMN, Warehouse, new_load_id, read_or_empty
from feedkiln.tables import read_table

# Load time stamped on rows appended by the published loader runs.
RUNS_LOADED_AT = dt.datetime(2024, 4, 2, 0, 0, 0, tzinfo=dt.UTC)

RUN_LEDGER = StructType([
    StructField("target_table", StringType()), StructField("report", StringType()),
    StructField("s3_run_ts", TimestampType()), StructField("n_rows", LongType()),
    StructField("wh_loaded_at", TimestampType()),
])
RUN_REPORT = StructType([
    StructField("report", StringType()), StructField("run_ts", TimestampType()),
    StructField("run_stamp", StringType()), StructField("target_table", StringType()),
    StructField("status", StringType()), StructField("n_requests", LongType()),
    StructField("rows_loaded", LongType()), StructField("load_id", StringType()),
])
TARGETS = dict(VIDEO_REPORTS)
REPORT_OF = {t: r for r, t in VIDEO_REPORTS.items()}


def raw_video_schema(target_table: str) -> StructType:
    cols = VIDEO_REPORT_COLUMNS[REPORT_OF[target_table]]
    return StructType([StructField(c, StringType()) for c in cols] +
                      [StructField("s3_run_ts", TimestampType()),
                       StructField("wh_loaded_at", TimestampType())])


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def list_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.list_runs(read_table(spark, tables_dir, "run_objects"))


def scan_seed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct video keys of the seed list, compared exactly."""
    return read_table(spark, tables_dir, "channel_videos").select("youtube_id").distinct()


def decode_report_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.decode_report_payload(_responses(spark, tables_dir))


def payload_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each report column is written across the payloads of a run."""
    typed = pl.value_types(_responses(spark, tables_dir))
    return typed.groupBy("run_ts", "report", "column_name").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("n_integer_values", "n_float_values", "n_text_values", "n_null_values")])


def loaded_stamps(bases: dict[str, DataFrame], ledger: DataFrame | None = None) -> DataFrame:
    """(target_table, s3_run_ts) of every run a raw table holds, to the second."""
    parts = [df.select(F.lit(t).alias("target_table"),
                       F.date_trunc("second", "s3_run_ts").alias("s3_run_ts"))
             .where(F.col("s3_run_ts").isNotNull()) for t, df in bases.items()]
    if ledger is not None:
        parts.append(ledger.select("target_table", "s3_run_ts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def held_stamps(spark: SparkSession, warehouse_root: str, bases: dict[str, DataFrame],
                ledger: DataFrame) -> DataFrame:
    """``loaded_stamps`` of the existing rows and the ledger, without reading the rows again:
    the first load writes down which runs the existing tables hold."""
    held = []
    for table, rows in bases.items():
        path = os.path.join(warehouse_root, "_existing", table)
        known = read_or_empty(spark, path, "target_table string, s3_run_ts timestamp")
        if known.isEmpty():
            loaded_stamps({table: rows}).coalesce(1).write.mode("overwrite").parquet(path)
        held.append(read_or_empty(spark, path, known.schema))
    return reduce(DataFrame.union, held, ledger.select("target_table", "s3_run_ts")).distinct()


def _fetched_runs(responses: DataFrame) -> DataFrame:
    target = F.element_at(F.create_map(*[x for r, t in TARGETS.items()
                                         for x in (F.lit(r), F.lit(t))]), F.col("report"))
    return (responses.groupBy("report", F.col("run_ts").alias("run_stamp"))
            .agg(F.count(F.lit(1)).alias("n_requests"))
            .withColumn("run_ts", stamp_to_ts("run_stamp"))
            .withColumn("target_table", target))


def pending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched runs whose stamp their target raw table does not hold."""
    runs = _fetched_runs(_responses(spark, tables_dir))
    held = loaded_stamps({t: read_table(spark, tables_dir, t) for t in TARGETS.values()})
    pending = runs.join(held, (runs.target_table == held.target_table) &
                        (runs.run_ts == held.s3_run_ts), "left_anti")
    return pending.select("report", "run_ts", "n_requests")


def plan_run_loads(responses: DataFrame, held: DataFrame) -> DataFrame:
    """Outcome per fetched (report, run): skipped when the target holds its stamp, rejected
    when a payload is not readable JSON or its header names a column outside the target's
    columns, else loaded."""
    runs = _fetched_runs(responses)
    allowed = F.create_map(*[x for r, cols in VIDEO_REPORT_COLUMNS.items()
                             for x in (F.lit(r), F.array(*[F.lit(c) for c in cols]))])
    names = pl.header_names(responses, ("report", "run_ts")).distinct()
    bad = (names.where(~F.array_contains(F.element_at(allowed, F.col("report")),
                                         F.col("column_name")))
           .select("report", F.col("run_ts").alias("run_stamp")))
    damaged = (responses.where(F.col("payload").isNotNull() & F.try_parse_json("payload").isNull())
               .select("report", F.col("run_ts").alias("run_stamp")))
    bad = bad.union(damaged).distinct().withColumn("rejected", F.lit(True))
    n_rows = (responses.select("report", F.col("run_ts").alias("run_stamp"),
                               pl.row_count("payload").alias("n"))
              .groupBy("report", "run_stamp").agg(F.sum("n").alias("n_rows")))
    seen = held.withColumn("in_target", F.lit(True))
    planned = (runs.join(seen, (runs.target_table == seen.target_table) &
                         (runs.run_ts == seen.s3_run_ts), "left")
               .drop(seen.target_table).drop("s3_run_ts")
               .join(bad, ["report", "run_stamp"], "left")
               .join(n_rows, ["report", "run_stamp"], "left"))
    status = (F.when(F.col("in_target"), F.lit("skipped"))
               .when(F.col("rejected"), F.lit("rejected")).otherwise(F.lit("loaded")))
    return planned.select(
        "report", "run_ts", "run_stamp", "target_table", status.alias("status"), "n_requests",
        F.when(status == "loaded", F.coalesce(F.col("n_rows"), F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"))


def ingest_runs(spark: SparkSession, responses: DataFrame, bases: dict[str, DataFrame],
                warehouse_root: str, loaded_at: dt.datetime,
                reports: list[str] | None = None, reload: list[str] | None = None,
                watch: Callable[[str, DataFrame], DataFrame] = lambda table, rows: rows) -> DataFrame:
    """Append every fetched run whose stamp the raw tables do not hold; return the report.

    Runs whose stamps are in ``reload`` are loaded although the warehouse holds them: the
    new load replaces the old one, by nothing if the run is rejected.

    ``bases`` maps each raw table name to its existing rows; appended runs live in the
    warehouse at ``warehouse_root`` and count as held from then on. ``watch(table, rows)`` may
    attach observed metrics to the rows of each table before they are written. The plan is persisted
    before writing, every loaded run's rows are written as text (numbers written
    consistently per run, see ``to_raw_text``), and the ledger records commit the load.
    """
    wh = Warehouse(spark, warehouse_root, RUN_LEDGER)
    load_id = new_load_id(loaded_at)
    report_path = os.path.join(warehouse_root, "_reports", f"load_id={load_id}")
    reports = list(reports or TARGETS)
    responses = responses.where(F.col("report").isin(*reports))
    again = F.col("run_ts").isin(reload or [])
    reloaded = responses.where(again).select(stamp_to_ts("run_ts").alias("s3_run_ts")).distinct()
    settled = wh.ledger().join(reloaded, "s3_run_ts", "left_anti") if reload else wh.ledger()
    plan = plan_run_loads(responses, held_stamps(spark, warehouse_root, bases, settled))
    plan.withColumn("load_id", F.lit(load_id)).write.parquet(report_path)
    report = read_or_empty(spark, report_path, RUN_REPORT)
    loaded = report.where(F.col("status") == "loaded").select(
        "report", F.col("run_stamp").alias("run_ts"), F.col("run_ts").alias("s3_run_ts"))
    rows = {}
    for report_name in reports:
        target = TARGETS[report_name]
        cols = VIDEO_REPORT_COLUMNS[report_name]
        payload_cols = [c for c in cols if c != "video_id"]
        wanted = responses.where(F.col("report") == report_name).join(
            loaded, ["report", "run_ts"], "left_semi")
        decoded = pl.payload_rows(wanted, payload_cols, ("report", "run_ts", "video_id"))
        # Parse each payload once: the decoded rows are staged and read twice below.
        staged = os.path.join(warehouse_root, "_decoded", f"load_id={load_id}", target)
        decoded.write.mode("overwrite").parquet(staged)
        decoded = spark.read.parquet(staged)
        numbers = [c for c in payload_cols if c not in ("day", "deviceType")]
        text = pl.to_raw_text(decoded, numbers, ("report", "run_ts"))
        rows[target] = watch(target, stamp_run_lineage(text, loaded_at).select(
            *cols, "s3_run_ts", "wh_loaded_at"))
    replaced = F.col("run_stamp").isin(reload or []) & (F.col("status") == "rejected")
    records = report.where((F.col("status") == "loaded") | replaced).select(
        "target_table", "report", F.col("run_ts").alias("s3_run_ts"),
        F.col("rows_loaded").alias("n_rows"),
        F.lit(loaded_at).cast("timestamp").alias("wh_loaded_at"))
    wh.append(rows, records, load_id)
    return report.drop("load_id")


def run_ledger(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Committed run records of a run warehouse: one row per appended run."""
    return Warehouse(spark, warehouse_root, RUN_LEDGER).ledger()


def read_appended_runs(spark: SparkSession, warehouse_root: str, target: str) -> DataFrame:
    """The appended rows of a raw table: of each run, those of its newest load."""
    store, schema = Warehouse(spark, warehouse_root, RUN_LEDGER), raw_video_schema(target)
    newest = (store.ledger().where(F.col("target_table") == target)
              .groupBy(F.col("s3_run_ts").alias("run")).agg(F.max_by(LOAD_COLUMN, "wh_loaded_at").alias("load")))
    rows = store.read(target, schema, keep_load=True)
    return rows.join(newest, rows.s3_run_ts.eqNullSafe(newest.run) & (rows[LOAD_COLUMN] == newest.load),
                     "left_semi").select(schema.names)


def read_raw_video(spark: SparkSession, base: DataFrame, warehouse_root: str,
                   target: str) -> DataFrame:
    """A raw video table as a whole: its existing rows plus the committed appended runs."""
    return base.unionByName(read_appended_runs(spark, warehouse_root, target))


def _first_run_load(spark: SparkSession, tables_dir: str,
                    reports: list[str] | None = None) -> tuple[str, DataFrame]:
    root = new_work_dir(spark, "video-raw")
    bases = {t: read_table(spark, tables_dir, t) for r, t in TARGETS.items()
             if reports is None or r in reports}
    report = ingest_runs(spark, _responses(spark, tables_dir), bases, root, RUNS_LOADED_AT, reports)
    return root, report


def ingest_runs_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report = _first_run_load(spark, tables_dir)
    return report.select("report", "run_ts", "target_table", "status", "n_requests",
                         "rows_loaded")


def ingest_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _first_run_load(spark, tables_dir, [REPORT_OF["video_daily_raw"]])
    return read_appended_runs(spark, root, "video_daily_raw")


def ingest_device_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _first_run_load(spark, tables_dir, [REPORT_OF["video_device_raw"]])
    return read_appended_runs(spark, root, "video_device_raw")


LANDED = StructType(
    [StructField("video_id", StringType()), StructField("day", StringType()),
     StructField("deviceType", StringType())]
    + [StructField(c, DoubleType() if c == "estimatedRevenue" else LongType())
       for c in pl.API_COLUMNS if c not in ("day", "deviceType")])


def land_reports(spark: SparkSession, responses: DataFrame, seeds: DataFrame, root: str,
                 source: str = VIDEO_SOURCE) -> DataFrame:
    """Land the decoded rows of every seed-list request as immutable run partitions.

    Requests are matched to the seed list by a semi-join, so a seed id listed twice does
    not multiply rows; a video requested twice lands its rows twice. Both reports of a run
    share its stamp. Returns the landing area read back.
    """
    keys = seeds.select(F.col("youtube_id").alias("video_id")).distinct()
    requested = responses.join(keys, "video_id", "left_semi")
    for report_name in TARGETS:
        cols = [c for c in VIDEO_REPORT_COLUMNS[report_name] if c != "video_id"]
        rows = pl.payload_rows(requested.where(F.col("report") == report_name), cols,
                               ("run_ts", "video_id"))
        typed = rows.select("run_ts", "video_id", *[
            pl.numeric_value(F.col(c), LANDED[c].dataType.simpleString()).alias(c)
            if c not in ("day", "deviceType") else F.col(c) for c in cols])
        landing.write_run_partition(typed, root, source, report_name,
                                    stamps=requested.where(F.col("report") == report_name).select("run_ts"))
    return read_landed(spark, root, source)


def read_landed(spark: SparkSession, root: str, source: str = VIDEO_SOURCE) -> DataFrame:
    parts = []
    for report_name in TARGETS:
        cols = [c for c in VIDEO_REPORT_COLUMNS[report_name]]
        schema = StructType([LANDED[c] for c in cols])
        parts.append(landing.read_runs(spark, root, source, report_name, schema)
                     .withColumn("report", F.lit(report_name)))
    both = union_reports(parts)
    return both.select(stamp_to_ts("run_ts").alias("run_ts"), "report", "video_id", "day",
                       "deviceType", "views", "engagedViews", "estimatedMinutesWatched",
                       "estimatedRevenue", "likes", "dislikes", "shares", "comments",
                       "subscribersGained", "subscribersLost")


def land_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_reports(spark, _responses(spark, tables_dir),
                        read_table(spark, tables_dir, "channel_videos"),
                        new_work_dir(spark, "landing"))


def write_run_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every fetched report's rows into the run layout and describe what was written:
    one row per run folder with its files, rows and the columns its files hold."""
    root = new_work_dir(spark, "runs")
    responses = _responses(spark, tables_dir)
    parts = []
    for report_name in TARGETS:
        business = sorted(VIDEO_REPORT_COLUMNS[report_name])
        own = responses.where(F.col("report") == report_name)
        rows = pl.payload_rows(own, [c for c in business if c != "video_id"], ("run_ts", "video_id"))
        landing.write_run_partition(rows.select("run_ts", *business), root, VIDEO_SOURCE, report_name,
                                    stamps=own.select("run_ts"))
        df = read_or_empty(spark, landing.report_root(root, VIDEO_SOURCE, report_name),
                           StructType([StructField(c, StringType()) for c in [*business, "run_ts"]]))
        parts.append(df.select(
            F.lit(VIDEO_SOURCE).alias("source"), F.lit(report_name).alias("report"),
            F.col("run_ts").cast("string").alias("run_stamp"),
            F.col("_metadata.file_path").alias("file_path"))
            .groupBy("source", "report", "run_stamp")
            .agg(F.count_distinct("file_path").alias("n_files"),
                 F.count(F.lit(1)).alias("n_rows"))
            .withColumn("columns", F.array(*[F.lit(c) for c in business])))
    out = parts[0].unionByName(parts[1])
    return out.select("source", "report", stamp_to_ts(F.lpad("run_stamp", 14, "0"))
                      .alias("run_ts"), "n_files", "n_rows", "columns")
