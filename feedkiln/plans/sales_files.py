"""Affiliate report files: listing, validation, binding and the append-once loader.

The inputs are a listing of the landing folders (``report_files``) and the files' text
lines (``report_lines``). The loader appends each acceptable, not yet loaded file to the
raw table of its report, bound by the file's own header, with lineage columns; every
refresh of a year is kept. Each account folder has its own ledger of loaded file names.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from feedkiln.functions.casts import leading_date
from feedkiln.operators import report_files as rf
from feedkiln.operators.lineage import stamp_file_lineage
from feedkiln.registry import FILE_REPORTS, REPORT_BY_TABLE
from feedkiln.session import new_work_dir, stored
from feedkiln.sources.warehouse import Warehouse, new_load_id, read_or_empty
from feedkiln.tables import read_table

# Load time stamped on the rows of the published loader runs.
LOADED_AT = dt.datetime(2025, 9, 5, 0, 0, 0, tzinfo=dt.UTC)
# Freshness of commission data per account: warn after 7 days, error after 30.
COMMISSION_WARN_DAYS = 7
COMMISSION_ERROR_DAYS = 30
COMMISSION_AS_OF = dt.date(2025, 9, 20)

def _report_of_table():
    return F.create_map(*[x for r in FILE_REPORTS.values()
                          for x in (F.lit(r.target_table), F.lit(r.report_name))])


FILE_LEDGER = StructType([
    StructField("target_table", StringType()), StructField("folder", StringType()),
    StructField("file_name", StringType()), StructField("file_path", StringType()),
    StructField("data_year", IntegerType()), StructField("refresh_date", DateType()),
    StructField("n_rows", LongType()), StructField("wh_loaded_at", TimestampType()),
])
LOAD_REPORT = StructType([
    StructField("file_path", StringType()), StructField("folder", StringType()),
    StructField("file_name", StringType()), StructField("target_table", StringType()),
    StructField("data_year", IntegerType()), StructField("refresh_date", DateType()),
    StructField("header_names", ArrayType(StringType())),
    StructField("status", StringType()), StructField("reason", StringType()),
    StructField("rows_loaded", LongType()), StructField("load_id", StringType()),
])


def raw_schema(target_table: str) -> StructType:
    """Columns of an append-only raw sales table: folder, the report's text columns, lineage."""
    report = REPORT_BY_TABLE[target_table]
    return StructType(
        [StructField("folder", StringType())]
        + [StructField(c, StringType()) for c in report.columns]
        + [StructField("wh_loaded_at", TimestampType()), StructField("source_csv", StringType()),
           StructField("refresh_date", DateType())])


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "report_files"), read_table(spark, tables_dir,
                                                                     "report_lines")


def _named_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing, lines = _inputs(spark, tables_dir)
    return rf.file_summary(listing, lines).where(
        F.col("reject_reason").isNull() & F.col("has_lines"))


def list_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.list_report_files(read_table(spark, tables_dir, "report_files"))


def parse_report_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.parse_listing(read_table(spark, tables_dir, "report_files")).select(
        "file_path", "file_name", "data_year", "report_name", "target_table", "refresh_date",
        "reject_reason")


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named_with_lines(spark, tables_dir).select(
        "file_path", "report_name", "unexpected_columns", F.col("columns_ok").alias("ok"))


def isolate_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named_with_lines(spark, tables_dir).select(
        "file_path", "n_data_lines", "n_blank_lines", "n_ragged_lines", "accepted")


def csv_header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named_with_lines(spark, tables_dir).groupBy("report_name", "header").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("had_bom").alias("n_with_bom"))


def scan_csv_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission files that pass every check, bound by header name into text columns."""
    listing, lines = _inputs(spark, tables_dir)
    report = FILE_REPORTS["Fee-Earnings"]
    files = rf.file_summary(listing, lines).where(
        F.col("accepted") & (F.col("report_name") == report.report_name))
    return rf.bind_by_header(lines, stored(files, "files"), report)


def scan_csv_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order files with the right field count on every line, bound by position."""
    listing, lines = _inputs(spark, tables_dir)
    report = FILE_REPORTS["Fee-Orders"]
    files = rf.file_summary(listing, lines).where(
        F.col("positional_ok") & (F.col("report_name") == report.report_name))
    return rf.bind_by_position(lines, stored(files, "files"), report)


def plan_file_loads(summary: DataFrame, ledger: DataFrame) -> DataFrame:
    """Decide each file's outcome: rejected (with the first failed check), skipped (its
    folder's ledger holds its name for its table) or loaded."""
    seen = ledger.select("target_table", "folder", "file_name").distinct().withColumn(
        "in_ledger", F.lit(True))
    planned = summary.join(seen, ["target_table", "folder", "file_name"], "left")
    reason = rf.load_reason(planned)
    named = F.col("reject_reason").isNull()
    status = (F.when(named & F.col("in_ledger"), F.lit("skipped"))
               .when(reason.isNotNull(), F.lit("rejected"))
               .otherwise(F.lit("loaded")))
    return planned.select(
        "file_path", "folder", "file_name", "target_table", "data_year", "refresh_date",
        "header_names", status.alias("status"),
        F.when(status == "rejected", reason).alias("reason"),
        F.when(status == "loaded", F.col("n_data_lines")).otherwise(F.lit(0))
        .cast("bigint").alias("rows_loaded"))


def ingest_report_files(spark: SparkSession, listing: DataFrame, lines: DataFrame,
                        warehouse_root: str, loaded_at: dt.datetime,
                        targets: list[str] | None = None) -> DataFrame:
    """Append every acceptable file not yet in its folder's ledger; return the load report.

    The outcome of every file is decided first and persisted as the load's report, which
    fixes the plan even though the ledger changes when the load commits. The rows of all
    loaded files are then written, and the ledger records, written last, commit them.
    Rejected files leave no record and are tried again by the next run. With ``targets``,
    only files whose name routes them to those tables are considered.
    """
    wh = Warehouse(spark, warehouse_root, FILE_LEDGER)
    load_id = new_load_id(loaded_at)
    report_path = os.path.join(warehouse_root, "_reports", f"load_id={load_id}")
    summary = rf.file_summary(listing, lines)
    if targets is not None:
        summary = summary.where(F.col("target_table").isin(*targets))
    plan = plan_file_loads(summary, wh.ledger())
    plan.withColumn("load_id", F.lit(load_id)).write.parquet(report_path)
    report = read_or_empty(spark, report_path, LOAD_REPORT)
    loaded = report.where(F.col("status") == "loaded").withColumn(
        "report_name", F.element_at(_report_of_table(), F.col("target_table")))
    reports = [r for r in FILE_REPORTS.values()
               if targets is None or r.target_table in targets]
    keep = ("folder", "file_name", "refresh_date")
    # The lines are scanned and joined once for all tables; each table's write reads the
    # persisted result (recomputed from its lineage if an executor is lost).
    joined = rf.lines_of_files(lines, loaded, reports, keep).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        rows = {r.target_table: stamp_file_lineage(rf.bound_columns(joined, r, keep),
                                                   loaded_at)
                .select("folder", *r.columns, "wh_loaded_at", "source_csv", "refresh_date")
                for r in reports}
        records = loaded.select("target_table", "folder", "file_name", "file_path",
                                "data_year", "refresh_date",
                                F.col("rows_loaded").alias("n_rows"),
                                F.lit(loaded_at).cast("timestamp").alias("wh_loaded_at"))
        wh.append(rows, records, load_id)
    finally:
        joined.unpersist()
    return report.drop("header_names", "load_id")


def read_raw_sales(spark: SparkSession, warehouse_root: str, target_table: str) -> DataFrame:
    """The committed rows of one append-only raw sales table."""
    return Warehouse(spark, warehouse_root, FILE_LEDGER).read(target_table,
                                                              raw_schema(target_table))


def first_load(spark: SparkSession, tables_dir: str,
                targets: list[str] | None = None) -> tuple[str, DataFrame]:
    listing, lines = _inputs(spark, tables_dir)
    root = new_work_dir(spark, "sales-raw")
    report = ingest_report_files(spark, listing, lines, root, LOADED_AT, targets)
    return root, report


def ingest_report_files_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report = first_load(spark, tables_dir)
    return report.select("file_path", "target_table", "status", "reason", "rows_loaded")


def _ingested(spark: SparkSession, tables_dir: str, target_table: str) -> DataFrame:
    root, _ = first_load(spark, tables_dir, [target_table])
    return read_raw_sales(spark, root, target_table)


def ingest_commission_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingested(spark, tables_dir, "commissions")


def ingest_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingested(spark, tables_dir, "orders")


def ingest_click_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingested(spark, tables_dir, "daily_clicks")


def appended_refresh_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How refreshes pile up in the append-only commissions table per account and year."""
    rows = _ingested(spark, tables_dir, "commissions")
    return rows.groupBy("folder", F.year(leading_date("date_shipped")).alias("event_year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("refresh_date").alias("n_refreshes"),
        F.max("refresh_date").alias("latest_refresh_date"))


def newest_loaded_files(ledger: DataFrame) -> DataFrame:
    """Per (folder, target_table, data_year) the loaded file with the greatest refresh date,
    ties to the smallest file name (the ledger has one row per file)."""
    w = Window.partitionBy("folder", "target_table", "data_year").orderBy(
        F.col("refresh_date").desc(), F.col("file_name").asc())
    return ledger.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def newest_rows(spark: SparkSession, warehouse_root: str, target_table: str) -> DataFrame:
    """The rows of a raw table that come from its newest loaded refresh of each account and
    data year, kept whole."""
    wh = Warehouse(spark, warehouse_root, FILE_LEDGER)
    winners = newest_loaded_files(wh.ledger().where(F.col("target_table") == target_table))
    rows = wh.read(target_table, raw_schema(target_table))
    keys = winners.select("folder", F.col("file_name").alias("source_csv"))
    return rows.join(keys, ["folder", "source_csv"], "left_semi").select(*rows.columns)


def resolve_appended_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of the append-only commissions table."""
    return newest_rows(spark, first_load(spark, tables_dir, ["commissions"])[0], "commissions")


def commission_freshness_by_account(spark: SparkSession, tables_dir: str,
                                    as_of: dt.date = COMMISSION_AS_OF) -> DataFrame:
    root, _ = first_load(spark, tables_dir, ["commissions"])
    loaded = Warehouse(spark, root, FILE_LEDGER).ledger().where(
        F.col("target_table") == "commissions")
    latest = loaded.groupBy("folder").agg(F.max("refresh_date").alias("latest_refresh_date"))
    folders = read_table(spark, tables_dir, "report_files").select("folder").distinct()
    age = F.datediff(F.lit(as_of), F.col("latest_refresh_date"))
    status = (F.when(F.col("age_days").isNull(), "error")
               .when(F.col("age_days") <= COMMISSION_WARN_DAYS, "pass")
               .when(F.col("age_days") <= COMMISSION_ERROR_DAYS, "warn")
               .otherwise("error"))
    return (folders.join(latest, "folder", "left")
            .withColumn("age_days", age.cast("int"))
            .withColumn("status", status))


def loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales load ledger after a load: which files each raw table holds, per account,
    with data year, refresh date, rows and load time (header-only files included)."""
    root, _ = first_load(spark, tables_dir)
    return Warehouse(spark, root, FILE_LEDGER).ledger().select(
        "target_table", "folder", "file_name", "data_year", "refresh_date", "n_rows",
        "wh_loaded_at")
