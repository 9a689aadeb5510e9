import datetime as dt
import os
import tempfile

import pytest
from sqlcheck import  tables_dir
from pyspark.sql import functions as F

from feedkiln.plans import sales_files as sf
from feedkiln.tables import read_table

QUERIES = {
    "list_report_files": sf.list_report_files,
    "parse_report_filename": sf.parse_report_filename,
    "check_columns": sf.check_columns,
    "isolate_bad_files": sf.isolate_bad_files,
    "csv_header_layouts": sf.csv_header_layouts,
    "scan_csv_by_header": sf.scan_csv_by_header,
    "scan_csv_positional": sf.scan_csv_positional,
    "ingest_report_files_status": sf.ingest_report_files_status,
    "ingest_commission_files": sf.ingest_commission_files,
    "ingest_order_files": sf.ingest_order_files,
    "ingest_click_files": sf.ingest_click_files,
    "appended_refresh_by_year": sf.appended_refresh_by_year,
    "resolve_appended_commissions": sf.resolve_appended_commissions,
    "commission_freshness_by_account": sf.commission_freshness_by_account,
    "loaded_files": sf.loaded_files,
}
SCHEMAS = {
    "list_report_files": "file_path string, folder string, file_name string, size_bytes bigint,"
    " modified_at timestamp, reject_reason string",
    "parse_report_filename": "file_path string, file_name string, data_year int, "
    "report_name string, target_table string, refresh_date date, reject_reason string",
    "check_columns": "file_path string, report_name string, unexpected_columns array<string>, "
    "ok boolean",
    "isolate_bad_files": "file_path string, n_data_lines bigint, n_blank_lines bigint, "
    "n_ragged_lines bigint, accepted boolean",
    "csv_header_layouts": "report_name string, header string, n_files bigint, n_with_bom bigint",
    "ingest_report_files_status": "file_path string, target_table string, status string, "
    "reason string, rows_loaded bigint",
    "appended_refresh_by_year": "folder string, event_year int, n_rows bigint, "
    "n_refreshes bigint, latest_refresh_date date",
    "commission_freshness_by_account": "folder string, latest_refresh_date date, age_days int,"
    " status string",
    "loaded_files": "target_table string, folder string, file_name string, data_year int, "
    "refresh_date date, n_rows bigint, wh_loaded_at timestamp",
}


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def test_rerun_skips_loaded_and_retries_rejected(spark):
    folder = tables_dir("sf0.001")
    listing = read_table(spark, folder, "report_files")
    lines = read_table(spark, folder, "report_lines")
    root = tempfile.mkdtemp(prefix="wh-")
    first = sf.ingest_report_files(spark, listing, lines, root, dt.datetime(2025, 9, 5))
    first_rows = {t: sf.read_raw_sales(spark, root, t).count()
                  for t in ("commissions", "orders", "daily_clicks")}
    second = sf.ingest_report_files(spark, listing, lines, root, dt.datetime(2025, 9, 6))
    after = {t: sf.read_raw_sales(spark, root, t).count()
             for t in ("commissions", "orders", "daily_clicks")}
    assert after == first_rows
    s1 = {r["file_path"]: r["status"] for r in first.collect()}
    s2 = {r["file_path"]: r["status"] for r in second.collect()}
    for path, status in s1.items():
        if status == "loaded":
            assert s2[path] == "skipped"
        else:
            assert s2[path] == "rejected"
    assert second.where(F.col("status") == "loaded").count() == 0


def test_uncommitted_load_stays_invisible(spark):
    folder = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="wh-")
    # Rows written without a commit record, as a crash before the commit would leave them.
    orphan = spark.createDataFrame([("acct", "x")], "folder string, category_name string")
    (orphan.withColumn("load_id", F.lit("crashed")).write.partitionBy("load_id")
           .parquet(os.path.join(root, "commissions")))
    assert sf.read_raw_sales(spark, root, "commissions").count() == 0
    listing = read_table(spark, folder, "report_files")
    lines = read_table(spark, folder, "report_lines")
    sf.ingest_report_files(spark, listing, lines, root, dt.datetime(2025, 9, 5))
    rows = sf.read_raw_sales(spark, root, "commissions")
    assert rows.where(F.col("category_name") == "x").count() == 0
