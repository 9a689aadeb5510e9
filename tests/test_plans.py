"""Physical-plan checks and loader isolation."""

import datetime as dt
import tempfile

import pytest
from sqlcheck import spark_rows, tables_dir
from pyspark.sql import functions as F

from feedkiln.plans import events, sales_files, video_quality, video_staging
from feedkiln.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

READ_ONLY_JOBS = [
    video_staging.stg_daily_video, video_staging.device_daily_reconciliation,
    video_staging.restatement_audit, video_quality.malformed_raw_values,
    video_quality.source_tests, events.report_daily, events.report_daily_device,
    events.late_events_by_day, sales_files.scan_csv_by_header, sales_files.isolate_bad_files,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_uses_partial_top1(spark):
    plan = plan_of(video_staging.stg_daily_video(spark, tables_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 1


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_data_plans(spark, job):
    plan = plan_of(job(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark):
    df = video_staging.filter_key_date_range(spark, tables_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2024-02-01)" in plan


def test_bad_file_never_changes_other_loads(spark):
    folder = tables_dir("sf0.001")
    listing = read_table(spark, folder, "report_files")
    lines = read_table(spark, folder, "report_lines")
    # A made-up commission file with a ragged line, dropped into an existing folder.
    some = listing.first()
    bad_path = f"{some['folder']}/2024-Fee-Earnings-2025-09-09.csv"
    bad_listing = spark.createDataFrame(
        [(bad_path, some["folder"], "2024-Fee-Earnings-2025-09-09.csv", 10,
          dt.datetime(2025, 9, 9))], listing.schema)
    header = ("Category,Name,ASIN,Seller,Tracking ID,Date Shipped,Price($),Items Shipped,"
              "Returns,Revenue($),Ad Fees($),Device Type Group")
    bad_lines = spark.createDataFrame(
        [(bad_path, 1, header), (bad_path, 2, "Toys,Kite, red,B0,S,t,2024-01-01,1,1,0,1,0,TV")],
        lines.schema)
    clean_root, dirty_root = tempfile.mkdtemp(), tempfile.mkdtemp()
    sales_files.ingest_report_files(spark, listing, lines, clean_root, dt.datetime(2025, 9, 5))
    report = sales_files.ingest_report_files(spark, listing.unionByName(bad_listing),
                                             lines.unionByName(bad_lines), dirty_root,
                                             dt.datetime(2025, 9, 5))
    assert report.where(F.col("file_path") == bad_path).first()["reason"] == "bad_lines"
    for table in ("commissions", "orders", "daily_clicks"):
        assert spark_rows(sales_files.read_raw_sales(spark, clean_root, table)) == \
            spark_rows(sales_files.read_raw_sales(spark, dirty_root, table))


def test_file_binding_does_not_shuffle_lines(spark):
    df = sales_files.scan_csv_by_header(spark, tables_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
