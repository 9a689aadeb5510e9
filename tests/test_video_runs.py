import datetime as dt
import json
import tempfile

import pytest
from sqlcheck import  tables_dir
from pyspark.sql import functions as F

from feedkiln.plans import video_runs as vr
from feedkiln.sources import landing
from feedkiln.tables import read_table

QUERIES = {
    "list_runs": vr.list_runs,
    "pending_runs": vr.pending_runs,
    "decode_report_payload": vr.decode_report_payload,
    "payload_type_drift": vr.payload_type_drift,
    "scan_seed_keys": vr.scan_seed_keys,
    "land_reports": vr.land_reports_job,
    "ingest_runs_status": vr.ingest_runs_status,
    "ingest_daily_runs": vr.ingest_daily_runs,
    "ingest_device_runs": vr.ingest_device_runs,
}
SCHEMAS = {
    "list_runs": "report string, run_ts timestamp, n_objects bigint, total_bytes bigint",
    "pending_runs": "report string, run_ts timestamp, n_requests bigint",
    "decode_report_payload": "run_ts string, report string, video_id string, "
    "fetched_at timestamp, row_index int, day string, device_type string, views bigint, "
    "engaged_views bigint, minutes_watched bigint, revenue double, likes bigint, "
    "dislikes bigint, shares bigint, comments bigint, subscribers_gained bigint, "
    "subscribers_lost bigint",
    "payload_type_drift": "run_ts string, report string, column_name string, n_payloads bigint, "
    "n_integer_values bigint, n_float_values bigint, n_text_values bigint, "
    "n_null_values bigint",
    "scan_seed_keys": "youtube_id string",
    "land_reports": "run_ts timestamp, report string, video_id string, day string, "
    "deviceType string, views bigint, engagedViews bigint, estimatedMinutesWatched bigint, "
    "estimatedRevenue double, likes bigint, dislikes bigint, shares bigint, comments bigint, "
    "subscribersGained bigint, subscribersLost bigint",
    "ingest_runs_status": "report string, run_ts timestamp, target_table string, status string,"
    " n_requests bigint, rows_loaded bigint",
    "ingest_daily_runs": "comments string, day string, dislikes string, engagedViews string, "
    "estimatedMinutesWatched string, estimatedRevenue string, likes string, shares string, "
    "subscribersGained string, subscribersLost string, video_id string, views string, "
    "s3_run_ts timestamp, wh_loaded_at timestamp",
    "ingest_device_runs": "day string, deviceType string, engagedViews string, "
    "estimatedMinutesWatched string, video_id string, views string, s3_run_ts timestamp, "
    "wh_loaded_at timestamp",
}


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def test_rerun_marks_every_run_skipped(spark):
    folder = tables_dir("sf0.001")
    bases = {t: read_table(spark, folder, t) for t in ("video_daily_raw", "video_device_raw")}
    responses = read_table(spark, folder, "api_responses")
    root = tempfile.mkdtemp(prefix="runs-")
    vr.ingest_runs(spark, responses, bases, root, dt.datetime(2024, 4, 2))
    before = vr.read_appended_runs(spark, root, "video_daily_raw").count()
    again = vr.ingest_runs(spark, responses, bases, root, dt.datetime(2024, 4, 3))
    assert {r["status"] for r in again.collect()} == {"skipped"}
    assert vr.read_appended_runs(spark, root, "video_daily_raw").count() == before


def test_landing_is_immutable(spark):
    folder = tables_dir("sf0.001")
    responses = read_table(spark, folder, "api_responses")
    seeds = read_table(spark, folder, "channel_videos")
    root = tempfile.mkdtemp(prefix="landing-")
    first = vr.land_reports(spark, responses, seeds, root).count()
    second = vr.land_reports(spark, responses, seeds, root).count()
    assert first == second


def test_write_run_partition_layout(spark):
    df = vr.write_run_partition(spark, tables_dir("sf0.001"))
    assert ddl(df) == ("source string, report string, run_ts timestamp, n_files bigint, "
                       "n_rows bigint, columns array<string>")
    rows = {(r["report"], r["run_ts"].strftime("%Y%m%d%H%M%S")): r for r in df.collect()}
    decoded = vr.decode_report_payload(spark, tables_dir("sf0.001"))
    for r in decoded.groupBy("report", "run_ts").count().collect():
        assert rows[(r["report"], r["run_ts"])]["n_rows"] == r["count"]
    for (report, _), r in rows.items():
        assert r["columns"] == sorted(r["columns"])


def test_large_runs_are_written_in_several_files(spark, monkeypatch, tmp_path):
    # Made-up responses: one run of 40 videos with 50 days each.
    payload = json.dumps({"columnHeaders": [{"name": "day"}, {"name": "views"}],
                          "rows": [[f"day {i}", i] for i in range(50)]})
    (spark.range(40).select(F.lit("20240401060004").alias("run_ts"), F.lit("report-timebased").alias("report"),
                            F.col("id").cast("string").alias("video_id"), F.lit(payload).alias("payload"))
     .write.parquet(f"{tmp_path}/api_responses.parquet"))
    monkeypatch.setattr(landing, "PART_ROWS", 500)
    [run] = vr.write_run_partition(spark, str(tmp_path)).collect()
    assert (run["n_files"], run["n_rows"]) == (4, 2_000)


def test_source_folder_versions():
    assert landing.run_folder("/r", "api", "report-x", "20240101000000", "v2") == \
        "/r/source=api_v2/report=report-x/run_ts=20240101000000"
    assert landing.run_folder("/r", "api", "report-x", "20240101000000", 2) == \
        "/r/source=api/report=report-x/run_ts=20240101000000"


def test_run_with_unknown_header_is_rejected_whole(spark):
    # Made-up responses: run A is clean, run B has one payload naming an unknown column.
    good = '{"columnHeaders": [{"name": "day"}, {"name": "views"}], "rows": [["2024-01-01", 3]]}'
    bogus = '{"columnHeaders": [{"name": "day"}, {"name": "bogus"}], "rows": [["2024-01-01", 1]]}'
    responses = spark.createDataFrame([
        ("20240401060004", "report-timebased", "v1", "2024-01-01", "2024-01-31", good,
         dt.datetime(2024, 4, 1, 6)),
        ("20240408060004", "report-timebased", "v1", "2024-01-01", "2024-01-31", good,
         dt.datetime(2024, 4, 8, 6)),
        ("20240408060004", "report-timebased", "v2", "2024-01-01", "2024-01-31", bogus,
         dt.datetime(2024, 4, 8, 6)),
    ], "run_ts string, report string, video_id string, start_date string, end_date string, "
       "payload string, fetched_at timestamp")
    empty = spark.createDataFrame([], vr.raw_video_schema("video_daily_raw"))
    root = tempfile.mkdtemp(prefix="runs-")
    report = {r["run_stamp"]: (r["status"], r["rows_loaded"]) for r in
              vr.ingest_runs(spark, responses, {"video_daily_raw": empty}, root,
                             dt.datetime(2024, 4, 9), reports=["report-timebased"]).collect()}
    assert report == {"20240401060004": ("loaded", 1), "20240408060004": ("rejected", 0)}
    rows = vr.read_appended_runs(spark, root, "video_daily_raw").collect()
    assert [(r["video_id"], r["views"], r["s3_run_ts"]) for r in rows] == [
        ("v1", "3", dt.datetime(2024, 4, 1, 6, 0, 4))]
