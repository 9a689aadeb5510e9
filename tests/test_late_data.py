"""Jobs that run again, or keep running, after more data has arrived."""

import datetime as dt
import json
import os
import tempfile

import pytest
from sqlcheck import spark_rows, tables_dir
from pyspark.sql import functions as F

from feedkiln.plans import events as ev
from feedkiln.plans import landed_runs as lr
from feedkiln.plans import sales_files as sf
from feedkiln.plans import video_staging as vs
from feedkiln.plans.video_runs import raw_video_schema
from feedkiln.sources import landing
from feedkiln.sources.fetch import fetch_reports, report_requests
from feedkiln.streaming import events as se
from feedkiln.streaming import files as sfs
from feedkiln.streaming import runs
from feedkiln.tables import read_table, table_path

UTC = dt.UTC


def _event(spark, folder, event_id, happened, arrived):
    spark.createDataFrame(
        [(event_id, "v", "view", "TV", happened, arrived, 60.0, 0.5, True)],
        "event_id long, video_id string, event_type string, device_type string, event_ts timestamp, "
        "received_ts timestamp, watch_seconds double, revenue_usd double, engaged boolean"
    ).coalesce(1).write.mode("append").parquet(folder)


def test_events_count_however_late_and_once(spark):
    source, state = (tempfile.mkdtemp(prefix=p) for p in ("events-", "state-"))
    day = dt.datetime(2024, 2, 20, 20, tzinfo=UTC)
    for event_id, late in ((1, 0), (2, 10), (1, 0), (3, 10)):
        _event(spark, source, event_id, day - dt.timedelta(late), day - dt.timedelta(late))
        report = se.report_stream(spark, source, state, "daily")
    assert {(r.day.day, r.views, r.minutes_watched) for r in report.collect()} == {(20, 1, 1), (10, 2, 2)}
    # A stop after the new version of a day was written, but before its record: made up by
    # a version folder that no record names.
    _, schema = state, ev.report_daily(spark, tables_dir("sf0.001")).schema
    report.withColumn("views", F.lit(99).cast("long")).withColumn("version", F.lit(9)).write.mode(
        "append").partitionBy("version", "day").parquet(os.path.join(state, "report"))
    assert {r.views for r in se.read_report(spark, state, schema).collect()} == {1, 2}


def test_file_stream_reads_lines_that_land_later(spark):
    folder = tables_dir("sf0.001")
    files, lines = (read_table(spark, folder, t) for t in ("report_files", "report_lines"))
    source, state, landed = (tempfile.mkdtemp(prefix=p) for p in ("files-", "state-", "lines-"))
    early = F.col("file_path").contains("/2023-")
    query = None
    try:
        for part in (early, ~early):
            lines.where(part).write.mode("append").parquet(landed)
            files.where(part).coalesce(1).write.mode("append").parquet(source)
            if query is None:
                query = sfs.start_report_files_stream(
                    spark, source, lambda: spark.read.parquet(landed), state, every="1 second")
            query.processAllAvailable()
    finally:
        query.stop()
    streamed = sf.read_raw_sales(spark, os.path.join(state, "warehouse"), "commissions")
    assert spark_rows(streamed.drop("wh_loaded_at")) == spark_rows(
        sf.ingest_commission_files(spark, folder).drop("wh_loaded_at"))


def test_staging_views_show_appended_rows(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    for table, job in (("video_daily_raw", vs.stg_daily_video),
                       ("video_device_raw", vs.stg_daily_video_devicetype)):
        raw = read_table(spark, tables_dir("sf0.001"), table)
        path = os.path.join(folder, f"{table}.parquet")
        raw.write.parquet(path)
        before = job(spark, folder).count()
        (raw.where("video_id is not null and s3_run_ts is not null").orderBy(F.col("s3_run_ts").desc())
         .limit(1).withColumn("video_id", F.lit("made-up-video")).write.mode("append").parquet(path))
        assert spark.table(job.__name__).count() == before + 1


def test_half_written_run_is_landed_again(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    rows = spark.createDataFrame([("20240101000000", "a", "1"), ("20240101000000", "b", "2")],
                                 "run_ts string, video_id string, views string")
    folder = landing.run_folder(root, "s", "r", "20240101000000")
    rows.drop("run_ts").limit(1).write.parquet(folder)

    def read():
        return landing.read_runs(spark, root, "s", "r", rows.drop("run_ts").schema).count()

    assert read() == 0
    for _ in range(2):
        landing.write_run_partition(rows, root, "s", "r")
        assert read() == 2


def test_large_run_is_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(landing, "PART_ROWS", 500)
    root, small, large = tempfile.mkdtemp(prefix="landing-"), "20240101000000", "20240201000000"
    rows = spark.range(2_100).selectExpr(f"if(id < 100, '{small}', '{large}') AS run_ts", "CAST(id AS string) AS video_id")
    landing.write_run_partition(rows, root, "s", "r")
    read = landing.read_runs(spark, root, "s", "r", rows.drop("run_ts").schema)
    assert read.exceptAll(rows.select(read.columns)).isEmpty() and read.count() == 2_100
    files = {(r["run_ts"], r["file"]): r["count"] for r in spark.read.parquet(landing.report_root(root, "s", "r")).groupBy(
        F.lpad(F.col("run_ts").cast("string"), 14, "0").alias("run_ts"), F.col("_metadata.file_path").alias("file")).count().collect()}
    assert max(files.values()) < 650
    assert [run for run, _ in files].count(small) == 1


def test_landed_runs_load_whole_and_once(spark):
    def row(stamp, record, report="report-timebased"):
        key = f"raw/source=youtube_analytics/report={report}/run_ts={stamp}/part-0.parquet"
        return (key.replace("youtube_analytics", landing.VIDEO_SOURCE), json.dumps(record))

    good, bad, old = "20240401060004", "20240408060006", "20240325060002"
    landed = spark.createDataFrame([
        row(good, {"video_id": "v", "day": "2024-03-01", "views": 12.0, "likes": 3, "shares": "4.50",
                   "estimatedRevenue": 0.00001, "comments": None, "wh_loaded_at": "x"}),
        row(good, {"video_id": "v", "views": 12345678.0}),
        row(bad, {"video_id": "v", "views": 1}), row(bad, {"video_id": "v", "unknown": 1}),
        row(old, {"video_id": "v", "views": 1}), row("notastamp", {"video_id": "v"}),
    ], "object_key string, record string")
    held = spark.createDataFrame([(dt.datetime(2024, 3, 25, 6, 0, 2, tzinfo=UTC),)], "s3_run_ts timestamp")
    bases = {"video_daily_raw": held, "video_device_raw": held}
    root = tempfile.mkdtemp(prefix="warehouse-")
    for expected in ("loaded", "skipped"):
        outcome = lr.ingest_landed(spark, landed, bases, root, lr.LOADED_AT)
        assert {(r.run_ts.day, r.status) for r in outcome.collect()} == {
            (1, expected), (8, "rejected"), (25, "skipped")}
        rows = lr.vr.read_appended_runs(spark, root, "video_daily_raw").collect()
        assert {(r.views, r.likes, r.shares, r.estimatedRevenue, r.comments) for r in rows} == {
            ("12.0", "3", "4.50", "0.00001", None), ("12345678.0", None, None, None, None)}
        assert len(rows) == 2


@pytest.mark.parametrize("failures", [2, 3])
def test_fetch_retries_each_request(spark, failures):
    seeds = spark.createDataFrame([("v",), ("v",)], "youtube_id string")
    calls = tempfile.mkdtemp(prefix="calls-")

    def flaky(request):
        path = os.path.join(calls, request["report"])
        with open(path, "a") as log:
            log.write("x")
        if os.path.getsize(path) <= failures:
            raise ConnectionError("made-up failure for the test")
        return request["start_date"]

    fetched = fetch_reports(report_requests(seeds, "2024-01-01", "2024-01-31"), flaky, 1,
                            waits=(0, 0), max_pause=0)
    if failures < 3:
        assert [(r.payload, r.attempts) for r in fetched.collect()] == [("2024-01-01", 3)] * 2
    else:
        with pytest.raises(Exception, match="made-up failure"):
            fetched.collect()


def test_late_responses_replace_their_run(spark, tmp_path):
    base = spark.createDataFrame([], raw_video_schema("video_daily_raw"))

    def load(run, video, views, payload=None):
        payload = payload or json.dumps({"columnHeaders": [{"name": "day"}, {"name": "views"}],
                                         "rows": [["2024-01-01", views]]})
        spark.createDataFrame(
            [(run, "report-timebased", video, dt.datetime(2024, 4, 1), payload)],
            "run_ts string, report string, video_id string, fetched_at timestamp, payload string"
        ).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        table = runs.landed_runs_stream(spark, str(tmp_path / "in"), base, str(tmp_path / "state"))
        return sorted((r["video_id"], r["views"]) for r in table.collect())

    assert load("20240401000000", "v1", 1) == [("v1", "1")]
    assert load("20240402000000", "v1", 2) == [("v1", "1"), ("v1", "2")]
    assert load("20240401000000", "v2", 3) == [("v1", "1"), ("v1", "2"), ("v2", "3")]
    # A damaged late response makes its run unloadable as a whole.
    assert load("20240401000000", "v3", 0, payload="{") == [("v1", "2")]
