import json

from sqlcheck import spark_rows, tables_dir
from pyspark.sql import functions as F

from feedkiln.plans import audited_runs as ar
from feedkiln.plans import video_runs as vr
from feedkiln.plans.video_staging import stage_daily_video
from feedkiln.tables import read_table

SCHEMA = "run_ts string, report string, video_id string, payload string"


def response(run, report, **cells):
    """A made-up response with one row."""
    headers = [{"name": name} for name in cells]
    return run, report, "v1", json.dumps({"columnHeaders": headers, "rows": [list(cells.values())]})


def test_failed_runs_stay_out_until_repaired(spark, tmp_path):
    bases = {t: spark.createDataFrame([], vr.raw_video_schema(t)) for t in ar.MODELS}
    daily, device = vr.REPORT_OF["video_daily_raw"], vr.REPORT_OF["video_device_raw"]
    good = [response("20240101000000", daily, day="2024-01-01", views=5),
            response("20240101000000", device, day="2024-01-01", deviceType="TV", views=5)]
    bad = [response("20240102000000", daily, day="2024-01-01", views=7.5),
           response("20240102000000", device, day="2024-01-01", deviceType="WATCH", views=None),
           response("20240103000000", device, day=None, deviceType=None, views=1)]

    def load(rows):
        found = ar.load_and_test(spark, spark.createDataFrame(rows, SCHEMA), bases, str(tmp_path), vr.RUNS_LOADED_AT)
        return {(r.target_table, r.s3_run_ts.day): (r.status, r.failed_tests) for r in found.collect()}

    first = load(good)
    assert first == {("video_daily_raw", 1): ("published", []), ("video_device_raw", 1): ("published", [])}
    verdicts = load(good + bad)
    assert verdicts == first | {
        ("video_daily_raw", 2): ("held back", ["well_formed views"]),
        ("video_device_raw", 2): ("held back", ["accepted_values deviceType"]),
        ("video_device_raw", 3): ("held back", ["not_null day", "not_null deviceType"])}
    assert load(good + bad) == verdicts
    rows = ar.published_rows(spark, bases["video_daily_raw"], str(tmp_path), "video_daily_raw")
    assert [r.views for r in stage_daily_video(rows).collect()] == [5]
    assert vr.read_appended_runs(spark, str(tmp_path), "video_daily_raw").count() == 2


def test_models_hold_all_runs_that_pass(spark):
    folder = tables_dir("sf0.001")
    found = ar.publish_audited_runs(spark, folder)
    new = vr.ingest_daily_runs(spark, folder)
    failed = ar._failures(new, "video_daily_raw").where(F.size("failed_tests") > 0).select("s3_run_ts")
    want = stage_daily_video(read_table(spark, folder, "video_daily_raw").unionByName(
        new.join(failed, "s3_run_ts", "left_anti")))
    columns = ["activity_date", "video_id", "views", "engaged_views", "minutes_watched", "last_refreshed_utc"]
    assert spark_rows(found.where("table_name = 'stg_daily_video'").select(columns)) == spark_rows(want.select(columns))
    assert found.where("device_type is not null").count() > 0
