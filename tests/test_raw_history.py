import datetime as dt

from sqlcheck import spark_rows, tables_dir
from pyspark.sql import functions as F

from feedkiln.plans import raw_history as rh
from feedkiln.plans import video_runs as vr
from feedkiln.plans import video_staging as vs
from feedkiln.tables import read_table

STAGES = {"video_daily_raw": vs.stage_daily_video, "video_device_raw": vs.stage_daily_video_devicetype}


def test_staging_does_not_notice_the_pruning(spark, tmp_path):
    folder = tables_dir("sf0.001")
    for table, stage in STAGES.items():
        raw = read_table(spark, folder, table)
        pruned = rh.prune_table(spark, raw, str(tmp_path), table, rh.CUTOFF)
        assert pruned.count() < raw.count() and pruned.schema == raw.schema
        assert spark_rows(stage(pruned)) == spark_rows(stage(raw))
        again = rh.prune_history(pruned, rh.KEYS[table], rh.CUTOFF)
        assert spark_rows(again) == spark_rows(pruned)
        kept = F.coalesce(F.col("s3_run_ts") >= F.lit(rh.CUTOFF), F.lit(True))
        assert raw.where(kept).count() == pruned.where(kept).count()
    daily = read_table(spark, folder, "video_daily_raw")
    for moment in (rh.CUTOFF, rh.CUTOFF + dt.timedelta(days=12)):
        assert spark_rows(vs.stage_as_of(rh.prune_history(daily, vs.DAILY_KEYS, rh.CUTOFF), moment)) == spark_rows(
            vs.stage_as_of(daily, moment))


def test_pruned_runs_are_not_loaded_again(spark, tmp_path):
    raw = spark.createDataFrame([("v", "2024-01-01", str(day), dt.datetime(2024, 1, day)) for day in (5, 6)],
                                "video_id string, day string, views string, s3_run_ts timestamp")
    raw = spark.createDataFrame([], vr.raw_video_schema("video_daily_raw")).unionByName(raw, allowMissingColumns=True)
    pruned = rh.prune_table(spark, raw, str(tmp_path), "video_daily_raw", rh.CUTOFF)
    assert [r.views for r in pruned.collect()] == ["6"]
    made_up = [(f"202401{day}000000", "report-timebased", "v", '{"columnHeaders": [], "rows": [[]]}') for day in ("05", "07")]
    responses = spark.createDataFrame(made_up, "run_ts string, report string, video_id string, payload string")
    report = vr.ingest_runs(spark, responses, {"video_daily_raw": pruned}, str(tmp_path), rh.CUTOFF, ["report-timebased"])
    assert {(r.run_stamp[6:8], r.status) for r in report.collect()} == {("05", "skipped"), ("07", "loaded")}
