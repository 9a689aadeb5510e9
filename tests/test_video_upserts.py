import datetime as dt
import tempfile

import pytest
from sqlcheck import  tables_dir
from pyspark.sql import functions as F

from feedkiln.operators.latest import latest_per_key
from feedkiln.plans import video_staging as vs
from feedkiln.plans import video_upserts as vu
from feedkiln.plans.video_runs import raw_video_schema
from feedkiln.tables import read_table


def test_restart_resumes_and_rerun_changes_nothing(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "video_daily_raw")
    root = tempfile.mkdtemp(prefix="upsert-")
    loads = sorted(r[0] for r in raw.select("wh_loaded_at").distinct().collect())
    # A stop after three loads: only those loads are visible to the first run.
    early = raw.where(F.col("wh_loaded_at") <= F.lit(loads[2]))
    vu.merge_loads(spark, early, root, vs.DAILY_KEYS, vs._tiebreak(vs.DAILY_SPEC))
    resumed = vu.merge_loads(spark, raw, root, vs.DAILY_KEYS, vs._tiebreak(vs.DAILY_SPEC))
    ledger = spark.read.parquet(f"{root}/_merged")
    assert ledger.count() == len(loads)
    again = vu.merge_loads(spark, raw, root, vs.DAILY_KEYS, vs._tiebreak(vs.DAILY_SPEC))
    assert spark.read.parquet(f"{root}/_merged").count() == len(loads)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(
        map(tuple, resumed.collect()), key=repr)
    full = latest_per_key(raw, vs.DAILY_KEYS, vs.VERSION, vs._tiebreak(vs.DAILY_SPEC))
    assert full.exceptAll(resumed).count() == 0 and resumed.exceptAll(full).count() == 0


def check_many_small_loads(spark, schema, row, keys, spec):
    """Sixty loads of four rows each must not write the table sixty times."""
    root, start = tempfile.mkdtemp(prefix="upsert-"), dt.datetime(2024, 1, 1)
    # Made up for this test: each load restates two days of the load before; every tenth run is late.
    rows = [row(f"2024-01-{(i + day) % 28 + 1:02d}", str(i)) | {
        "s3_run_ts": start + dt.timedelta(hours=i - 15 * (i % 10 == 0)), "wh_loaded_at": start + dt.timedelta(hours=i)}
        for i in range(60) for day in range(4)]
    raw = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    merged = vu.merge_loads(spark, raw, root, keys, vs._tiebreak(spec), buckets=2)
    ledger = spark.read.parquet(f"{root}/_merged")
    assert ledger.count() == ledger.select("wh_loaded_at").distinct().count() == 60
    assert ledger.select("version").distinct().count() <= 7
    full = latest_per_key(raw, keys, vs.VERSION, vs._tiebreak(spec))
    assert full.exceptAll(merged).count() == 0 and merged.exceptAll(full).count() == 0


def test_many_small_device_loads_share_merges(spark):
    check_many_small_loads(
        spark, raw_video_schema("video_device_raw"),
        lambda day, views: {"video_id": "v", "day": day, "deviceType": "TV", "views": views}, vs.DEVICE_KEYS, vs.DEVICE_SPEC)


def test_many_small_daily_loads_share_merges(spark):
    check_many_small_loads(
        spark, raw_video_schema("video_daily_raw"),
        lambda day, views: {"video_id": "v", "day": day, "views": views}, vs.DAILY_KEYS, vs.DAILY_SPEC)


def test_merge_shuffles_incoming_rows_only(spark):
    raw = read_table(spark, tables_dir("sf0.001"), "video_daily_raw")
    root, tiebreak = tempfile.mkdtemp(prefix="upsert-"), vs._tiebreak(vs.DAILY_SPEC)
    stored = vu.merge_loads(spark, raw, root, vs.DAILY_KEYS, tiebreak, buckets=5)
    plan = vu.merge_load(stored, raw, vs.DAILY_KEYS, tiebreak, 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    from_stored, incoming = plan.split("Exchange hashpartitioning")
    assert "Bucketed: true" in from_stored and "Bucketed: true" not in incoming
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_upsert_casts_strictly_like_the_staging_model(spark):
    # Kept rows of the odd tables hold counts written as floats ("173.0").
    with pytest.raises(Exception, match="32-bit"):
        vu.upsert_stg_daily_video(spark, tables_dir("odd")).collect()
