import os
import tempfile

import pytest
from sqlcheck import assert_matches_sql, reference_sql, spark_rows, tables_dir
from pyspark.sql import functions as F

from feedkiln.plans import events as ev
from feedkiln.plans import sales_files as sf
from feedkiln.plans import video_runs as vr
from feedkiln.streaming import events as se
from feedkiln.streaming import files as sfs
from feedkiln.streaming import runs as sr
from feedkiln.tables import read_table, table_path


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_event_streams_equal_batch_reports(spark, scale):
    daily = se.stream_report_daily(spark, tables_dir(scale))
    assert ddl(daily) == ddl(ev.report_daily(spark, tables_dir(scale)))
    assert_matches_sql(daily, reference_sql("report_daily"), tables_dir(scale))
    device = se.stream_report_daily_device(spark, tables_dir(scale))
    assert_matches_sql(device, reference_sql("report_daily_device"), tables_dir(scale))


def _split_by_arrival(spark, folder, pieces):
    """Write view_events as several files in arrival order, as a stream would deliver them."""
    out = tempfile.mkdtemp(prefix="arrivals-")
    events = read_table(spark, folder, "view_events")
    bounds = events.selectExpr(f"percentile_approx(received_ts, array({','.join(str((i + 1) / pieces) for i in range(pieces - 1))}))").first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(pieces):
        part = events
        if edges[i] is not None:
            part = part.where(F.col("received_ts") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("received_ts") <= F.lit(edges[i + 1]))
        path = os.path.join(out, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_restart_counts_no_event_twice(spark):
    folder = tables_dir("sf0.001")
    paths = _split_by_arrival(spark, folder, 4)
    source = tempfile.mkdtemp(prefix="source-")
    state = tempfile.mkdtemp(prefix="state-")
    files = []
    for p in paths:
        files += [os.path.join(p, f) for f in sorted(os.listdir(p)) if f.endswith(".parquet")]
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(source, f"events-{i}.parquet"))
    se.report_stream(spark, source, state, "daily",
                     max_files_per_trigger=1)
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(source, f"events-{i}.parquet"))
    resumed = se.report_stream(spark, source, state, "daily",
                               max_files_per_trigger=1)
    assert_matches_sql(resumed, reference_sql("report_daily"), folder)


def test_landed_runs_stream_equals_batch_loader(spark):
    folder = tables_dir("sf0.001")
    streamed = sr.stream_landed_runs(spark, folder).drop("wh_loaded_at")
    batch = vr.ingest_daily_runs(spark, folder).drop("wh_loaded_at")
    assert spark_rows(streamed) == spark_rows(batch)
    assert streamed.count() > 0


def test_report_files_stream_equals_batch_loader(spark):
    folder = tables_dir("sf0.001")
    streamed = sfs.stream_report_files(spark, folder).drop("wh_loaded_at")
    batch = sf.ingest_commission_files(spark, folder).drop("wh_loaded_at")
    assert spark_rows(streamed) == spark_rows(batch)


def test_continuous_report_stream(spark):
    folder = tables_dir("sf0.001")
    state = tempfile.mkdtemp(prefix="state-")
    query = se.start_report_stream(spark, table_path(folder, "view_events"), state, "device", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    report = se.read_report(spark, state, ev.report_daily_device(spark, folder).schema)
    assert_matches_sql(report, reference_sql("report_daily_device"), folder)


@pytest.mark.parametrize("stream, batch, table, drop", [
    (se.stream_report_daily, ev.report_daily, "view_events", []),
    (se.stream_report_daily_device, ev.report_daily_device, "view_events", []),
    (sr.stream_landed_runs, vr.ingest_daily_runs, "api_responses", ["wh_loaded_at"]),
    (sfs.stream_report_files, sf.ingest_commission_files, "report_files", ["wh_loaded_at"])])
def test_streams_read_tables_of_several_part_files(spark, tmp_path, stream, batch, table, drop):
    folder = tables_dir("sf0.001")
    for name in os.listdir(folder):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(folder, name), tmp_path / name)
    spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert spark_rows(stream(spark, str(tmp_path)).drop(*drop)) == spark_rows(batch(spark, folder).drop(*drop))
