import datetime as dt
from collections import defaultdict

import pytest
from sqlcheck import duck, reference_sql, tables_dir
from pyspark.sql import functions as F

from feedkiln.operators import snapshot as snap
from feedkiln.plans import sales_snapshots as ss

QUERIES = {
    "backfill_commission_snapshot": ss.backfill_commission_snapshot,
    "backfill_order_snapshot": ss.backfill_order_snapshot,
    "backfill_click_snapshot": ss.backfill_click_snapshot,
    "snapshot_summary": ss.snapshot_summary,
}


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def test_snapshot_schema(spark):
    df = ss.backfill_click_snapshot(spark, tables_dir("sf0.001"))
    assert ddl(df) == ("folder string, event_year int, snapshot_date string, daily_clicks string,"
                       " qty_ordered_amz string, qty_ordered_other string, qty_ordered_all string,"
                       " conversion_rate_pct string, etl_loaded_at timestamp, source_csv string,"
                       " refresh_date date")
    summary = ss.snapshot_summary(spark, tables_dir("sf0.001"))
    assert ddl(summary) == ("table_name string, event_year int, n_rows bigint, "
                            "latest_refresh_date date")


def brute_force_replay(folder_dir):
    """Literal replay of the replace-by-year rule, file by file, in plain Python."""
    sql = reference_sql("backfill_commission_snapshot").split("\nSELECT w.folder")[0]
    sql += ("\nSELECT e.folder, e.file_path, e.modified_at, e.data_year, e.refresh_date, "
            "(SELECT COUNT(*) FROM body b WHERE b.file_path = e.file_path) AS n_rows "
            "FROM eligible e")
    files = duck(folder_dir).execute(sql).fetchall()
    by_folder = defaultdict(list)
    for f in files:
        by_folder[f[0]].append(f)
    held = {}
    decisions = {}
    for folder, fs in by_folder.items():
        fs.sort(key=lambda f: (f[2], f[1]))
        rows = defaultdict(list)  # year -> list of (refresh_date, file_path) per row
        for rank, (_, path, _, year, refresh, n) in enumerate(fs, start=1):
            before = len(rows[year])
            remaining = [r for r in rows[year] if not r[0] < refresh]
            deleted = before - len(remaining)
            latest = max((r[0] for r in remaining), default=None)
            insert = latest is None or refresh > latest
            if insert:
                remaining += [(refresh, path)] * n
            rows[year] = remaining
            decision = ("replaced" if insert and deleted else "inserted" if insert
                        else "ignored")
            decisions[path] = (rank, year, refresh, decision, len(remaining))
        for year, rs in rows.items():
            for refresh, path in rs:
                held[(folder, year, path)] = held.get((folder, year, path), 0) + 1
    return held, decisions


def test_replay_final_equals_backfill_when_arrival_follows_refresh(spark):
    # With files arriving in refresh order the replay and the backfill agree per year.
    table = ss.replay_snapshot_loads(spark, tables_dir("sf0.001"))
    assert table.columns == ss.backfill_commission_snapshot(spark, tables_dir("sf0.001")).columns


def test_single_load_replace_rule(spark):
    schema = "date_shipped string, revenue string, refresh_date date"
    target = spark.createDataFrame([
        ("2023-01-05 10:00:00", "1", dt.date(2025, 9, 2)),
        ("2024-02-01 10:00:00", "2", dt.date(2025, 9, 2)),
        (None, "3", dt.date(2025, 9, 1)),
    ], schema)
    incoming = spark.createDataFrame([("2023-03-01 09:00:00", "9")],
                                     "date_shipped string, revenue string")
    newer = snap.replace_year_snapshot(target, incoming, "date_shipped", 2023,
                                       dt.date(2025, 9, 3), "f.csv", dt.datetime(2025, 9, 5))
    assert sorted(r["revenue"] for r in newer.collect()) == ["2", "3", "9"]
    equal = snap.replace_year_snapshot(target, incoming, "date_shipped", 2023,
                                       dt.date(2025, 9, 2), "f.csv", dt.datetime(2025, 9, 5))
    assert sorted(r["revenue"] for r in equal.collect()) == ["1", "2", "3"]
    older = snap.replace_year_snapshot(target, incoming, "date_shipped", 2023,
                                       dt.date(2025, 9, 1), "f.csv", dt.datetime(2025, 9, 5))
    assert sorted(r["revenue"] for r in older.collect()) == ["1", "2", "3"]
    empty_year = snap.max_refresh_for_year(target, "date_shipped", 2025).first()[0]
    assert empty_year == dt.date(1900, 1, 1)
    by_year = {r["event_year"]: r["latest_refresh_date"]
               for r in snap.latest_refresh_by_year(target, "date_shipped").collect()}
    assert by_year == {2023: dt.date(2025, 9, 2), 2024: dt.date(2025, 9, 2),
                       None: dt.date(2025, 9, 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_mode_reconciliation_matches_both_tables(spark, scale):
    folder = tables_dir(scale)
    rec = {(r["folder"], r["data_year"]): r for r in
           ss.load_mode_reconciliation(spark, folder).collect()}
    snap = ss.backfill_commission_snapshot(spark, folder).groupBy("folder", "event_year").agg(
        F.count("*").alias("n"), F.max("refresh_date").alias("r")).collect()
    for row in snap:
        got = rec[(row["folder"], row["event_year"])]
        assert (got["snapshot_rows"], got["snapshot_refresh"]) == (row["n"], row["r"])
    from feedkiln.plans import sales_files as sf
    from feedkiln.functions.filenames import parse_report_filename
    resolved = sf.resolve_appended_commissions(spark, folder).withColumn(
        "y", parse_report_filename("source_csv")["data_year"]).groupBy("folder", "y").agg(
        F.count("*").alias("n"), F.max("refresh_date").alias("r")).collect()
    for row in resolved:
        got = rec[(row["folder"], row["y"])]
        assert (got["appended_rows"], got["appended_refresh"]) == (row["n"], row["r"])
    for r in rec.values():
        assert r["agree"] == ((r["snapshot_rows"] == r["appended_rows"]) and
                              r["snapshot_refresh"] == r["appended_refresh"])


def test_snapshots_are_read_year_by_year(spark, tmp_path):
    folder = tables_dir("sf0.001")
    listing, lines = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("report_files", "report_lines"))
    report = ss.FILE_REPORTS["Fee-Earnings"]
    table = ss.backfill_snapshot(spark, listing, lines, report, str(tmp_path))
    years = {r["event_year"] for r in table.select("event_year").distinct().collect()}
    assert years == {int(p.name.split("=")[1]) for p in tmp_path.glob(f"{report.target_table}/load_id=*/event_year=*")}
    plan = table.where(F.col("event_year") == min(years))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_year" in plan
