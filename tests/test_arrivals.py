"""Data that arrives between two calls, and values that only look well-formed.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from feedkiln.functions.casts import is_bad_int, is_bad_money
from feedkiln.functions.filenames import parse_report_filename
from feedkiln.operators.payload import value_types
from feedkiln.plans import sales_files, sales_snapshots, video_runs
from feedkiln.registry import FILE_REPORTS

REPORT = FILE_REPORTS["Fee-DailyTrends"]


def landed(spark, files):
    """Listing and lines of daily-trends files: {file name: list of (date, clicks)}."""
    listing = spark.createDataFrame(
        [(f"acct/{n}", "acct", n, 100, dt.datetime(2025, 9, 5)) for n in files],
        "file_path string, folder string, file_name string, size_bytes bigint, modified_at timestamp")
    header = "Date,Clicks,Items Ordered (Amazon),Items Ordered (3rd Party),Total Items Ordered,Conversion"
    lines = spark.createDataFrame(
        [(f"acct/{n}", i + 1, line) for n, rows in files.items()
         for i, line in enumerate([header, *[f"{d},{c},1,1,2,5" for d, c in rows]])],
        "file_path string, line_no int, line string")
    return listing, lines


def test_stored_snapshot_replaces_only_years_with_a_newer_refresh(spark, tmp_path):
    def load(files):
        table = sales_snapshots.backfill_snapshot(spark, *landed(spark, files), REPORT, str(tmp_path / "s"))
        return sorted((r["event_year"], r["daily_clicks"]) for r in table.collect())

    assert load({"2023-Fee-DailyTrends-2025-09-02.csv": [("2023-01-01", 1)],
                 "2024-Fee-DailyTrends-2025-09-02.csv": [("2024-01-01", 2)]}) == [(2023, "1"), (2024, "2")]
    assert load({"2025-Fee-DailyTrends-2025-09-02.csv": [("2025-01-01", 3)]}) == [
        (2023, "1"), (2024, "2"), (2025, "3")]
    older = {"2023-Fee-DailyTrends-2025-09-01.csv": [("2023-01-01", 8)]}
    assert load(older)[0] == (2023, "1")
    newer = {"2023-Fee-DailyTrends-2025-09-03.csv": [("2023-01-01", 4), ("2023-01-02", 5)]}
    assert load(newer) == [(2023, "4"), (2023, "5"), (2024, "2"), (2025, "3")]
    assert load({"2024-Fee-DailyTrends-2025-09-04.csv": []}) == [(2023, "4"), (2023, "5"), (2025, "3")]


def test_files_that_arrive_later_are_read_by_the_next_call(spark, tmp_path):
    def add(name):
        header = ",".join(["Category", "Name", "ASIN", "Date", "Qty", "Price($)", "Link Type", "Tag",
                           "Indirect Sales", "Device Type Group"])
        rows = [(f"acct/{name}", 1, header), (f"acct/{name}", 2, "c,n,a,2024-01-01 00:00:00,1,2,l,t,0,d")]
        spark.createDataFrame([(f"acct/{name}", "acct", name, 9, dt.datetime(2025, 9, 5))],
                              "file_path string, folder string, file_name string, size_bytes bigint, "
                              "modified_at timestamp").write.mode("append").parquet(
            str(tmp_path / "report_files.parquet"))
        spark.createDataFrame(rows, "file_path string, line_no int, line string").write.mode(
            "append").parquet(str(tmp_path / "report_lines.parquet"))

    add("2024-Fee-Orders-2025-09-01.csv")
    assert sales_files.scan_csv_positional(spark, str(tmp_path)).count() == 1
    add("2024-Fee-Orders-2025-09-02.csv")
    assert sales_files.scan_csv_positional(spark, str(tmp_path)).count() == 2


def test_run_with_a_truncated_payload_is_rejected_until_repaired(spark, tmp_path):
    good = '{"columnHeaders": [{"name": "day"}, {"name": "views"}], "rows": [["2024-01-01", 5]]}'

    def load(second):
        responses = spark.createDataFrame(
            [("20240401060004", "report-timebased", v, p, dt.datetime(2024, 4, 1))
             for v, p in (("a", good), ("b", second))],
            "run_ts string, report string, video_id string, payload string, fetched_at timestamp")
        base = spark.createDataFrame([], video_runs.raw_video_schema("video_daily_raw"))
        report = video_runs.ingest_runs(spark, responses, {"video_daily_raw": base}, str(tmp_path / "w"),
                                        dt.datetime(2024, 4, 2, tzinfo=dt.UTC), ["report-timebased"])
        rows = video_runs.read_appended_runs(spark, str(tmp_path / "w"), "video_daily_raw")
        return report.first()["status"], rows.count()

    assert load(good[:-9]) == ("rejected", 0)
    assert load(good) == ("loaded", 2)


def test_trailing_newlines_and_booleans_are_not_numbers(spark):
    row = spark.createDataFrame([("12\n", "1.5\n", "2024-Fee-Earnings-2024-01-01\n.csv")], "i string, m string, f string")
    assert row.select(is_bad_int("i"), is_bad_money("m")).first() == (True, True)
    assert row.select(parse_report_filename("f")["reject_reason"]).first()[0] == "not_integer"
    payload = '{"columnHeaders": [{"name": "views"}], "rows": [[true], [2.5], [3]]}'
    typed = value_types(spark.createDataFrame([("r", "t", payload)], "run_ts string, report string, payload string"))
    assert typed.select("n_integer_values", "n_float_values").first() == (1, 1)


def test_load_times_do_not_depend_on_the_local_zone(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text = spark.range(1).select(F.lit(sales_files.LOADED_AT).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-09-05 00:00:00"
