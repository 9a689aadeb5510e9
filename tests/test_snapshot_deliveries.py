"""Deliveries into stored snapshot tables. The small files are made up for the tests."""

import datetime as dt
import os

from feedkiln.plans import sales_snapshots
from feedkiln.plans.snapshot_deliveries import LOADED_AT, load_delivery, load_snapshot_delivery
from feedkiln.registry import FILE_REPORTS

REPORT = FILE_REPORTS["Fee-DailyTrends"]
HEADER = "Date,Clicks,Items Ordered (Amazon),Items Ordered (3rd Party),Total Items Ordered,Conversion"


def deliver(spark, path, files, loaded_at=LOADED_AT[0]):
    """Deliver 2024 files, given as (refresh day, clicks per line) in order of arrival."""
    names = [f"a/2024-Fee-DailyTrends-2025-09-{day:02}.csv" for day, _ in files]
    listing = spark.createDataFrame(
        [(n, "a", n[2:], 9, dt.datetime(2025, 10, 1, i)) for i, n in enumerate(names)],
        "file_path string, folder string, file_name string, size_bytes bigint, modified_at timestamp")
    lines = spark.createDataFrame(
        [(n, i + 1, line) for n, (_, clicks) in zip(names, files, strict=True)
         for i, line in enumerate([HEADER, *[f"2024-01-01,{c},1,,2,5" for c in clicks]])],
        "file_path string, line_no int, line string")
    eligible = sales_snapshots.eligible_files(listing, lines, REPORT)
    table = load_delivery(spark, eligible, lines, REPORT, path, loaded_at)
    return sorted((r.daily_clicks, r.etl_loaded_at.day) for r in table.collect())


def test_files_replace_a_year_one_at_a_time(spark, tmp_path):
    path = str(tmp_path / "t")
    first = [(5, [1, 1]), (4, [2])]
    assert deliver(spark, path, first) == [("1", 3), ("1", 3)]
    assert deliver(spark, path, first, LOADED_AT[1]) == [("1", 3), ("1", 3)]
    assert deliver(spark, path, [(3, [7])], LOADED_AT[1]) == [("1", 3), ("1", 3)]
    # An empty newer file empties the year; an older refresh may then fill it.
    second = [(9, []), (6, [3]), (2, [4])]
    assert deliver(spark, path, second, LOADED_AT[1]) == [("3", 12)]
    assert deliver(spark, path, second, LOADED_AT[1]) == [("3", 12)]
    assert deliver(spark, path, [(10, [])], LOADED_AT[1]) == []
    assert deliver(spark, path, [(1, [8])], LOADED_AT[1]) == [("8", 12)]


def test_two_deliveries_end_like_a_replay_of_all_files(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = load_snapshot_delivery(spark, tables).where("table_name = 'commissions'")
    replayed = sales_snapshots.replay_snapshot_loads(spark, tables)
    keys = ["folder", "event_year", "source_csv", "refresh_date"]
    ours, theirs = ({tuple(r[:4]): r[4] for r in t.groupBy(*keys).count().collect()} for t in (found, replayed))
    assert ours == theirs and ours
    assert {r[0].day for r in found.select("etl_loaded_at").distinct().collect()} <= {3, 12}
