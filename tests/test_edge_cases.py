"""Hand-built cases for the semantic decisions; every row here is made up for the test."""

import datetime as dt
import itertools

import pytest

from feedkiln.functions import casts, filenames
from feedkiln.operators import quality, snapshot
from feedkiln.operators.latest import latest_per_key
from feedkiln.plans import video_staging as vs

RAW = ("comments string, day string, dislikes string, engagedViews string, "
       "estimatedMinutesWatched string, estimatedRevenue string, likes string, shares string, "
       "subscribersGained string, subscribersLost string, video_id string, views string, "
       "s3_run_ts timestamp, wh_loaded_at timestamp")
T1, T2 = dt.datetime(2024, 1, 15, 6, 0, 7), dt.datetime(2024, 1, 29, 6, 0, 3)
L1, L2, L3 = (dt.datetime(2024, 1, 15, 7), dt.datetime(2024, 1, 29, 7),
              dt.datetime(2024, 2, 1, 7))


def raw_row(video, day, views, revenue="0.5", stamp=T1, loaded=L1):
    return ("0", day, "0", "1", "2", revenue, "0", "0", "0", "0", video, views, stamp, loaded)


def test_money_rounds_half_away_from_zero_and_rejects_overflow(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), ("2.5",)], "v string")
    got = [r[0] for r in df.select(casts.strict_money("v")).collect()]
    assert [str(x) for x in got] == ["1.01", "-1.01", "2.50"]
    with pytest.raises(Exception, match="decimal"):
        spark.createDataFrame([("100000000",)], "v string").select(
            casts.strict_money("v")).collect()


@pytest.mark.parametrize("text", ["12.0", " 12", "N/A", "2147483648", "1e3"])
def test_counts_are_strict(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    with pytest.raises(Exception, match="32-bit"):
        df.select(casts.strict_int("v")).collect()


def test_junk_in_superseded_row_is_never_cast(spark):
    rows = [raw_row("v1", "2024-01-01", "junk", stamp=T1, loaded=L1),
            raw_row("v1", "2024-01-01", "7", stamp=T2, loaded=L2)]
    staged = vs.stage_daily_video(spark.createDataFrame(rows, RAW)).collect()
    assert [(r["views"], r["last_refreshed_utc"]) for r in staged] == [(7, T2)]
    latest_bad = [raw_row("v1", "2024-01-01", "7", stamp=T1, loaded=L1),
                  raw_row("v1", "2024-01-01", "junk", stamp=T2, loaded=L2)]
    with pytest.raises(Exception, match="32-bit"):
        vs.stage_daily_video(spark.createDataFrame(latest_bad, RAW)).collect()


def test_null_stamp_wins_and_ties_go_to_the_later_load(spark):
    rows = [raw_row("v1", "2024-01-01", "1", stamp=T2, loaded=L2),
            raw_row("v1", "2024-01-01", "2", stamp=None, loaded=L1),
            raw_row("v2", "2024-01-01", "3", stamp=T1, loaded=L1),
            raw_row("v2", "2024-01-01", "4", stamp=T1, loaded=L3),
            raw_row(None, None, "5", stamp=T1, loaded=L1),
            raw_row(None, None, "6", stamp=T2, loaded=L1)]
    got = {(r["video_id"], r["views"]) for r in
           vs.stage_daily_video(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {("v1", 2), ("v2", 4), (None, 6)}


def test_latest_per_key_yields_one_row_per_key(spark):
    rows = [raw_row(f"v{i % 3}", f"2024-01-0{1 + i % 2}", str(i), stamp=[T1, T2, None][i % 3],
                    loaded=[L1, L2, L3][i % 3]) for i in range(30)]
    df = latest_per_key(spark.createDataFrame(rows, RAW), vs.DAILY_KEYS, "s3_run_ts",
                        ["wh_loaded_at"])
    assert df.count() == df.select("video_id", "day").distinct().count()


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2024, 3, 29, 12)
    cases = {0: "pass", 259200: "pass", 259201: "warn", 604800: "warn", 604801: "error"}
    for age, status in cases.items():
        df = spark.createDataFrame([(as_of - dt.timedelta(seconds=age),)], "s3_run_ts timestamp")
        row = quality.check_freshness(df, "s3_run_ts", 259200, 604800, as_of).first()
        assert (row["age_seconds"], row["status"]) == (age, status)
    empty = spark.createDataFrame([], "s3_run_ts timestamp")
    assert quality.check_freshness(empty, "s3_run_ts", 1, 2, as_of).first()["status"] == "error"


def test_device_checks(spark):
    df = spark.createDataFrame([("WATCH",), (None,), ("mobile",), ("TV",), ("WATCH",)],
                               "deviceType string")
    bad = {r["value"]: r["n_records"] for r in
           quality.check_accepted_values(df, "deviceType", ["TV", "MOBILE"]).collect()}
    assert bad == {"WATCH": 2, "mobile": 1}
    nulls = quality.check_not_null(df, ["deviceType"]).first()
    assert nulls["failures"] == 1


@pytest.mark.parametrize("name,reason", [
    ("notes.txt", "suffix"), ("2023-Fee-Orders-2025-09-02.CSV", "suffix"),
    ("2023-Fee-Orders.csv", "part_count"), ("20x3-Fee-Orders-2025-09-02.csv", "not_integer"),
    ("2023-Fee-Bounty-2025-09-02.csv", "unknown_report"),
    ("2023-Fee-Orders-2025-02-30.csv", "invalid_date"),
    ("2023-Fee-Orders-2025-9-2.csv", None), ("+2023-Fee-Orders-2025-09-02.csv", None),
])
def test_file_name_reasons(spark, name, reason):
    row = spark.createDataFrame([(name,)], "n string").select(
        filenames.parse_report_filename("n").alias("p")).first()["p"]
    assert row["reject_reason"] == reason
    if reason is None:
        assert row["data_year"] == 2023 and row["target_table"] == "orders"
        assert row["refresh_date"] in (dt.date(2025, 9, 2),)


SNAP = "date_shipped string, revenue string, refresh_date date"


def load(spark, target, year, refresh, n, tag):
    incoming = spark.createDataFrame([(f"{year}-03-01 09:00:00", f"{tag}{i}") for i in range(n)],
                                     "date_shipped string, revenue string")
    out = snapshot.replace_year_snapshot(target, incoming, "date_shipped", year, refresh,
                                         f"{tag}.csv", dt.datetime(2025, 9, 5))
    return spark.createDataFrame(out.select("date_shipped", "revenue", "refresh_date").collect(),
                                 SNAP)


def test_five_step_replace_scenario_and_equal_date_replay(spark):
    t = spark.createDataFrame([], SNAP)
    t = load(spark, t, 2023, dt.date(2025, 9, 2), 3, "a")
    assert t.count() == 3
    t = load(spark, t, 2023, dt.date(2025, 9, 1), 5, "b")
    assert sorted(r[0] for r in t.select("revenue").collect()) == ["a0", "a1", "a2"]
    t = load(spark, t, 2023, dt.date(2025, 9, 3), 4, "c")
    assert {r[0][0] for r in t.select("revenue").collect()} == {"c"} and t.count() == 4
    t = load(spark, t, 2025, dt.date(2025, 9, 2), 2, "d")
    assert t.count() == 6
    t = load(spark, t, 2024, dt.date(2025, 9, 4), 3, "e")
    assert t.count() == 9
    t = load(spark, t, 2024, dt.date(2025, 9, 4), 7, "f")
    latest = {r["event_year"]: r["latest_refresh_date"] for r in
              snapshot.latest_refresh_by_year(t, "date_shipped").collect()}
    assert t.count() == 9
    assert latest == {2023: dt.date(2025, 9, 3), 2024: dt.date(2025, 9, 4),
                      2025: dt.date(2025, 9, 2)}


def test_order_of_distinct_refreshes_does_not_change_the_snapshot(spark):
    files = [(2023, dt.date(2025, 9, d), n, t) for d, n, t in ((1, 2, "x"), (2, 3, "y"), (3, 1, "z"))]
    finals = set()
    for order in itertools.permutations(files):
        t = spark.createDataFrame([], SNAP)
        for year, refresh, n, tag in order:
            t = load(spark, t, year, refresh, n, tag)
        finals.add(tuple(sorted(r[0] for r in t.select("revenue").collect())))
    assert finals == {("z0",)}
