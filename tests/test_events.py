import duckdb
import pytest
from sqlcheck import assert_matches_sql, reference_sql, tables_dir

from feedkiln.plans import events as ev

QUERIES = {
    "report_daily": ev.report_daily,
    "report_daily_device": ev.report_daily_device,
    "dedupe_events": ev.dedupe_events,
    "late_events_by_day": ev.late_events_by_day,
}
SCHEMAS = {
    "report_daily": "video_id string, day date, views bigint, engaged_views bigint, "
    "minutes_watched bigint, revenue_usd double, likes bigint, dislikes bigint, shares bigint, "
    "comments bigint, subscribers_gained bigint, subscribers_lost bigint",
    "report_daily_device": "video_id string, day date, device_type string, views bigint, "
    "engaged_views bigint, minutes_watched bigint",
    "dedupe_events": "event_id bigint, video_id string, event_type string, device_type string, "
    "event_ts timestamp, received_ts timestamp, watch_seconds double, revenue_usd double, "
    "engaged boolean",
    "late_events_by_day": "day date, n_events bigint, n_late bigint, late_share double",
}


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    df = QUERIES[name](spark, tables_dir(scale))
    assert ddl(df) == SCHEMAS[name]
    assert_matches_sql(df, reference_sql(name), tables_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_videos_within_five_percent(spark, scale):
    df = ev.approx_videos_per_day(spark, tables_dir(scale))
    assert ddl(df) == "day date, approx_videos double"
    got = {r["day"]: r["approx_videos"] for r in df.collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = dict(con.execute(
        "SELECT CAST(timezone('America/Los_Angeles', event_ts) AS DATE), "
        "COUNT(DISTINCT video_id) FROM read_parquet(?) "
        "WHERE event_type = 'view' AND video_id IS NOT NULL GROUP BY 1",
        [f"{tables_dir(scale)}/view_events.parquet"]).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, scale):
    df = ev.approx_watch_quantiles(spark, tables_dir(scale))
    assert ddl(df) == "device_type string, p50 double, p90 double, p99 double"
    con = duckdb.connect()
    values = con.execute(
        "SELECT device, list(watch_seconds) FROM (SELECT DISTINCT event_id, watch_seconds, "
        "CASE WHEN upper(trim(device_type)) IN ('DESKTOP','GAME_CONSOLE','MOBILE','TABLET',"
        "'TV','UNKNOWN_PLATFORM') THEN upper(trim(device_type)) ELSE 'UNKNOWN_PLATFORM' END "
        "AS device FROM read_parquet(?) WHERE event_type = 'view' AND watch_seconds IS NOT NULL)"
        " GROUP BY device", [f"{tables_dir(scale)}/view_events.parquet"]).fetchall()
    exact = dict(values)
    rows = df.collect()
    assert {r["device_type"] for r in rows} == set(exact)
    for r in rows:
        vals = sorted(exact[r["device_type"]])
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in set(vals)
            below = sum(1 for x in vals if x < v) / n
            upto = sum(1 for x in vals if x <= v) / n
            assert below - 0.01 <= q <= upto + 0.01, (r["device_type"], q, v, below, upto)
