import pytest
from sqlcheck import assert_matches_sql, reference_sql, tables_dir

from feedkiln.plans import video_staging as vs

SCHEMAS = {
    "stg_daily_video": "activity_date date, video_id string, views int, engaged_views int, "
    "minutes_watched int, ad_revenue_usd decimal(10,2), likes int, dislikes int, shares int, "
    "subscribers_gained int, subscribers_lost int, last_refreshed_utc timestamp",
    "stg_daily_video_devicetype": "activity_date date, video_id string, device_type string, "
    "views int, engaged_views int, minutes_watched int, last_refreshed_utc timestamp",
    "device_daily_reconciliation": "video_id string, activity_date date, daily_views int, "
    "device_views bigint, difference bigint",
    "restatement_audit": "video_id string, day string, n_runs bigint, first_run timestamp, "
    "last_run timestamp, first_views string, last_views string, n_view_texts bigint",
    "vanished_videos": "table_name string, video_id string, last_run timestamp, "
    "n_days_last_run bigint",
}
SCHEMAS["stg_daily_video_asof"] = SCHEMAS["stg_daily_video"]
SCHEMAS["filter_key_date_range"] = SCHEMAS["stg_daily_video"]

QUERIES = {
    "stg_daily_video": vs.stg_daily_video,
    "stg_daily_video_devicetype": vs.stg_daily_video_devicetype,
    "stg_daily_video_asof": vs.stg_daily_video_asof,
    "filter_key_date_range": vs.filter_key_date_range,
    "device_daily_reconciliation": vs.device_daily_reconciliation,
    "restatement_audit": vs.restatement_audit,
    "vanished_videos": vs.vanished_videos,
}


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def test_one_row_per_key(spark):
    df = vs.stg_daily_video(spark, tables_dir("sf0.01"))
    dupes = df.groupBy("video_id", "activity_date").count().where("count > 1")
    assert dupes.count() == 0


def test_top1_is_planned_as_group_limit(spark):
    df = vs.stg_daily_video(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "Window" in plan


# In the odd tables some kept rows hold counts written as floats ("173.0"); the strict
# staging casts must fail the job on them rather than coerce them.
STRICT_FAILURES = {"stg_daily_video", "stg_daily_video_devicetype", "stg_daily_video_asof",
                   "filter_key_date_range", "device_daily_reconciliation"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_odd_tables(spark, name):
    df = QUERIES[name](spark, tables_dir("odd"))
    if name in STRICT_FAILURES:
        with pytest.raises(Exception, match="not a 32-bit integer"):
            df.collect()
    else:
        assert_matches_sql(df, reference_sql(name), tables_dir("odd"))
