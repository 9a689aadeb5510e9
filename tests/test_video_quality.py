import pytest
from sqlcheck import assert_matches_sql, reference_sql, tables_dir

from feedkiln.plans import video_quality as vq

QUERIES = {
    "check_not_null": vq.check_not_null,
    "check_accepted_values": vq.check_accepted_values,
    "check_freshness": vq.check_freshness,
    "check_unique_grain": vq.check_unique_grain,
    "source_tests": vq.source_tests,
    "malformed_raw_values": vq.malformed_raw_values,
    "loaded_runs": vq.loaded_runs,
    "late_loaded_runs": vq.late_loaded_runs,
}
SCHEMAS = {
    "check_not_null": "table_name string, column_name string, failures bigint",
    "check_accepted_values": "value string, n_records bigint",
    "check_freshness": "table_name string, max_loaded_at timestamp, age_seconds bigint, "
    "status string",
    "check_unique_grain": "table_name string, video_id string, day string, device_type string,"
    " s3_run_ts timestamp, n_records bigint",
    "source_tests": "test_name string, table_name string, column_name string, "
    "failures bigint, status string",
    "malformed_raw_values": "table_name string, column_name string, value string, "
    "n_rows bigint",
    "loaded_runs": "table_name string, s3_run_ts timestamp, n_rows bigint, "
    "first_loaded_at timestamp, last_loaded_at timestamp",
    "late_loaded_runs": "table_name string, s3_run_ts timestamp, loaded_at timestamp, "
    "newer_runs_before bigint",
}


def ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, name, scale):
    df = QUERIES[name](spark, tables_dir(scale))
    assert ddl(df) == SCHEMAS[name]
    assert_matches_sql(df, reference_sql(name), tables_dir(scale))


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
