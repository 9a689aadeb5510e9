"""Declared tests and load reports of the raw video tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkiln.functions.casts import is_bad_date, is_bad_int, is_bad_money
from feedkiln.operators import quality
from feedkiln.plans.video_staging import stage_daily_video, stage_daily_video_devicetype
from feedkiln.registry import ACCEPTED_DEVICES, DAILY_COUNT_COLUMNS, DEVICE_COUNT_COLUMNS
from feedkiln.tables import read_table

DAILY, DEVICE = "video_daily_raw", "video_device_raw"
# Columns the source declares not null, per raw table.
NOT_NULL = {DAILY: ["day", "video_id"], DEVICE: ["day", "video_id", "deviceType"]}
# Checks for text that the strict staging casts would reject, per raw table and column.
MALFORMED = {
    DAILY: {**dict.fromkeys(DAILY_COUNT_COLUMNS, is_bad_int), "estimatedRevenue": is_bad_money, "day": is_bad_date},
    DEVICE: {**dict.fromkeys(DEVICE_COUNT_COLUMNS, is_bad_int), "day": is_bad_date},
}
# Freshness thresholds of the raw video tables: warn after 3 days, error after 7.
WARN_AFTER_S = 3 * 86400
ERROR_AFTER_S = 7 * 86400
FRESHNESS_AS_OF = dt.datetime(2024, 3, 29, 12, 0, 0, tzinfo=dt.UTC)


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [quality.check_not_null(_raw(spark, tables_dir, t), cols)
             .select(F.lit(t).alias("table_name"), "column_name", "failures")
             for t, cols in NOT_NULL.items()]
    return parts[0].unionByName(parts[1])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_raw(spark, tables_dir, DEVICE), "deviceType",
                                         ACCEPTED_DEVICES)


def check_freshness(spark: SparkSession, tables_dir: str,
                    as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    parts = [quality.check_freshness(_raw(spark, tables_dir, t), "s3_run_ts", WARN_AFTER_S,
                                     ERROR_AFTER_S, as_of)
             .select(F.lit(t).alias("table_name"), "max_loaded_at", "age_seconds", "status")
             for t in (DAILY, DEVICE)]
    return parts[0].unionByName(parts[1])


def check_unique_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = quality.check_unique_grain(
        _raw(spark, tables_dir, DAILY).select(
            "video_id", "day", F.lit(None).cast("string").alias("device_type"), "s3_run_ts"),
        ["video_id", "day", "device_type", "s3_run_ts"])
    device = quality.check_unique_grain(
        _raw(spark, tables_dir, DEVICE).select(
            "video_id", "day", F.col("deviceType").alias("device_type"), "s3_run_ts"),
        ["video_id", "day", "device_type", "s3_run_ts"])
    return (daily.withColumn("table_name", F.lit(DAILY))
            .unionByName(device.withColumn("table_name", F.lit(DEVICE)))
            .select("table_name", "video_id", "day", "device_type", "s3_run_ts", "n_records"))


def source_tests(spark: SparkSession, tables_dir: str,
                 as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """All declared tests of the video feed in one result, one row per test."""
    def row_test(df: DataFrame, test: str, table: str) -> DataFrame:
        return df.select(
            F.lit(test).alias("test_name"), F.lit(table).alias("table_name"),
            F.col("column_name").cast("string"), F.col("failures").cast("bigint"),
            F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status"))

    raw_nn = check_not_null(spark, tables_dir)
    parts = [raw_nn.select(F.lit("not_null").alias("test_name"), "table_name",
                           "column_name", "failures",
                           F.when(F.col("failures") > 0, "fail").otherwise("pass")
                           .alias("status"))]
    staged = {
        "stg_daily_video": stage_daily_video(_raw(spark, tables_dir, DAILY)),
        "stg_daily_video_devicetype": stage_daily_video_devicetype(
            _raw(spark, tables_dir, DEVICE)),
    }
    for name, df in staged.items():
        parts.append(row_test(quality.check_not_null(df, ["video_id", "activity_date"]),
                              "not_null", name))
    accepted = check_accepted_values(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("failures")).withColumn("column_name", F.lit("deviceType"))
    parts.append(row_test(accepted, "accepted_values", DEVICE))
    fresh = check_freshness(spark, tables_dir, as_of).select(
        F.lit("freshness").alias("test_name"), "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("bigint").alias("failures"), "status")
    parts.append(fresh)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bad_values(df: DataFrame, table: str, checks: dict) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               bad(F.col(c)).alias("bad"))
                      for c, bad in checks.items()])
    bad_cells = F.filter(cells, lambda x: x["bad"])
    return (df.select(F.explode(bad_cells).alias("cell"))
              .select(F.lit(table).alias("table_name"), "cell.column_name", "cell.value"))


def row_tests(table: str) -> dict[str, Column]:
    """Test name -> whether a row of a raw video table fails it: the tests that a single row
    can fail, which a load can therefore count while it writes."""
    tests = {f"not_null {c}": F.col(c).isNull() for c in NOT_NULL[table]}
    tests |= {f"well_formed {c}": bad(F.col(c)) for c, bad in MALFORMED[table].items()}
    if table == DEVICE:
        tests["accepted_values deviceType"] = ~F.col("deviceType").isin(*ACCEPTED_DEVICES)
    return tests


def malformed_raw_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text that the strict staging casts would reject, per table, column and value.

    One scan per table; only bad cells are exploded, then counted with map-side combining.
    """
    daily, device = (_bad_values(_raw(spark, tables_dir, t), t, MALFORMED[t]) for t in (DAILY, DEVICE))
    bad = daily.unionByName(device)
    return bad.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows"))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_raw(spark, tables_dir, DAILY).select(F.lit(DAILY).alias("table_name"),
                                                  "s3_run_ts", "wh_loaded_at")
            .unionByName(_raw(spark, tables_dir, DEVICE).select(
                F.lit(DEVICE).alias("table_name"), "s3_run_ts", "wh_loaded_at")))


def loaded_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load ledger: each table's runs (NULL stamp as its own run) with counts and times."""
    return _runs(spark, tables_dir).groupBy("table_name", "s3_run_ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("wh_loaded_at").alias("first_loaded_at"),
        F.max("wh_loaded_at").alias("last_loaded_at"))


def late_loaded_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that reached their table after a newer run had been loaded.

    The work is on the run ledger (one row per run, not per data row): a running maximum
    of stamps in load order finds the late runs, and only those are matched against the
    runs loaded before them to count the newer ones.
    """
    ledger = (_runs(spark, tables_dir).where(F.col("s3_run_ts").isNotNull())
              .groupBy("table_name", "s3_run_ts")
              .agg(F.min("wh_loaded_at").alias("loaded_at")))
    in_load_order = (Window.partitionBy("table_name").orderBy("loaded_at", "s3_run_ts")
                     .rowsBetween(Window.unboundedPreceding, -1))
    late = (ledger.withColumn("newest_before", F.max("s3_run_ts").over(in_load_order))
            .where(F.col("newest_before") > F.col("s3_run_ts"))
            .drop("newest_before"))
    other = ledger.select("table_name", F.col("s3_run_ts").alias("other_ts"),
                          F.col("loaded_at").alias("other_loaded_at"))
    matched = late.join(other, "table_name").where(
        (F.col("other_ts") > F.col("s3_run_ts")) &
        (F.col("other_loaded_at") < F.col("loaded_at")))
    return matched.groupBy("table_name", "s3_run_ts", "loaded_at").agg(
        F.count(F.lit(1)).alias("newer_runs_before"))
