"""Replace-by-year snapshot tables of the affiliate reports.

Each account folder keeps, per event year, the rows of the newest acceptable refresh
only, bound by position to snake_case columns. Files are first judged per file from one
aggregation over the lines (see ``file_summary``); only winning files' lines are bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from feedkiln.operators import report_files as rf
from feedkiln.registry import FILE_REPORTS, FileReport
from feedkiln.session import new_work_dir, stored
from feedkiln.sources.warehouse import LOAD_COLUMN, Warehouse, new_load_id
from feedkiln.tables import read_table

ETL_LOADED_AT = dt.datetime(2025, 9, 5, 0, 0, 0, tzinfo=dt.UTC)
GROUP = ["folder", "event_year"]

SNAPSHOT_LEDGER = StructType([
    StructField("folder", StringType()), StructField("event_year", IntegerType()),
    StructField("refresh_date", DateType()), StructField("n_rows", LongType()),
])


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "report_files"), read_table(spark, tables_dir,
                                                                     "report_lines")


def snapshot_columns(report: FileReport) -> list[str]:
    return ["folder", "event_year", *report.columns, "etl_loaded_at", "source_csv",
            "refresh_date"]


def snapshot_schema(report: FileReport) -> StructType:
    types = {"event_year": IntegerType(), "etl_loaded_at": TimestampType(), "refresh_date": DateType()}
    return StructType([StructField(c, types.get(c, StringType())) for c in snapshot_columns(report)])


def eligible_files(listing: DataFrame, lines: DataFrame, report: FileReport) -> DataFrame:
    """Files of ``report`` loadable by position into its snapshot: every data line non-empty,
    of the layout's width, and dated in the file's data year. Header-only and zero-byte
    files are eligible and empty."""
    return eligible_of(rf.file_summary(listing, lines), report)


def eligible_of(summary: DataFrame, report: FileReport) -> DataFrame:
    """``eligible_files`` from a file summary that several reports share."""
    return (summary.where(F.col("snapshot_eligible") & (F.col("report_name") == report.report_name))
            .select("file_path", "folder", "file_name", "modified_at",
                    F.col("data_year").alias("event_year"), "refresh_date",
                    F.col("n_data_lines").alias("n_rows")))


def snapshot_rows(lines: DataFrame, files: DataFrame, report: FileReport,
                  loaded_at: dt.datetime) -> DataFrame:
    bound = rf.bind_by_position(lines, files, report,
                                keep=("folder", "event_year", "refresh_date"))
    return bound.select(
        "folder", "event_year", *report.columns,
        F.lit(loaded_at).cast("timestamp").alias("etl_loaded_at"),
        F.col("file_path").alias("source_csv"), "refresh_date")


def held_refreshes(store: Warehouse) -> DataFrame:
    """Per (account, year) the newest refresh that a stored snapshot holds, and its load."""
    return store.ledger().groupBy(*GROUP).agg(
        F.max("refresh_date").alias("held_refresh"),
        F.max_by(LOAD_COLUMN, "refresh_date").alias(LOAD_COLUMN))


def read_snapshot(spark: SparkSession, path: str, report: FileReport) -> DataFrame:
    """A stored snapshot table: of each (account, year), the rows of its newest refresh."""
    store = Warehouse(spark, path, SNAPSHOT_LEDGER)
    rows = store.read(report.target_table, snapshot_schema(report), keep_load=True)
    return rows.join(held_refreshes(store), [*GROUP, LOAD_COLUMN], "left_semi").drop(LOAD_COLUMN)


def snapshot_winners(listing: DataFrame, lines: DataFrame, report: FileReport) -> DataFrame:
    """Per (account, year) the file a replace-by-year backfill keeps.

    Applying the files of a year in refresh order with the replace rule leaves the file
    with the greatest refresh date (the first of equal dates, taken by file name), so the
    winner is chosen directly on the small per-file table.
    """
    files = eligible_files(listing, lines, report)
    w = Window.partitionBy(*GROUP).orderBy(F.col("refresh_date").desc(),
                                           F.col("file_name").asc())
    return files.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def backfill_snapshot(spark: SparkSession, listing: DataFrame, lines: DataFrame,
                      report: FileReport, path: str,
                      loaded_at: dt.datetime = ETL_LOADED_AT) -> DataFrame:
    """Bring a stored snapshot table up to date with the landed files and return it.

    Only the lines of files that win their year with a strictly newer refresh than the
    table holds are read and bound. An empty winner leaves its year empty; all other years
    stay as they are. Loads add rows and then their record, so a stopped load shows nothing.
    """
    store = Warehouse(spark, path, SNAPSHOT_LEDGER)
    held = held_refreshes(store).drop(LOAD_COLUMN)
    newer = F.col("held_refresh").isNull() | (F.col("refresh_date") > F.col("held_refresh"))
    winners = stored(snapshot_winners(listing, lines, report).join(held, GROUP, "left")
                     .where(newer).drop("held_refresh"), "winners")
    rows = snapshot_rows(lines, winners, report, loaded_at)
    store.append({report.target_table: rows},
                 winners.select(*[f.name for f in SNAPSHOT_LEDGER.fields]), new_load_id(loaded_at),
                 partition_by=["event_year"])
    return read_snapshot(spark, path, report)


def _backfill(spark: SparkSession, tables_dir: str, report_name: str) -> DataFrame:
    listing, lines = _inputs(spark, tables_dir)
    report = FILE_REPORTS[report_name]
    path = new_work_dir(spark, f"snapshot-{report.target_table}")
    return backfill_snapshot(spark, listing, lines, report, path)


def backfill_commission_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, "Fee-Earnings")


def backfill_order_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, "Fee-Orders")


def backfill_click_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backfill(spark, tables_dir, "Fee-DailyTrends")


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and latest refresh per snapshot table and event year, ordered by year.

    Every row of an eligible file is dated in the file's data year, so each snapshot's
    per-year summary follows from its winning files' line counts and refresh dates; the
    lines are aggregated once for all three reports and never bound.
    """
    listing, lines = _inputs(spark, tables_dir)
    parts = []
    for report in FILE_REPORTS.values():
        winners = snapshot_winners(listing, lines, report)
        parts.append(winners.where(F.col("n_rows") > 0).groupBy("event_year").agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.max("refresh_date").alias("latest_refresh_date"))
            .withColumn("table_name", F.lit(report.target_table)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (out.select("table_name", "event_year", "n_rows", "latest_refresh_date")
               .orderBy("event_year", "table_name"))


def decide_loads(files: DataFrame) -> DataFrame:
    """What scheduled loads do with ``files`` (see ``eligible_files``), one at a time in order
    of arrival: one row per file with ``decision`` (inserted, replaced or ignored),
    ``rows_after`` (what its account and year hold then) and ``held`` (whether its rows are
    there in the end).

    A file with a newer refresh than its year holds replaces it; a year without rows takes
    any file. The rule needs a file's number of rows, not the rows themselves: the files of
    one account and year, a few values each, are gathered in one row.
    """
    arrival = Window.partitionBy("folder").orderBy("modified_at", "file_path")
    fields = ("modified_at", "file_path", "refresh_date", "n_rows", "arrival_rank")
    years = (files.withColumn("arrival_rank", F.row_number().over(arrival).cast("int"))
             .groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("files")))
    log = "array<struct<decision: string, rows_after: bigint>>"
    state = f"struct<path: string, refresh: date, n: bigint, log: {log}>"
    step = "cast(struct({0}, concat(held.log, cast(array(struct({1}, {2})) as " + log + "))) as " + state + ")"
    replayed = years.withColumn("end", F.expr(f"""aggregate(files,
        cast(struct(null, null, 0, array()) as {state}),
        (held, file) -> if(held.n > 0 and held.refresh >= file.refresh_date,
            {step.format("held.path, held.refresh, held.n", "'ignored'", "held.n")},
            {step.format("file.file_path, file.refresh_date, file.n_rows",
                         "if(held.n > 0, 'replaced', 'inserted')", "file.n_rows")}))"""))
    each = replayed.select(*GROUP, "end", F.posexplode("files").alias("at", "file"))
    own = F.col("end.log")[F.col("at")]
    return each.select("folder", "file.file_path", "file.arrival_rank", "event_year", "file.refresh_date",
                       own["decision"].alias("decision"), own["rows_after"].alias("rows_after"),
                       ((F.col("end.path") == F.col("file.file_path")) & (F.col("end.n") > 0)).alias("held"))


def _commission_loads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    listing, lines = _inputs(spark, tables_dir)
    return decide_loads(eligible_files(listing, lines, FILE_REPORTS["Fee-Earnings"])), lines


def replay_snapshot_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commissions table after all scheduled loads; only lines that it holds are bound."""
    decided, lines = _commission_loads(spark, tables_dir)
    held = stored(decided.where("held"), "held-files")
    return snapshot_rows(lines, held, FILE_REPORTS["Fee-Earnings"], ETL_LOADED_AT).select(
        *snapshot_columns(FILE_REPORTS["Fee-Earnings"]))


def snapshot_load_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each scheduled load of a commission file did, and the rows its year held then."""
    return _commission_loads(spark, tables_dir)[0].drop("held")


def load_mode_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and data year, the commissions each load mode ends with.

    The snapshot keeps the newest refresh whose every line is well formed and dated in its
    year; the append-only table, resolved to its newest loaded refresh, keeps files that
    pass the header checks whatever their dates. Years where the two disagree point at
    files one loader accepts and the other rejects. Both sides are aggregated to one row
    per (account, year) before the full outer join.
    """
    from feedkiln.plans import sales_files

    listing, lines = _inputs(spark, tables_dir)
    report = FILE_REPORTS["Fee-Earnings"]
    snap = (snapshot_winners(listing, lines, report)
            .select("folder", F.col("event_year").alias("data_year"),
                    F.col("n_rows").alias("snapshot_rows"),
                    F.col("refresh_date").alias("snapshot_refresh")))
    root, _ = sales_files.first_load(spark, tables_dir, ["commissions"])
    ledger = sales_files.Warehouse(spark, root, sales_files.FILE_LEDGER).ledger().where(
        F.col("target_table") == "commissions")
    appended = (sales_files.newest_loaded_files(ledger)
                .select("folder", "data_year", F.col("n_rows").alias("appended_rows"),
                        F.col("refresh_date").alias("appended_refresh")))
    both = snap.join(appended, ["folder", "data_year"], "full_outer")
    rows_s = F.coalesce(F.col("snapshot_rows"), F.lit(0)).cast("bigint")
    rows_a = F.coalesce(F.col("appended_rows"), F.lit(0)).cast("bigint")
    return both.select(
        "folder", "data_year", rows_s.alias("snapshot_rows"), "snapshot_refresh",
        rows_a.alias("appended_rows"), "appended_refresh",
        ((rows_s == rows_a) & F.col("snapshot_refresh").eqNullSafe(F.col("appended_refresh")))
        .alias("agree"))
