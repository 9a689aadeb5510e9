"""Deliveries of affiliate report files into stored replace-by-year snapshot tables.

A delivery applies its files one at a time in order of arrival. A file replaces its
account's year if that year holds nothing or an older refresh; an empty file leaves the
year empty, so that any refresh may fill it again. Only the lines of files that a year
holds in the end are read and bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.operators import report_files as rf
from feedkiln.plans.sales_snapshots import GROUP, eligible_of, snapshot_rows, snapshot_schema
from feedkiln.registry import FILE_REPORTS, FileReport
from feedkiln.session import new_work_dir, stored
from feedkiln.sources.warehouse import LOAD_COLUMN, Warehouse, new_load_id
from feedkiln.tables import read_table

#: Files modified before this time form the first delivery, all others the second.
SECOND_DELIVERY_FROM = dt.datetime(2025, 9, 3, tzinfo=dt.UTC)
LOADED_AT = (dt.datetime(2025, 9, 3, tzinfo=dt.UTC), dt.datetime(2025, 9, 12, tzinfo=dt.UTC))

#: The file that an account's year holds and the load that brought it; null: it is empty.
HELD = T.StructType([T.StructField("source_csv", T.StringType()), T.StructField("refresh_date", T.DateType()),
                     T.StructField(LOAD_COLUMN, T.StringType())])
#: One record per applied file, with what its year holds after the delivery.
DELIVERY_LEDGER = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("event_year", T.IntegerType()),
    T.StructField("file_path", T.StringType()), T.StructField("delivery", T.IntegerType()),
    T.StructField("held", HELD)])


def _held(ledger: DataFrame) -> DataFrame:
    """(folder, event_year, held) as of the last delivery that touched each year."""
    # The struct around ``held`` keeps a year that was emptied last from being passed over.
    last = ledger.groupBy(*GROUP).agg(F.max_by(F.struct("held"), "delivery").alias("last"))
    return last.select(*GROUP, "last.held")


def _after(files: DataFrame, held: DataFrame, load_id: str) -> DataFrame:
    """What each touched year holds after its files were applied in order of arrival.

    The files of one account and year, a few values each, are gathered in one row.
    """
    def apply(held, file):
        new = F.struct(file["file_path"].alias("source_csv"), file["refresh_date"].alias("refresh_date"),
                       F.lit(load_id).alias(LOAD_COLUMN))
        return (F.when(held["refresh_date"] >= file["refresh_date"], held)
                .when(file["n_rows"] > 0, new.cast(HELD)))

    arrivals = files.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct(
        "modified_at", "file_path", "refresh_date", "n_rows"))).alias("arrivals"))
    return arrivals.join(held, GROUP, "left").select(*GROUP, F.aggregate("arrivals", F.col("held"), apply).alias("held"))


def load_delivery(spark: SparkSession, files: DataFrame, lines: DataFrame, report: FileReport,
                  path: str, loaded_at: dt.datetime) -> DataFrame:
    """Apply ``files`` (see ``eligible_files``) to the snapshot table at ``path``; return the table.

    Files that an earlier delivery applied are passed over, so repeating one changes
    nothing. A load that stops before its record is written shows nothing.
    """
    store = Warehouse(spark, path, DELIVERY_LEDGER)
    ledger, load_id = store.ledger(), new_load_id(loaded_at)
    new = stored(files.join(ledger, "file_path", "left_anti"), "delivered-files")
    if not new.isEmpty():
        number = (ledger.agg(F.max("delivery")).first()[0] or 0) + 1
        after = stored(_after(new, _held(ledger), load_id), "held-files")
        winners = after.where(F.col(f"held.{LOAD_COLUMN}") == load_id).select(
            *GROUP, F.col("held.source_csv").alias("file_path"), "held.refresh_date")
        records = new.select("file_path", *GROUP).join(after, GROUP).select(
            *GROUP, "file_path", F.lit(number).alias("delivery"), "held")
        store.append({report.target_table: snapshot_rows(lines, winners, report, loaded_at)}, records, load_id,
                     partition_by=["event_year"])
    return read_delivered(spark, path, report)


def read_delivered(spark: SparkSession, path: str, report: FileReport) -> DataFrame:
    """The rows of the file that each account's year holds."""
    store = Warehouse(spark, path, DELIVERY_LEDGER)
    held = _held(store.ledger()).select(*GROUP, "held.source_csv", f"held.{LOAD_COLUMN}")
    rows = store.read(report.target_table, snapshot_schema(report), keep_load=True)
    return rows.join(held, held.columns, "left_semi").select(snapshot_schema(report).names)


def load_snapshot_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three snapshot tables after an initial and a later delivery of report files.

    One row per held data line, with its fields in file order; ``etl_loaded_at`` tells
    which delivery brought it.
    """
    listing, lines = (read_table(spark, tables_dir, t) for t in ("report_files", "report_lines"))
    summary = stored(rf.file_summary(listing, lines), "file-summary")
    early = F.coalesce(F.col("modified_at") < F.lit(SECOND_DELIVERY_FROM), F.lit(False))
    tables = []
    for report in FILE_REPORTS.values():
        path = new_work_dir(spark, f"delivered-{report.target_table}")
        files = eligible_of(summary, report)
        for delivered, loaded_at in zip((early, ~early), LOADED_AT, strict=True):
            table = load_delivery(spark, files.where(delivered), lines, report, path, loaded_at)
        tables.append(table.select(
            F.lit(report.target_table).alias("table_name"), *GROUP, F.array(*report.columns).alias("fields"),
            "etl_loaded_at", "source_csv", "refresh_date"))
    return tables[0].union(tables[1]).union(tables[2])
