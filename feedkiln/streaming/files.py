"""Continuous loading of commission report files as they land.

The listing is read as a stream, oldest modification first. Each micro-batch judges its
new files, together with the files rejected so far, by the append-once loader's rules:
loaded files enter the folder's ledger and are never appended again; rejected files are
kept for the next batch rather than being marked done, so they are retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from feedkiln.functions.filenames import parse_report_filename
from feedkiln.plans import sales_files as sf
from feedkiln.session import new_work_dir
from feedkiln.sources.warehouse import read_or_empty
from feedkiln.streaming.common import child, start, table_stream, utc_now
from feedkiln.tables import read_table, table_path

REPORT = "Fee-Earnings"


def _report_files_query(spark: SparkSession, source: str, read_lines: Callable[[], DataFrame],
                        state_root: str, max_files_per_trigger: int | None, every: str | None):
    schema = spark.read.parquet(source).schema
    retry_path, warehouse = child(state_root, "retry"), child(state_root, "warehouse")
    retry_schema = StructType(list(schema.fields) + [StructField("batch_id", LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = read_or_empty(spark, retry_path, retry_schema).where(
            F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        retry = earlier.where(F.col("batch_id") == last).drop("batch_id")
        commission = parse_report_filename("file_name")["report_name"] == REPORT
        candidates = batch.where(commission).unionByName(retry).dropDuplicates(["file_path"])
        # Only the candidates' lines are profiled and bound, not every landed line.
        their_lines = read_lines().join(candidates.select("file_path"), "file_path", "left_semi")
        report = sf.ingest_report_files(spark, candidates, their_lines, warehouse, utc_now(),
                                        ["commissions"])
        rejected = candidates.join(report.where(F.col("status") == "rejected")
                                   .select("file_path"), "file_path", "left_semi")
        (rejected.withColumn("batch_id", F.lit(batch_id).cast("long")).write
         .mode("overwrite").parquet(child(retry_path, f"batch_id={batch_id}")))

    stream = table_stream(spark, source, schema, max_files_per_trigger)
    return start(stream, apply, child(state_root, "checkpoint"), every), warehouse


def start_report_files_stream(spark: SparkSession, source: str,
                              read_lines: Callable[[], DataFrame], state_root: str, every: str = "5 minutes",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep loading commission files as they are added to the listing at ``source``, checking
    every ``every``.

    ``read_lines`` returns the lines landed so far; every batch calls it anew."""
    query, _ = _report_files_query(spark, source, read_lines, state_root, max_files_per_trigger, every)
    return query


def report_files_stream(spark: SparkSession, source: str, read_lines: Callable[[], DataFrame],
                        state_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run until caught up; return the rows appended to the raw commissions table."""
    query, warehouse = _report_files_query(spark, source, read_lines, state_root,
                                           max_files_per_trigger, None)
    query.awaitTermination()
    return sf.read_raw_sales(spark, warehouse, "commissions")


def stream_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_files_stream(spark, table_path(tables_dir, "report_files"),
                               lambda: read_table(spark, tables_dir, "report_lines"), new_work_dir(spark, "stream-report-files"))
