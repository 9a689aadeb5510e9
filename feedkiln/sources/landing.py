"""The landing area of report runs: ``<root>/source=<source>/report=<report>/run_ts=<stamp>/``.

A run is one extraction of a report, stamped ``yyyyMMddHHmmss`` in UTC; every file of a
run lives in its folder. A run counts as landed once a record beside the run folders names
it: a job that stops halfway leaves folders without a record, which readers pass over and
the next job replaces. Landed runs are immutable.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedkiln.functions.stamps import parse_run_key, stamp_to_ts
from feedkiln.operators.lineage import tag_and_order_columns, union_reports
from feedkiln.operators.payload import plain_decimal
from feedkiln.registry import VIDEO_REPORTS, VIDEO_SOURCE
from feedkiln.session import stored
from feedkiln.sources.warehouse import read_or_empty

RUN_OBJECT = (r"^raw/source=([^/]+)/report=([^/]+)/run_ts=([^/]*)/([^/]+)$")
# Folder of the records of landed runs, hidden from readers of the run folders.
RECORDS = "_landed"
# Rows that one task sorts and writes: about 150 MB of report rows in memory.
PART_ROWS = 500_000
# Column of the records that holds the schema of a run's files.
SCHEMA = "file_schema"
# URI scheme and authority, e.g. "file:", "file://", "s3a://bucket".
SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def source_folder(source: str, version: str | None = None) -> str:
    """Folder name of a source; a version is appended only when it is a string."""
    return f"source={source}_{version}" if isinstance(version, str) else f"source={source}"


def report_root(root: str, source: str, report: str, version: str | None = None) -> str:
    return os.path.join(root, source_folder(source, version), f"report={report}")


def run_folder(root: str, source: str, report: str, stamp: str,
               version: str | None = None) -> str:
    return os.path.join(root, source_folder(source, version), f"report={report}",
                        f"run_ts={stamp}")


def write_run_partition(df: DataFrame, root: str, source: str, report: str,
                        stamp_col: str = "run_ts", version: str | None = None,
                        stamps: DataFrame | None = None) -> None:
    """Write a report's rows as one partition per run stamp, columns ordered by name.

    Landed runs are left as they are, so a rerun of the landing job adds only new runs and
    those that an earlier job left half-written. A string ``version`` is appended to the
    source folder name (``source=<source>_<version>``); any other value is left out.
    ``stamps`` lists the runs if some may have no rows; those are landed as well and stay empty.
    The rows are computed once and large runs are written by several tasks (``in_even_parts``).
    """
    target = report_root(root, source, report, version)
    landed = F.broadcast(landed_runs(df.sparkSession, target, stamp_col))
    fresh = stored(df.join(landed, stamp_col, "left_anti"), "landing-rows")
    new = fresh if stamps is None else stamps.join(landed, stamp_col, "left_anti")
    records = stored(new.select(stamp_col).distinct()
                     .withColumn(SCHEMA, F.lit(df.drop(stamp_col).schema.json())), "landed-stamps")
    (tag_and_order_columns(in_even_parts(fresh, stamp_col), stamp_col).sortWithinPartitions(stamp_col)
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(stamp_col).parquet(target))
    records.coalesce(1).write.mode("append").parquet(os.path.join(target, RECORDS))


def in_even_parts(rows: DataFrame, stamp_col: str) -> DataFrame:
    """Deal ``rows`` to tasks of about ``PART_ROWS`` each, so that sorting them by run takes the
    same memory however large a run is. Small runs share a task and stay in one file or two.

    The rows are read twice; the counts gathered here are one per run.
    """
    runs = rows.groupBy(stamp_col).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(stamp_col).rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(runs.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))), "run-sizes")
    total = runs.agg(F.sum("_size")).first()[0] or 0
    place = F.col("_before") + F.rand(0) * F.col("_size")
    sizes = F.broadcast(runs.withColumnRenamed(stamp_col, "_run"))
    placed = (rows.join(sizes, F.col(stamp_col).eqNullSafe(F.col("_run")))
              .withColumn("_part", F.floor(place / PART_ROWS).cast("int")))
    return placed.repartitionById(max(1, math.ceil(total / PART_ROWS)), "_part").select(rows.columns)


def landed_runs(spark: SparkSession, folder: str, stamp_col: str = "run_ts") -> DataFrame:
    """Stamps of the completely landed runs of a report, from their records."""
    return read_or_empty(spark, os.path.join(folder, RECORDS), f"{stamp_col} string").distinct()


def _files_under(spark: SparkSession, folder: str) -> DataFrame:
    """path, length and modificationTime of every file; a missing folder has none."""
    try:
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(folder).select("path", "length", "modificationTime"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], "path string, length long, modificationTime timestamp")
        raise


def landed_stamps(spark: SparkSession, folder: str, stamp_col: str = "run_ts") -> DataFrame:
    """Stamps of the run folders under ``folder``, from the file listing (no data is read)."""
    stamp = F.regexp_extract("path", f"/{stamp_col}=([^/]+)/", 1)
    return _files_under(spark, folder).select(stamp.alias(stamp_col)).where(F.col(stamp_col) != "").distinct()


def read_runs(spark: SparkSession, root: str, source: str, report: str,
              schema: StructType) -> DataFrame:
    """All landed runs of one report with the given business schema, plus ``run_ts`` text."""
    folder = report_root(root, source, report)
    full = StructType(list(schema.fields) + [StructField("run_ts", StringType())])
    return read_or_empty(spark, folder, full).join(landed_runs(spark, folder), "run_ts", "left_semi")


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root`` as (object_key, size_bytes, last_modified),
    keys relative to ``root`` and prefixed ``raw/``. File contents are not read."""
    base = re.sub(SCHEME, "", root).rstrip("/") + "/"
    files = _files_under(spark, root)
    key = F.regexp_replace(F.url_decode(F.col("path")), SCHEME, "")
    relative = F.substring(key, len(base) + 1, 1 << 20)
    return files.select(
        F.concat(F.lit("raw/"), relative).alias("object_key"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified"))


def with_run(objects: DataFrame, source: str = VIDEO_SOURCE,
             reports: Sequence[str] = tuple(VIDEO_REPORTS)) -> DataFrame:
    """The rows whose ``object_key`` belongs to a run, with its ``report`` and ``run_ts``.

    Only keys of the exact source and report, with a valid 14-digit UTC stamp and a
    Parquet file name, count; markers, foreign sources and look-alike reports do not.
    """
    key = F.col("object_key")
    part = [F.regexp_extract(key, RUN_OBJECT, i) for i in range(1, 5)]
    run_ts = stamp_to_ts(part[2])
    return objects.where(
        key.rlike(RUN_OBJECT) & (part[0] == source) & part[1].isin(*reports) &
        run_ts.isNotNull() & part[3].endswith(".parquet") & (parse_run_key(key) == part[2])
    ).withColumns({"report": part[1], "run_ts": run_ts})


def list_runs(objects: DataFrame, source: str = VIDEO_SOURCE,
              reports: Sequence[str] = tuple(VIDEO_REPORTS)) -> DataFrame:
    """Runs present in a landing listing: (report, run_ts, n_objects, total_bytes)."""
    return with_run(objects, source, reports).groupBy("report", "run_ts").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").cast("bigint")
        .alias("total_bytes"))


def run_schemas(spark: SparkSession, root: str, runs: DataFrame, source: str = VIDEO_SOURCE
                ) -> dict[tuple[str, str], list[str]]:
    """(report, schema of the files) -> stamps, for the landed ones among ``runs``.

    Schemas come from the landing records, so no file is opened. What is gathered is a
    manifest with one stamp per run.
    """
    found = {}
    for report in [r["report"] for r in runs.select("report").distinct().collect()]:
        records = read_or_empty(spark, os.path.join(report_root(root, source, report), RECORDS),
                                f"run_ts string, {SCHEMA} string")
        wanted = runs.where(F.col("report") == report).select("run_ts")
        for row in (records.join(wanted, "run_ts", "left_semi").groupBy(SCHEMA)
                    .agg(F.sort_array(F.collect_set("run_ts")).alias("stamps")).collect()):
            found[report, row[SCHEMA]] = row["stamps"]
    return found


def scan_parquet_runs(spark: SparkSession, root: str, runs: DataFrame,
                      source: str = VIDEO_SOURCE) -> DataFrame:
    """Read the landed files of ``runs`` (report, run_ts stamp), each run with the schema it
    was written with, as text columns plus report and run_ts.

    Types are inferred per run, so a column can be integer in one run and floating point in
    the next; runs of equal schema are scanned together, so there are as many scans as
    schemas. Floating-point numbers are written as by the run loader (``plain_decimal``).
    """
    parts = []
    for (report, schema), stamps in sorted(run_schemas(spark, root, runs, source).items()):
        columns = StructType.fromJson(json.loads(schema))
        files = (spark.read.schema(StructType([*columns.fields, StructField("run_ts", StringType())]))
                 .parquet(report_root(root, source, report)).where(F.col("run_ts").isin(stamps)))
        parts.append(files.select(
            *[(plain_decimal(F.col(f.name)) if f.dataType == DoubleType() else F.col(f.name).cast("string"))
              .alias(f.name) for f in columns.fields], F.lit(report).alias("report"), "run_ts"))
    if not parts:
        return spark.createDataFrame([], "report string, run_ts string")
    return union_reports(parts)
