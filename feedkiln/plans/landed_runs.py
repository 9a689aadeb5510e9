"""Loading of landed runs from the landing area into the raw text tables.

A run loads wholly or not at all, and once: the load's records name the runs that it
appended, and a run whose stamp its raw table already holds is skipped. A run with a
column that the raw table lacks is rejected and judged again by the next load.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkiln.operators import payload as pl
from feedkiln.plans import video_runs as vr
from feedkiln.registry import VIDEO_REPORT_COLUMNS
from feedkiln.session import new_work_dir
from feedkiln.sources import landing
from feedkiln.sources.warehouse import Warehouse, new_load_id
from feedkiln.tables import read_table

LOADED_AT = dt.datetime(2024, 4, 30, tzinfo=dt.UTC)
#: Landed columns of these names are ignored: the loader writes its own.
LINEAGE = ("s3_run_ts", "wh_loaded_at")
TEXT_COLUMNS = ("video_id", "day", "deviceType")
STATUS = ("report string, run_ts timestamp, target_table string, status string, "
          "n_rows bigint")


def _by_report(values: dict[str, Column]) -> Column:
    return F.element_at(F.create_map(*[x for r, v in values.items() for x in (F.lit(r), v)]),
                        F.col("report"))


def _raw_text(column: str, any_long: bool) -> Column:
    """A record's value as raw-table text: strings and whole numbers as written, numbers
    with a point as their shortest decimal."""
    text = F.col("fields")[column]
    if column in TEXT_COLUMNS:
        return text
    # A string that looks like a number stands in quotes; only such values need a second look.
    quoted = F.col("record").rlike(rf'"{column}"\s*:\s*"')
    pointed = text.rlike(pl.ANY_NUMBER) & ~text.rlike(pl.INTEGER_TEXT) & ~quoted
    return F.coalesce(pl.shortest_decimal(F.when(pointed, text), any_long), text)


def ingest_landed(spark: SparkSession, landed: DataFrame, bases: dict[str, DataFrame],
                  warehouse_root: str, loaded_at: dt.datetime) -> DataFrame:
    """Append the landed runs that the raw tables do not hold; return what became of each.

    ``landed`` has an ``object_key`` and a ``record`` (a JSON object) per landed row;
    ``bases`` maps each raw table's name to its existing rows. Result: report, run_ts,
    target_table, status (skipped, loaded or rejected) and n_rows.
    """
    wh, load_id = Warehouse(spark, warehouse_root, vr.RUN_LEDGER), new_load_id(loaded_at)
    rows = landing.with_run(landed).withColumn("fields", F.from_json("record", "map<string,string>"))
    known = _by_report({r: F.array(*map(F.lit, [*cols, *LINEAGE]))
                        for r, cols in VIDEO_REPORT_COLUMNS.items()})
    fits = F.coalesce(F.size(F.array_except(F.map_keys("fields"), known)) == 0, F.lit(False))
    runs = rows.groupBy("report", "run_ts").agg(
        F.bool_and(fits).alias("fits"), F.count("*").alias("n_rows"),
        F.bool_or(F.exists(F.map_values("fields"), pl.is_long_number)).alias("long_numbers")).withColumn(
        "target_table", _by_report({r: F.lit(t) for r, t in vr.TARGETS.items()}))
    held = vr.held_stamps(spark, warehouse_root, bases, wh.ledger()).select(
        "target_table", F.col("s3_run_ts").alias("run_ts"), F.lit(True).alias("held"))
    status = F.when(F.col("held"), "skipped").when(F.col("fits"), "loaded").otherwise("rejected")
    path = os.path.join(warehouse_root, "_reports", f"load_id={load_id}")
    (runs.join(held, ["target_table", "run_ts"], "left")
     .select("report", "run_ts", "target_table", status.alias("status"), "n_rows", "long_numbers")
     .write.parquet(path))
    outcome = spark.read.schema(STATUS).parquet(path)
    loaded = outcome.where("status = 'loaded'")
    any_long = not spark.read.parquet(path).where("status = 'loaded' and long_numbers").isEmpty()
    wanted = rows.join(loaded.select("report", "run_ts"), ["report", "run_ts"], "left_semi")
    tables = {target: wanted.where(F.col("report") == report).select(
        *[_raw_text(c, any_long).alias(c) for c in VIDEO_REPORT_COLUMNS[report]],
        F.col("run_ts").alias("s3_run_ts"), F.lit(loaded_at).alias("wh_loaded_at"))
        for report, target in vr.TARGETS.items()}
    wh.append(tables, loaded.select(
        "target_table", "report", F.col("run_ts").alias("s3_run_ts"), "n_rows",
        F.lit(loaded_at).alias("wh_loaded_at")), load_id)
    return outcome


def ingest_landed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that a load of the landing area appends to both raw tables."""
    root = new_work_dir(spark, "landed-runs")
    bases = {t: read_table(spark, tables_dir, t) for t in vr.TARGETS.values()}
    ingest_landed(spark, read_table(spark, tables_dir, "landed_rows"), bases, root, LOADED_AT)
    daily, device = (vr.read_appended_runs(spark, root, t).withColumn("target_table", F.lit(t))
                     for t in vr.TARGETS.values())
    both = daily.unionByName(device, allowMissingColumns=True)
    business = sorted({c for cols in VIDEO_REPORT_COLUMNS.values() for c in cols})
    return both.select("target_table", *business, *LINEAGE)
