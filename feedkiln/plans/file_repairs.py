"""Repair of sales files that the loader rejects for their lines.

Fields are not quoted, so a comma in a product's name gives its line more fields than the
header has; these belong to the name. Blank lines hold nothing. A file is repaired wholly or
stays rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkiln.operators import report_files as rf
from feedkiln.operators.lineage import stamp_file_lineage
from feedkiln.plans import sales_files as sf
from feedkiln.registry import FILE_REPORTS
from feedkiln.session import new_work_dir, stored
from feedkiln.sources.warehouse import Warehouse, new_load_id
from feedkiln.tables import read_table

#: The header name of the only column that may hold commas.
NAME = "Name"


def repair_lines(summary: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(files, data lines) of the files in ``summary`` that were rejected for bad lines.

    ``files`` has a ``reason`` for those that can't be repaired: ``repeated_header``,
    ``short_line``, or ``long_line`` where no name can hold the surplus. Lines of the others
    come with ``fields`` in the report's column order; a column that the file lacks is null.
    """
    files = summary.where(rf.load_reason(summary) == "bad_lines")
    data = lines.where("line_no >= 2 and line <> ''").select("file_path", "line_no", F.split("line", ",", -1).alias("raw"))
    data = data.join(files.select("file_path", "report_name", "header_names"), "file_path")
    surplus = F.size("raw") - F.size("header_names")
    name = F.array_position("header_names", NAME).cast("int")
    counts = data.groupBy("file_path").agg(
        F.count("*").alias("n_rows"), F.count_if(surplus < 0).alias("short"),
        F.count_if((surplus > 0) & (name == 0)).alias("long"))
    reason = (F.when(F.size(F.array_distinct("header_names")) < F.size("header_names"), "repeated_header")
              .when(F.col("short") > 0, "short_line").when(F.col("long") > 0, "long_line"))
    judged = stored(files.join(counts, "file_path", "left").select(
        "file_path", "folder", "file_name", "target_table", "report_name", "data_year", "refresh_date",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), reason.alias("reason")), "file-repairs")
    joined = F.when(surplus > 0, F.concat(
        F.slice("raw", 1, name - 1), F.array(F.array_join(F.slice("raw", name, surplus + 1), ",")),
        F.slice("raw", name + surplus + 1, F.size("header_names")))).otherwise(F.col("raw"))
    fields = None
    for report in FILE_REPORTS.values():
        own = F.array(*[F.try_element_at("joined", F.nullif(F.array_position("header_names", h).cast("int"), F.lit(0)))
                        for h in report.headers])
        here = F.col("report_name") == report.report_name
        fields = F.when(here, own) if fields is None else fields.when(here, own)
    good = judged.where("reason is null").select("file_path", "folder", "file_name", "target_table", "refresh_date")
    return judged, (data.join(good, "file_path").withColumn("joined", joined)
                    .select("target_table", "file_path", "folder", "file_name", "line_no", fields.alias("fields"),
                            "refresh_date"))


def repair_files(spark: SparkSession, listing: DataFrame, lines: DataFrame, warehouse_root: str,
                 loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Append the repaired rows of rejected files to the raw tables; see ``repair_lines``.

    Files that their folder's ledger holds are passed over, so a rerun appends nothing.
    """
    wh = Warehouse(spark, warehouse_root, sf.FILE_LEDGER)
    keys = ["target_table", "folder", "file_name"]
    known = stored(wh.ledger().select(keys).distinct(), "loaded-files")
    files, repaired = repair_lines(rf.file_summary(listing, lines).join(known, keys, "left_anti"), lines)
    repaired = stored(repaired, "repaired-lines")
    rows = {r.target_table: stamp_file_lineage(repaired.where(F.col("target_table") == r.target_table), loaded_at).select(
        "folder", *[F.col("fields")[i].alias(c) for i, c in enumerate(r.columns)],
        "wh_loaded_at", "source_csv", "refresh_date") for r in FILE_REPORTS.values()}
    records = files.where("reason is null").select(
        *keys, "file_path", "data_year", "refresh_date", "n_rows", F.lit(loaded_at).cast("timestamp").alias("wh_loaded_at"))
    wh.append(rows, records.select([f.name for f in sf.FILE_LEDGER.fields]), new_load_id(loaded_at))
    return files, repaired


def repair_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data lines of the sales files that could be repaired."""
    listing, lines = (read_table(spark, tables_dir, t) for t in ("report_files", "report_lines"))
    _, repaired = repair_files(spark, listing, lines, new_work_dir(spark, "repaired-files"), sf.LOADED_AT)
    return repaired.select("target_table", "file_path", "line_no", "fields", "refresh_date")
