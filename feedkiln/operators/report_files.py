"""Validation and binding of affiliate report files given as text lines.

A landing folder is described by a listing (one row per file) and the files' lines
(one row per line, 1-based, header first). Everything per file is derived from one
aggregation over the lines with map-side combining, so the only data that crosses the
network before binding is a handful of counters per file.

Lines are comma-separated with quoting disabled: a ``"`` is data, and a comma inside a
product name splits the field, which makes the line ragged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkiln.functions.filenames import is_csv_name, parse_report_filename
from feedkiln.registry import FILE_REPORTS, FileReport

BOM = "﻿"
LINEAGE_NAMES = ("wh_loaded_at", "source_csv", "refresh_date", "etl_loaded_at")


def list_report_files(listing: DataFrame) -> DataFrame:
    """Every listed entry, with reject_reason 'suffix' for names not ending in '.csv'."""
    return listing.select(
        "file_path", "folder", "file_name", "size_bytes", "modified_at",
        F.when(~is_csv_name(F.col("file_name")), F.lit("suffix")).alias("reject_reason"))


def parse_listing(listing: DataFrame) -> DataFrame:
    """Listing plus the parsed name: data_year, report_name, target_table, refresh_date,
    reject_reason."""
    return listing.withColumn("p", parse_report_filename("file_name")).select(
        "file_path", "folder", "file_name", "modified_at", "size_bytes",
        "p.data_year", "p.report_name", "p.target_table", "p.refresh_date",
        "p.reject_reason")


def comma_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, ",", ""))


def _date_year(text: Column, allows_time: bool) -> Column:
    """Year of a YYYY-MM-DD date, optionally followed by a time, else NULL."""
    pattern = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
               if allows_time else r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(text.rlike(pattern),
                  F.year(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")))


def line_profile(lines: DataFrame) -> DataFrame:
    """Per file: header, line counts, blank and ragged lines, and for every report layout the
    number of lines unfit for positional loading and the range of their date years.

    One pass over the lines, aggregated per (file, comma count of data lines) with
    map-side combining; the header's comma count is then spread over the tiny per-file
    groups by a window to count ragged lines.
    """
    line, no = F.col("line"), F.col("line_no")
    fields = F.col("fields")
    commas = F.size(fields) - 1
    is_data = no >= 2
    blank = is_data & (line == "")
    aggs = [
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_data).alias("n_data"),
        F.count_if(blank).alias("n_blank"),
        F.max(F.when(no == 1, line)).alias("header_line"),
    ]
    for r in FILE_REPORTS.values():
        year = _date_year(F.get(fields, r.date_position), r.date_allows_time)
        misshapen = is_data & (blank | (commas != len(r.columns) - 1))
        unfit = misshapen | (is_data & year.isNull())
        aggs += [F.count_if(misshapen).alias(f"misshapen_{r.target_table}"),
                 F.count_if(unfit).alias(f"unfit_{r.target_table}"),
                 F.min(F.when(is_data, year)).alias(f"ymin_{r.target_table}"),
                 F.max(F.when(is_data, year)).alias(f"ymax_{r.target_table}")]
    lines = lines.select("file_path", "line_no", "line",
                         F.split("line", ",", -1).alias("fields"))
    data_commas = F.when(is_data & (line != ""), commas)
    stage = lines.groupBy("file_path", data_commas.alias("data_commas")).agg(*aggs)
    per_file = Window.partitionBy("file_path")
    stage = stage.withColumn("header_line", F.max("header_line").over(per_file))
    header_commas = comma_count(F.col("header_line"))
    ragged = F.when(F.col("data_commas").isNotNull() &
                    (F.col("data_commas") != header_commas), F.col("n_data")).otherwise(0)
    sums = [F.sum("n_lines").alias("n_lines"), F.sum("n_data").alias("n_data_lines"),
            F.sum("n_blank").alias("n_blank_lines"), F.sum(ragged).alias("n_ragged_lines"),
            F.first("header_line").alias("header_line")]
    for r in FILE_REPORTS.values():
        t = r.target_table
        sums += [F.sum(f"misshapen_{t}").alias(f"misshapen_{t}"),
                 F.sum(f"unfit_{t}").alias(f"unfit_{t}"), F.min(f"ymin_{t}").alias(f"ymin_{t}"),
                 F.max(f"ymax_{t}").alias(f"ymax_{t}")]
    return stage.groupBy("file_path").agg(*sums)


def _by_report(column_of) -> Column:
    """Pick a per-layout column by the file's report name."""
    expr = None
    for r in FILE_REPORTS.values():
        expr = (F.when(F.col("report_name") == r.report_name, column_of(r)) if expr is None
                else expr.when(F.col("report_name") == r.report_name, column_of(r)))
    return expr


def file_summary(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed file: parsed name, header check, line checks and load decisions.

    Columns include ``header`` (line 1 without one leading byte-order mark), ``had_bom``,
    ``header_names``, ``unexpected_columns``, ``columns_ok``, ``n_data_lines``,
    ``n_blank_lines``, ``n_ragged_lines``, ``accepted`` (loadable by header),
    ``positional_ok`` (no empty line and the layout's field count on every data line) and
    ``snapshot_eligible`` (also every date valid and in the file's data year).
    """
    files = parse_listing(listing).join(line_profile(lines), "file_path", "left")
    has_lines = F.coalesce(F.col("n_lines"), F.lit(0)) > 0
    hl = F.col("header_line")
    had_bom = hl.startswith(BOM)
    header = F.when(had_bom, F.expr("substring(header_line, 2)")).otherwise(hl)
    allowed = _by_report(lambda r: F.array(*[F.lit(h) for h in r.headers]))
    files = (files.withColumn("has_lines", has_lines)
                  .withColumn("had_bom", had_bom)
                  .withColumn("header", header)
                  .withColumn("header_names", F.split(F.col("header"), ",", -1))
                  .withColumn("allowed_names", allowed))
    unexpected = F.filter("header_names", lambda x: ~F.array_contains(F.col("allowed_names"), x))
    files = files.withColumn("unexpected_columns", unexpected).withColumn(
        "columns_ok", F.size("unexpected_columns") == 0)
    for c in ("n_data_lines", "n_blank_lines", "n_ragged_lines"):
        files = files.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    named = F.col("reject_reason").isNull()
    accepted = (named & F.col("has_lines") & F.col("columns_ok") &
                (F.col("n_blank_lines") == 0) & (F.col("n_ragged_lines") == 0))
    unfit = F.coalesce(_by_report(lambda r: F.col(f"unfit_{r.target_table}")), F.lit(0))
    ymin = _by_report(lambda r: F.col(f"ymin_{r.target_table}"))
    ymax = _by_report(lambda r: F.col(f"ymax_{r.target_table}"))
    in_year = (F.col("n_data_lines") == 0) | (
        (ymin == F.col("data_year")) & (ymax == F.col("data_year")))
    misshapen = F.coalesce(_by_report(lambda r: F.col(f"misshapen_{r.target_table}")),
                           F.lit(0))
    return (files.withColumn("accepted", accepted)
                 .withColumn("positional_ok", named & (misshapen == 0))
                 .withColumn("snapshot_eligible", named & (unfit == 0) & in_year))


def load_reason(summary: DataFrame) -> Column:
    """First reason a file cannot be appended: the name check, then the content checks."""
    return (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
             .when(~F.col("has_lines"), F.lit("empty_file"))
             .when(~F.col("columns_ok"), F.lit("unexpected_columns"))
             .when((F.col("n_blank_lines") > 0) | (F.col("n_ragged_lines") > 0),
                   F.lit("bad_lines")))


def bind_by_header(lines: DataFrame, files: DataFrame, report: FileReport,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of ``files`` bound by each file's own header to the report's columns.

    ``files`` holds one row per file with ``header_names``; an absent header name gives
    NULL and an empty field the empty string. The file table is small next to the lines,
    so the planner broadcasts it when it fits and shuffles both sides when it does not.
    """
    positions = [F.array_position("header_names", h).alias(f"pos_{i}")
                 for i, h in enumerate(report.headers)]
    pos = files.select("file_path", *keep, *positions)
    data = lines.where(F.col("line_no") >= 2).select(
        "file_path", "line_no", F.split("line", ",", -1).alias("fields"))
    joined = data.join(pos, "file_path")
    out = [F.when(F.col(f"pos_{i}") > 0, F.try_element_at("fields", F.col(f"pos_{i}").cast("int")))
           .alias(name) for i, name in enumerate(report.columns)]
    return joined.select("file_path", *keep, "line_no", *out)


def bind_by_position(lines: DataFrame, files: DataFrame, report: FileReport,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of ``files`` bound by position to the report's snake_case columns;
    the header is skipped unread and an empty field is NULL."""
    data = lines.where(F.col("line_no") >= 2).select(
        "file_path", "line_no", F.split("line", ",", -1).alias("fields"))
    joined = data.join(files.select("file_path", *keep), "file_path")
    out = [F.nullif(F.get("fields", i), F.lit("")).alias(name)
           for i, name in enumerate(report.columns)]
    return joined.select("file_path", *keep, "line_no", *out)


def lines_of_files(lines: DataFrame, files: DataFrame, reports,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of ``files`` (any report) split into fields, with each file's header
    positions for every report in ``reports`` resolved once per file.

    One join serves every report: ``bound_columns`` then picks one report's columns.
    """
    positions = [F.when(F.col("report_name") == r.report_name,
                        F.array_position("header_names", h)).alias(f"pos_{r.target_table}_{i}")
                 for r in reports for i, h in enumerate(r.headers)]
    per_file = files.select("file_path", "report_name", *keep, *positions)
    data = lines.where(F.col("line_no") >= 2).select(
        "file_path", "line_no", F.split("line", ",", -1).alias("fields"))
    return data.join(per_file, "file_path")


def bound_columns(joined: DataFrame, report: FileReport, keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines of ``report``'s files from ``lines_of_files``, bound by header name."""
    out = []
    for i, name in enumerate(report.columns):
        pos = F.col(f"pos_{report.target_table}_{i}")
        out.append(F.when(pos > 0, F.try_element_at("fields", pos.cast("int"))).alias(name))
    return (joined.where(F.col("report_name") == report.report_name)
                  .select("file_path", *keep, "line_no", *out))
