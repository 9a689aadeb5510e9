"""Parsing of affiliate report file names: ``YYYY-<prefix>-<suffix>-YYYY-MM-DD.csv``.

The checks run in a fixed order and the first failure names the reject reason:
suffix, part_count, not_integer, unknown_report, invalid_date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedkiln.registry import FILE_REPORTS

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def is_csv_name(name: Column) -> Column:
    return name.endswith(".csv")


def parse_report_filename(name: Column | str) -> Column:
    """Struct of data_year, report_name, target_table, refresh_date and reject_reason."""
    name = F.col(name) if isinstance(name, str) else name
    stem = F.regexp_replace(name, r"\.csv\z", "")
    parts = F.split(stem, "-", -1)
    part = [F.get(parts, i) for i in range(6)]
    ints_ok = F.lit(True)
    for i in (0, 3, 4, 5):
        ints_ok = ints_ok & part[i].rlike(SIGNED_DIGITS)
    report = F.concat_ws("-", part[1], part[2])
    targets = F.create_map(*[x for r in FILE_REPORTS.values()
                             for x in (F.lit(r.report_name), F.lit(r.target_table))])
    target = F.element_at(targets, report)
    y, m, d = (part[i].try_cast("int") for i in (3, 4, 5))
    in_range = (y.between(1, 9999) & m.between(1, 12) & d.between(1, 31))
    refresh = F.when(in_range, F.try_to_date(
        F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd"))
    reason = (F.when(~is_csv_name(name), F.lit("suffix"))
              .when(F.size(parts) != 6, F.lit("part_count"))
              .when(~ints_ok, F.lit("not_integer"))
              .when(target.isNull(), F.lit("unknown_report"))
              .when(refresh.isNull(), F.lit("invalid_date")))
    ok = reason.isNull()
    return F.struct(
        F.when(ok, part[0].try_cast("int")).alias("data_year"),
        F.when(ok, report).alias("report_name"),
        F.when(ok, target).alias("target_table"),
        F.when(ok, refresh).alias("refresh_date"),
        reason.alias("reject_reason"),
    )
