"""Replace-by-year snapshot tables.

A snapshot table keeps, per event year, the rows of one refresh of a report. Loading a
file of year Y with refresh date R first deletes the year's rows with an older refresh
(rows with a NULL refresh date stay), then inserts the file's rows only if no refresh at
or after R remains. Newer replaces; equal or older changes nothing; other years are
untouched.

These functions mirror one scheduled load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkiln.functions.casts import text_to_year

NO_REFRESH = dt.date(1900, 1, 1)


def filter_event_year(df: DataFrame, date_col: str, year: int,
                      before: dt.date | None = None) -> DataFrame:
    """Rows whose text date falls in ``year``; with ``before``, only older refreshes."""
    cond = text_to_year(date_col) == year
    if before is not None:
        cond = cond & (F.col("refresh_date") < F.lit(before))
    return df.where(cond)


def max_refresh_for_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    """(latest_refresh_date) of one event year, 1900-01-01 when the year holds nothing."""
    return filter_event_year(df, date_col, year).agg(
        F.coalesce(F.max("refresh_date"), F.lit(NO_REFRESH)).alias("latest_refresh_date"))


def latest_refresh_by_year(df: DataFrame, date_col: str) -> DataFrame:
    """(event_year, latest_refresh_date, n_rows) for every event year of a table."""
    return df.groupBy(text_to_year(date_col).alias("event_year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("refresh_date").alias("latest_refresh_date"))


def _stale(date_col: str, year: int, refresh_date: dt.date) -> Column:
    return ((text_to_year(date_col) == year) & (F.col("refresh_date") < F.lit(refresh_date)))


def delete_stale_year(target: DataFrame, date_col: str, year: int,
                      refresh_date: dt.date) -> DataFrame:
    """The rows that remain after deleting ``year``'s rows refreshed before ``refresh_date``.
    Rows whose date or refresh date is NULL stay."""
    return target.where(~F.coalesce(_stale(date_col, year, refresh_date), F.lit(False)))


def gate_newer_refresh(incoming: DataFrame, latest: DataFrame,
                       refresh_date: dt.date) -> DataFrame:
    """All of ``incoming`` if ``refresh_date`` is after the one-row ``latest``, else nothing.

    ``latest`` is a one-row aggregate, used as a scalar subquery."""
    gate = latest.select(F.max("latest_refresh_date")).scalar()
    return incoming.where(F.lit(refresh_date) > gate)


def replace_year_snapshot(target: DataFrame, incoming: DataFrame, date_col: str, year: int,
                          refresh_date: dt.date, source_path: str,
                          loaded_at: dt.datetime) -> DataFrame:
    """One scheduled load of a file of ``year`` into a snapshot table (whole new state).

    ``incoming`` holds the file's rows without lineage; lineage columns are added here.
    """
    kept = delete_stale_year(target, date_col, year, refresh_date)
    latest = max_refresh_for_year(kept, date_col, year)
    gated = gate_newer_refresh(incoming, latest, refresh_date).select(
        *incoming.columns,
        F.lit(loaded_at).cast("timestamp").alias("etl_loaded_at"),
        F.lit(source_path).alias("source_csv"),
        F.lit(refresh_date).alias("refresh_date"))
    return kept.unionByName(gated, allowMissingColumns=True)
