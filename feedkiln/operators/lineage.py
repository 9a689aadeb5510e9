"""Lineage columns and shape steps shared by the loaders and the landing job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkiln.functions.stamps import stamp_to_ts


def stamp_file_lineage(rows: DataFrame, loaded_at: dt.datetime,
                       file_name: str = "file_name") -> DataFrame:
    """Add the append loader's lineage: one load time per run, the source file's name and
    its refresh date (the rows carry ``refresh_date`` from the parsed file name)."""
    return (rows.withColumn("wh_loaded_at", F.lit(loaded_at).cast("timestamp"))
                .withColumn("source_csv", F.col(file_name)))


def stamp_run_lineage(rows: DataFrame, loaded_at: dt.datetime,
                      stamp: str = "run_ts") -> DataFrame:
    """Add ``s3_run_ts`` from the 14-digit run stamp (UTC) and one ``wh_loaded_at`` per
    load, replacing any such columns the rows already had."""
    return (rows.withColumn("s3_run_ts", stamp_to_ts(stamp))
                .withColumn("wh_loaded_at", F.lit(loaded_at).cast("timestamp")))


def tag_and_order_columns(rows: DataFrame, key_column: str, key: str | None = None) -> DataFrame:
    """Tag rows with the request key (unless already present) and order columns by name."""
    if key is not None:
        rows = rows.withColumn(key_column, F.lit(key))
    return rows.select(*sorted(rows.columns))


def union_reports(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates and filling gaps with NULLs.

    Union once per schema (per report or per run), not once per key."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
