"""Latest version of each key in an append-only, restated table.

Every run of a report restates history, so a raw table holds one row per key and run.
``latest_per_key`` keeps the newest row of each key. It is a ``row_number() == 1``
window, which Spark plans as a partial top-1 (``WindowGroupLimit``) before the
shuffle and a final one after it, so only one row per key and map task crosses the
network however many runs restated it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(version: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Newest first: a NULL version ranks above every stamp, then ties by ``tiebreak``."""
    return [F.col(version).desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in tiebreak]


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` (NULL keys group together): the row with the newest version."""
    w = Window.partitionBy(*keys).orderBy(*version_order(version, tiebreak))
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))
