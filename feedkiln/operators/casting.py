"""Projection of a declared column list with new names and strict types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedkiln.functions.casts import STRICT, strict_sql


@dataclass(frozen=True)
class ColumnSpec:
    """Output column ``name`` computed from raw column ``source`` with a strict ``kind``.

    ``kind`` is one of ``text`` (unchanged), ``int``, ``money`` (decimal(10,2)),
    ``date`` (YYYY-MM-DD), ``flag`` (0 or 1 as boolean) or ``keep`` (any non-text column, unchanged).
    """

    name: str
    source: str
    kind: str = "text"


def column_sql(c: ColumnSpec) -> str:
    """The select item of one declared column."""
    value = (strict_sql(c.source, c.kind) if c.kind in STRICT
             else f"CAST(`{c.source}` AS STRING)" if c.kind == "text" else f"`{c.source}`")
    return f"{value} AS `{c.name}`"


def cast_and_rename(df: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    return df.selectExpr(*map(column_sql, spec))
