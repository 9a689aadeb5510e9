"""Publication of models as views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedkiln.operators.casting import ColumnSpec, column_sql


def staging_view(spark: SparkSession, name: str, path: str, keys: Sequence[str], version: str,
                 tiebreak: Sequence[str], spec: Sequence[ColumnSpec]) -> DataFrame:
    """Publish the newest row per ``keys`` of the Parquet table at ``path``, cast by ``spec``.

    The temporary view is defined by SQL text, which Spark resolves anew on every query of
    it, so rows appended to the raw table show without publishing again. (A view made from
    a DataFrame keeps the file list of its creation.) Rows rank as in ``latest_per_key``.
    """
    order = ", ".join([f"`{version}` DESC NULLS FIRST", *[f"`{c}` DESC NULLS LAST" for c in tiebreak]])
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW `{name}` AS
        SELECT {", ".join(map(column_sql, spec))}
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY {", ".join(f"`{k}`" for k in keys)} ORDER BY {order}) AS __rank
              FROM parquet.`{path.replace("`", "``")}`)
        WHERE __rank = 1""")
    return spark.table(name)
