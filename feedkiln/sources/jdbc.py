"""Relational warehouse access over JDBC: load ledgers in, raw rows out.

The loaders keep their ledgers and raw tables on Parquet by default; these functions
let a team keep them in a relational warehouse instead. Reads are split on a numeric
column when one is given, so large tables are read by parallel tasks; appends go
through Spark's batched JDBC writer, one connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ledger(spark: SparkSession, url: str, table: str, unit_column: str,
                properties: dict | None = None) -> DataFrame:
    """Distinct load units (file names or run stamps) held by a warehouse table."""
    query = f"(SELECT DISTINCT {unit_column} FROM {table}) ledger"
    return spark.read.jdbc(url, query, properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int = 0, upper: int = 0,
               partitions: int = 1) -> DataFrame:
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000) -> None:
    """Bulk-append rows to a warehouse table, matching columns by name."""
    (df.write.mode("append").option("batchsize", batch_size)
       .jdbc(url, table, properties=properties or {}))
