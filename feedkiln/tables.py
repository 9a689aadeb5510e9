"""Access to the input tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<dir>/<name>.parquet``). Readers
return lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedkiln.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))
