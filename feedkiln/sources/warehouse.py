"""Warehouse tables on Parquet with a commit log.

Parquet folders have no transactions, so every append is a *load*: its rows are written
under ``<table>/load_id=<id>/`` and become visible only once the load's record is
written to the commit log ``_loads``. A load that crashes before its record is written
leaves an invisible folder, and rerunning it writes a new load; a load therefore counts
wholly or not at all. The commit log doubles as the ledger of what was loaded, so a
rerun can skip files or runs that are already in.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOAD_COLUMN = "load_id"
COMMITS = "_loads"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; a path that does not exist reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def new_load_id(loaded_at: dt.datetime) -> str:
    return f"{loaded_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:10]}"


class Warehouse:
    """A folder of append-only tables sharing one commit log."""

    def __init__(self, spark: SparkSession, root: str, ledger_schema: StructType):
        self.spark = spark
        self.root = root
        self.ledger_schema = StructType(
            list(ledger_schema.fields) + [StructField(LOAD_COLUMN, StringType())])

    def table_path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def declare(self, table: str, schema: StructType) -> None:
        """Give a table its columns, so that queries by path also work before it has rows."""
        (self.spark.createDataFrame([], schema).coalesce(1).write.mode("ignore")
         .parquet(os.path.join(self.table_path(table), f"{LOAD_COLUMN}=none")))

    def ledger(self) -> DataFrame:
        """Committed load records, one row per loaded unit (file or run)."""
        return read_or_empty(self.spark, os.path.join(self.root, COMMITS), self.ledger_schema)

    def read(self, table: str, schema: StructType, keep_load: bool = False) -> DataFrame:
        """Rows of committed loads only; ``load_id`` is a partition column, so the semi-join
        with the commit log prunes uncommitted folders."""
        full = StructType(list(schema.fields) + [StructField(LOAD_COLUMN, StringType())])
        data = read_or_empty(self.spark, self.table_path(table), full)
        committed = self.ledger().select(LOAD_COLUMN).distinct()
        rows = data.join(committed, LOAD_COLUMN, "left_semi")
        return rows if keep_load else rows.drop(LOAD_COLUMN)

    def append(self, rows: dict[str, DataFrame], records: DataFrame, load_id: str,
               partition_by: Sequence[str] = ()) -> None:
        """Write each table's rows, then the load's records: the records are the commit.

        Each load may be partitioned further, so that readers open only the folders they need.
        """
        for table, df in rows.items():
            (df.withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("append")
               .partitionBy(LOAD_COLUMN, *partition_by).parquet(self.table_path(table)))
        # One small file per load, so the commit record lands as a single object.
        (records.coalesce(1).withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("append")
                .parquet(os.path.join(self.root, COMMITS)))
