"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, source: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet table at ``source``, oldest files first.

    The table may be a single file or a folder of part files, to which more may be added.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take single files only by pattern; a name in braces matches just itself.
    folder, name = os.path.split(source.rstrip("/"))
    return reader.parquet(f"{folder}/{{{name}}}")


def start(stream: DataFrame, batch_fn, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start the stream through ``batch_fn``: with ``every`` (e.g. "5 minutes") it keeps
    running on that interval; without, it processes what is available now and stops."""
    writer = (stream.writeStream.foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def overwrite_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

    Rows are clustered by the partition columns first, so each partition is written by
    few tasks as few files instead of every task writing a small file into every one.
    Adaptive execution splits partitions that are too large for one task.
    """
    (df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)


def child(root: str, name: str) -> str:
    return os.path.join(root, name)
