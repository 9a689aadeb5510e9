"""Affiliate landing folders on storage: the listing and the text lines of their files.

``list_report_folders`` turns a root of per-account folders into the listing the loaders
take (file_path, folder, file_name, size_bytes, modified_at), and ``read_report_lines``
turns files into (file_path, line_no, line) rows, so the loaders run on real folders as
well as on tables. Files are read as UTF-8 text, one row per line, quoting ignored.

Line numbers are computed without sending a file through one task: Spark splits large
files into blocks, the lines of each block are counted, a running sum over the blocks of
each file gives each block's first line number, and each line adds its position within
its block. The per-block table has one row per block of input, so it is broadcast. Spark's listing leaves out empty files and names starting with ``_`` or
``.``; such entries are not reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _decoded(path):
    return F.url_decode(path)


def list_report_folders(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file in the account folders under ``root`` (contents not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length", "modificationTime"))
    path = _decoded(F.col("path"))
    return files.select(
        path.alias("file_path"),
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"))


def read_report_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """(file_path, line_no, line) of text files, 1-based line numbers per file.

    Row ids from ``monotonically_increasing_id`` are consecutive within a task, and the
    lines of a block are read consecutively by one task, so a line's position in its
    block is its id minus the block's first id. Only one row per block is aggregated and
    joined back, so the lines themselves are never shuffled.
    """
    text = spark.read.text(paths).select(
        _decoded(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    blocks = text.groupBy("file_path", "block").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    line_no = F.col("offset") + F.col("seq") - F.col("first_seq") + 1
    return (text.join(F.broadcast(starts.select("file_path", "block", "first_seq", "offset")),
                      ["file_path", "block"])
                .select("file_path", line_no.cast("int").alias("line_no"), "line"))
