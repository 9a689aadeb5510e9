"""Data-quality checks as aggregations.

Each check is one pass over its table with map-side combining: the not-null check
computes all its counts in a single aggregate and unpivots the one-row result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, failures): rows whose value is NULL; an empty string is not NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """(value, n_records) for each non-NULL value outside ``values``, compared exactly."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values))
              .groupBy(c.alias("value"))
              .agg(F.count(F.lit(1)).alias("n_records")))


def freshness_status(age_seconds, warn_after_s: int, error_after_s: int):
    return (F.when(age_seconds.isNull(), F.lit("error"))
             .when(age_seconds <= warn_after_s, F.lit("pass"))
             .when(age_seconds <= error_after_s, F.lit("warn"))
             .otherwise(F.lit("error")))


def check_freshness(df: DataFrame, loaded_at: str, warn_after_s: int, error_after_s: int,
                    as_of: dt.datetime) -> DataFrame:
    """(max_loaded_at, age_seconds, status): the age must exceed a threshold to warn or fail.

    An empty table, or one without any non-NULL stamp, is an error.
    """
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = (F.unix_seconds(F.lit(as_of).cast("timestamp")) -
           F.unix_seconds(F.col("max_loaded_at"))).cast("bigint")
    return (newest.withColumn("age_seconds", age)
                  .withColumn("status", freshness_status(F.col("age_seconds"),
                                                         warn_after_s, error_after_s)))


def check_unique_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Grain values (NULLs grouping together) held by more than one row, with their count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))
              .where(F.col("n_records") > 1))


def row_count(df: DataFrame) -> DataFrame:
    """(num_rows): the number of rows of any table."""
    return df.agg(F.count(F.lit(1)).alias("num_rows"))
