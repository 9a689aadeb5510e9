"""Parquet folders whose files are dealt by key, so that reading them needs no shuffle.

Spark knows the buckets of a table only through its catalog. Both functions therefore name
the folder there for the moment and drop the name again; the files stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(rows: DataFrame, path: str, keys: Sequence[str], buckets: int) -> None:
    """Write ``rows`` to a new folder, in ``buckets`` parts by ``keys``."""
    name = f"bucketed_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")


def read_bucketed(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                  buckets: int) -> DataFrame:
    """Read what ``write_bucketed`` wrote with the same keys and number of buckets."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    by = ", ".join(f"`{k}`" for k in keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
