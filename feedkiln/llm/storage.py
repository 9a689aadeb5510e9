"""Intermediate tables in the cluster's shared folder, and connected components over them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkiln.session import new_work_dir


class Stash:
    """Writes tables to a fresh shared folder and reads them back.

    What follows then survives lost executors without repeating the work before, and
    Spark plans it with the true sizes.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self.count = spark, new_work_dir(spark, label), 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = os.path.join(self.root, str(self.count))
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def connected_components(edges: DataFrame, stash: Stash) -> DataFrame:
    """(id, component) for every id that occurs in an edge between different ids.

    ``edges`` has two columns of ids; ``component`` is the smallest id reachable. Large
    and small stars alternate: every id hands its neighbours its smallest neighbour, until
    each id has one edge, to an id that has none but such edges. Each pass joins the edges
    with one row per id, which Spark splits where an id has very many neighbours.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = stash.keep(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                       .where("high <> low").distinct())
    while True:
        ends = links.selectExpr("high as id", "1 as up", "0 as down").union(
            links.selectExpr("low", "0", "1"))
        unsettled = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if unsettled.where("up > 1 or up = 1 and down = 1").isEmpty():
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        both = links.select(F.col("high").alias("id"), F.col("low").alias("other")).union(
            links.select("low", "high"))
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        large = (both.where("other > id").join(least, "id")
                 .select(F.col("other").alias("high"), F.least("least", "id").alias("low"))
                 .distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(smallest, "high").where("low <> least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = stash.keep(small.union(smallest).distinct())
