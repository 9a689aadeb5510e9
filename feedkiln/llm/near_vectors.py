"""Near-duplicate vectors by quantised tile products.

Vectors are rounded to 8-bit integers. Products of whole tiles of them, together with what
each vector lost by rounding, bound every cosine from above; only pairs that may reach the
threshold are computed again in double precision. Tiles come from random hyperplanes: in
each of several tables, vectors on the same side of all its planes meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkiln.llm.storage import Stash, connected_components

#: Vectors per side of a tile, and how many a bucket should hold on average.
TILE = 2048
BUCKET = 1024
#: Chance to miss a pair that lies exactly at the threshold; closer pairs are missed less.
MISS = 0.001


def _tables(distinct: int, threshold: float) -> tuple[int, int]:
    """(tables, planes per table) for so many vectors: more vectors need finer buckets."""
    planes = max(0, math.ceil(math.log2(max(1, distinct) / BUCKET)))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return (1, 0) if not planes else (math.ceil(math.log(MISS) / math.log(1 - together)), planes)


def _buckets(tables: int, planes: int):
    """Adds to each vector the number of its bucket in every table."""
    def run(batches):
        sides: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column("vector")
            numbers = []
            for vector in vectors:
                v = np.asarray(vector.as_py())
                if len(v) not in sides:
                    sides[len(v)] = np.random.default_rng(len(v)).normal(size=(tables * planes, len(v)))
                above = (sides[len(v)] @ (v / np.abs(v).max()) > 0).reshape(tables, planes)
                numbers.append(above @ (1 << np.arange(planes)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(numbers, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "buckets"])
    return run


def _tile_links(threshold: float):
    """Links within one tile: their number per vector, and edges that connect the linked."""
    def run(table: pa.Table) -> pa.Table:
        own = table.column("table")[0].as_py()
        ids, copies, side = (table.column(c).to_numpy() for c in ("id", "copies", "side"))
        full = np.stack(table.column("vector").to_numpy()).astype(np.float64)
        full /= np.abs(full).max(1, keepdims=True)
        full /= np.sqrt((full ** 2).sum(1, keepdims=True))
        buckets = np.stack(table.column("buckets").to_numpy())
        scale = np.abs(full).max(1, keepdims=True) / 127
        rounded = np.rint(full / scale)
        lost = np.sqrt(((full - rounded * scale) ** 2).sum(1))
        # Sums of 8-bit products are exact in single precision up to 1,040 dimensions.
        small = rounded.astype(np.float32 if full.shape[1] <= 1040 else np.float64)
        scale = scale[:, 0]
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        found = []
        for start in range(0, len(left), 256):
            rows = left[start:start + 256]
            # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'| for rounded u', v'.
            bound = (small[rows] @ small[right].T) * scale[rows, None] * scale[right]
            bound += lost[rows, None] + (1 + lost[rows, None]) * lost[right] + 1e-6
            i, j = np.nonzero(bound >= threshold)
            i, j = rows[i], right[j]
            i, j = (x[(side[i] != side[j]) | (i < j)] for x in (i, j))
            for part in range(0, len(i), 100_000):
                a, b = i[part:part + 100_000], j[part:part + 100_000]
                linked = (full[a] * full[b]).sum(1) >= threshold
                # A pair counts in the first table that brings it together.
                linked &= ~(buckets[a, :own] == buckets[b, :own]).any(1)
                found.append((a[linked], b[linked]))
        a, b = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, int) for k in (0, 1))
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        least = np.arange(len(ids))
        while True:
            before = least.copy()
            np.minimum.at(least, a, least[b])
            np.minimum.at(least, b, least[a])
            if (before == least).all():
                break
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "other": ids[least[some]], "links": links[some]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, exact: bool = False) -> DataFrame:
    """Links and components of vectors whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Columns of the
    result: ``vec_id``, ``n_links`` (other rows linked directly, copies included),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (whether it is this one). One
    row comes out per row. Vectors that are null, empty, zero or hold null, NaN or infinite
    components are linked with nothing, as are those without vec_id. Only vectors of equal
    length can be linked. With ``exact`` all tiles are compared, which takes time with the
    square of the number of vectors; otherwise a pair just at the threshold is missed with a
    chance of ``MISS``.
    """
    spark = vectors.sparkSession
    stash = Stash(spark, "near-vectors")
    usable = F.expr("""vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0)
        and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))""")
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.withColumn("id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    # Copies of a vector are compared once and counted as often as they occur.
    distinct = stash.keep(rows.where("id is not null").groupBy("id", "vector")
                          .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least")))
    tables, planes = (1, 0) if exact else _tables(distinct.count(), threshold)
    placed = stash.keep(distinct.select("id", "copies", "vector").mapInArrow(
        _buckets(tables, planes), "id long, copies long, vector array<double>, buckets array<long>"))
    cells = (placed.select("id", "copies", "vector", "buckets", F.size("vector").alias("length"),
                           F.posexplode("buckets").alias("table", "bucket")))
    cell = ["length", "table", "bucket"]
    sizes = (placed.select(F.size("vector").alias("length"), F.posexplode("buckets").alias("table", "bucket"))
             .groupBy(*cell).agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / TILE).cast("int")).drop("n"))
    # A large bucket is dealt over all pairs of its blocks; side 2 stands on both sides.
    dealt = (cells.join(sizes, cell)
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("across", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("side", F.expr("case when block = across then 2 when block < across then 0 else 1 end"))
             .withColumn("row", F.least("block", "across")).withColumn("column", F.greatest("block", "across")))
    diagonal = F.col("row") == F.col("column")
    found = stash.keep(dealt.where(diagonal | (F.col("side") != 2))
                       .groupBy(*cell, "row", "column")
                       .applyInArrow(_tile_links(threshold), "id long, other long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "other"), stash).withColumnRenamed("id", "member")
    joined = distinct.join(components, distinct.id == components.member, "left").select(
        "id", "copies", "least", F.coalesce("component", "id").alias("component"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    known = (joined.join(least, "component").join(links, "id", "left")
             .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    return (rows.drop("vector").join(known, "id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
