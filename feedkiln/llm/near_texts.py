"""Near-duplicate texts by fast similarity sketching.

A sketch has a fixed number of coordinates. In each round every shingle of a text is thrown
into one random coordinate, which keeps the smallest value of the first round that reaches
it; the last rounds give each coordinate a value from all shingles, so none stays empty.
Two sketches agree in a share of coordinates close to the similarity of the shingle sets.
Texts that agree in all coordinates of a band become candidates, and full shingle sets
decide which of them are linked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.llm.storage import Stash, connected_components
from feedkiln.llm.texts import Words, add_text_columns, mix, shingles

#: A pair at the threshold is missed with this probability.
MISSED = 0.0001
#: The least probability that a pair at the threshold agrees in one band. Lower values make
#: longer bands, which keep texts that are only half alike apart, and more of them.
BAND_SHARE = 1 / 6
#: Longer bands would need more coordinates than they save comparisons.
MOST_ROWS = 8

#: Texts are compared in blocks of about this many shingles, which bounds a task's memory.
BLOCK_SHINGLES = 400_000
#: Small groups share a task up to about this many shingles.
PACK_SHINGLES = 50_000
#: Members of a large group that are compared with all others first.
PIVOTS = 16


def band_shape(percent: int) -> tuple[int, int]:
    """(bands, coordinates in each) that find pairs of this similarity or more.

    At 85 % these are 29 bands of 8: texts that are half alike meet with a chance of 11 %.
    """
    alike = min(percent, 99) / 100
    rows = min(MOST_ROWS, max(1, math.floor(math.log(BAND_SHARE) / math.log(alike))))
    return math.ceil(math.log(MISSED) / math.log1p(-alike ** rows)), rows


def sketch(elements: np.ndarray, coordinates: int) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes."""
    filled = np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    # So many throws reach every coordinate in most cases.
    enough = math.ceil((math.log(coordinates) + 2) * coordinates / len(elements))
    while done < coordinates:
        rounds = np.arange(done, min(coordinates, done + enough), dtype=np.uint64)[:, None]
        thrown = mix(elements + (rounds + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
        at = (thrown >> np.uint64(32)) % np.uint64(coordinates)
        values = (thrown & np.uint64(0xFFFFFFFF)) | rounds << np.uint64(32)
        np.minimum.at(filled, at.ravel().astype(np.int64), values.ravel())
        if filled.max() != np.iinfo(np.uint64).max:
            return filled
        done += len(rounds)
    empty = np.flatnonzero(filled == np.iinfo(np.uint64).max).astype(np.uint64)
    for at, seed in zip(empty, mix(~empty), strict=True):
        filled[at] = mix(elements + seed).min()
    return filled


def band_keys(elements: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of the sketch of a non-empty set."""
    coordinates = sketch(elements, bands * rows).reshape(bands, rows)
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for row in range(rows):
        total = mix(total + coordinates[:, row])
    return total.view(np.int64)


def _shingle_set(text: bytes, size: int) -> np.ndarray:
    return np.unique(shingles(Words(text).hashes(), size))


def _set_id(elements: np.ndarray) -> int:
    """A fingerprint of a set: texts with the same shingles share it."""
    return int(mix(mix(elements).sum(keepdims=True) + np.uint64(len(elements)))[0].view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays).view(np.int64))


LONGS = T.ArrayType(T.LongType())


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) of every row; empty texts have no bands."""
    shape = band_shape(percent)

    def compute(texts: list[bytes]) -> list:
        sets = [_shingle_set(t, size) for t in texts]
        bands = [band_keys(s, *shape) if len(s) else s.view(np.int64) for s in sets]
        return [[len(s) for s in sets], [_set_id(s) for s in sets], _lists(bands)]

    return add_text_columns(docs, "text", ["doc_id"], lambda: compute,
                            [T.StructField("n_shingles", T.LongType()),
                             T.StructField("set_id", T.LongType()),
                             T.StructField("bands", LONGS)])


def _with_shingles(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``members`` (set_id, doc_id, ...) with the full shingle sets of their texts."""
    wanted = members.withColumnRenamed("doc_id", "member_doc")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("member_doc"))

    def compute(texts: list[bytes]) -> list:
        sets = [_shingle_set(t, size) for t in texts]
        return [[_set_id(s) for s in sets], _lists(sets)]

    keep = [c for c in members.columns if c != "doc_id"]
    # A doc_id may stand on rows with different texts: keep the text that was sketched.
    return (add_text_columns(texts, "text", keep, lambda: compute,
                             [T.StructField("own_set", T.LongType()), T.StructField("shingles", LONGS)])
            .where("own_set = set_id").drop("own_set").dropDuplicates(["set_id"]))


def _compare(percent: int):
    """A function that links the left texts of one cell with its right ones, per group."""
    def link(table: pa.Table) -> pa.Table:
        group, ids, is_left = (table.column(c).to_numpy() for c in ("group_id", "set_id", "is_left"))
        lists = table.column("shingles").combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        edges = []
        for rows in np.split(np.argsort(group, kind="stable"),
                             np.flatnonzero(np.diff(np.sort(group))) + 1):
            # Where a text stands on both sides, one row serves for both.
            sizes = offsets[rows + 1] - offsets[rows]
            codes = np.unique(np.concatenate([values[offsets[r]:offsets[r + 1]] for r in rows]),
                              return_inverse=True)[1]
            starts = np.cumsum(sizes) - sizes
            joined = np.arange(len(rows))
            marked = np.zeros(codes.max() + 1, bool)
            for i in np.flatnonzero(is_left[rows]):
                if (joined == joined[i]).all():
                    continue  # all others are known to be in one component with it
                own = codes[starts[i]:starts[i] + sizes[i]]
                marked[own] = True
                common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
                marked[own] = False
                linked = 100 * common >= percent * (sizes + sizes[i] - common)
                for part in np.unique(joined[linked & (joined != joined[i])]):
                    other = np.flatnonzero(linked & (joined == part))[0]
                    edges.append((ids[rows[i]], ids[rows[other]]))
                    joined[joined == part] = joined[i]
        a, b = zip(*edges, strict=True) if edges else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _links(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Links between left and right texts of the same group, enough to connect them.

    Each large group is dealt over cells of bounded size, every left block against every
    right block; many small groups share a cell.
    """
    def blocks(texts: DataFrame, name: str) -> DataFrame:
        return texts.groupBy("group_id").agg(
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(name))

    counts = blocks(left, "left_blocks").join(blocks(right, "right_blocks"), "group_id")

    def dealt(texts: DataFrame, own: str, other: str, is_left: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("set_id"), F.col(own)).cast("int")
        cells = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        rows = texts.join(counts, "group_id").withColumn("across", cells)
        pair = [block, F.col("across")] if is_left else [F.col("across"), block]
        return rows.select("group_id", "set_id", "shingles", F.lit(is_left).alias("is_left"),
                           *[c.alias(n) for c, n in zip(pair, ("row", "column"), strict=True)])

    both = dealt(left, "left_blocks", "right_blocks", True).union(
        dealt(right, "right_blocks", "left_blocks", False))
    return both.groupBy("group_id", "row", "column").applyInArrow(_compare(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every document.

    Texts are cut into words at ASCII white space, A-Z lower-cased; a text's set holds its
    distinct shingles of ``shingle_size`` words, or all its words as one if it has fewer.
    Texts are linked if 100 * intersection >= ``percent`` * union of their sets.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable by
    links) and ``kept`` (whether the document is that one). Null, empty and blank texts are
    linked with nothing. A row without doc_id forms its own component and is kept. Every row
    gives one row; rows that repeat a doc_id are kept or dropped together.
    """
    stash = Stash(docs.sparkSession, "near-texts")
    sketches = stash.keep(_sketches(docs, shingle_size, percent))
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("text"))
    buckets = sets.select("set_id", F.explode("text.bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = buckets.join(hubs, "band").where("set_id <> hub").select("hub", "set_id")
    groups = connected_components(candidates, stash)
    members = (sets.join(groups, sets.set_id == groups.id)
               .select("set_id", "text.doc_id", "text.n_shingles", F.col("component").alias("group_id")))
    texts = stash.keep(_with_shingles(docs, members, shingle_size))
    components = connected_components(_group_links(texts, buckets, percent, stash), stash)
    whole = (named.join(components, named.set_id == components.id, "left")
             .select("doc_id", F.coalesce("component", "set_id").alias("component")))
    least = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = whole.join(least, "component").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return (sketches.join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _group_links(texts: DataFrame, buckets: DataFrame, percent: int, stash: Stash) -> DataFrame:
    """Links that connect what is similar within each group of candidates.

    In groups beyond one block, some pivots are compared with all members first, which
    joins most copies. What is left are buckets whose texts lie in several components.
    There, whoever stands outside the bucket's largest component is compared with the whole
    bucket, so no link between components is lost while most pairs need no comparison.
    """
    sizes = texts.groupBy("group_id").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("members"))
    sized = texts.join(sizes, "group_id")
    small = sized.where(F.col("total") <= BLOCK_SHINGLES)
    links = small.groupBy(F.pmod(F.xxhash64("group_id"), _packs(texts))).applyInArrow(
        _compare_all(percent), "a long, b long")
    large = sized.where(F.col("total") > BLOCK_SHINGLES)
    if large.isEmpty():
        return links
    pivots = large.where(F.pmod(F.xxhash64("set_id", F.lit(1)), "members") < PIVOTS)
    first = stash.keep(_links(pivots, large, percent))
    parts = connected_components(first, stash)
    placed = large.join(parts, large.set_id == parts.id, "left").select(
        "set_id", F.coalesce("component", "set_id").alias("part"))
    met = placed.join(buckets, "set_id")
    shares = met.groupBy("band", "part").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("texts"))
    mixed = (shares.groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts"),
                                        F.sum("n").alias("n"), F.bit_xor("texts").alias("texts"))
             .where("parts > 1")
             # Of buckets that hold the same texts, one will do.
             .groupBy("n", "texts").agg(F.min(F.struct("band", "main")).alias("bucket")).select("bucket.*"))
    inside = stash.keep(met.join(mixed, "band").select(F.col("band").alias("group_id"), "set_id",
                                                       (F.col("part") != F.col("main")).alias("apart")))
    near = large.drop("group_id").join(inside, "set_id")
    return links.union(first).union(_links(near.where("apart"), near, percent))


def _packs(texts: DataFrame) -> Column:
    """Over how many cells the small groups are dealt."""
    total = texts.agg(F.sum("n_shingles")).first()[0] or 0
    return F.lit(max(1, -(-total // PACK_SHINGLES)))


def _compare_all(percent: int):
    link = _compare(percent)
    return lambda table: link(table.append_column("is_left", pa.array(np.ones(table.num_rows, bool))))
