"""Benchmark items inside training documents, found by greedy string tiling.

Runs of five words that a document shares with an item are seeds, or of all words of a
shorter item. Seeds in a row form
matches, found by their rolling hashes; the longest match becomes a tile and its words are
used up in both texts, again and again. Tiles may stand in any order, so reordered passages
count as well. An item is contaminated by documents whose tiles cover most of its words.

A common phrase may stand in many items and many documents. Documents are therefore sought by
each item's rarest seeds first, so many that tiles over most of the item must use one of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.llm.storage import Stash
from feedkiln.llm.texts import ALPHANUMERIC, Words, add_text_columns, shingles

SEED_WORDS = 5
#: Share of an item's words that tiles must cover.
LEAST_COVERAGE = 0.8
#: Bits of the filter that tells most other word runs of a document apart from seeds. Its
#: size is fixed; a larger benchmark lets more runs pass, and the join decides.
FILTER_BITS = 1 << 24

LONGS = T.ArrayType(T.LongType())


def _runs(text: bytes, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of five words and of the ``short`` lengths."""
    words = Words(text, ALPHANUMERIC).hashes()
    # A text of fewer than five words is a run of its own length already.
    runs = [shingles(words, SEED_WORDS), *[shingles(words, n) for n in short if n < len(words)]]
    return np.concatenate([np.arange(len(r)) for r in runs]), np.concatenate(runs)


def _item_seeds(items: DataFrame) -> DataFrame:
    """(item_id, n_words, at, seed) for every run of five words, or a shorter item's only one."""
    def compute(texts: list[bytes]) -> list:
        words = [Words(t, ALPHANUMERIC).hashes() for t in texts]
        return [[len(w) for w in words], [shingles(w, SEED_WORDS).view(np.int64) for w in words]]

    found = add_text_columns(items, "text", ["item_id"], lambda: compute,
                             [T.StructField("n_words", T.LongType()), T.StructField("seeds", LONGS)])
    return found.select("item_id", "n_words", F.posexplode("seeds").alias("at", "seed"))


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit table in which the bits of all seeds are set."""
    bit = F.pmod("seed", F.lit(FILTER_BITS))
    words = (seeds.groupBy(F.floor(bit / 32).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(seed, {FILTER_BITS}) % 32 as int))")).alias("bits"))
             .toPandas())
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[words.word] = words.bits
    return table


def tile_coverage(at: np.ndarray, position: np.ndarray, n_words: int) -> float:
    """The share of an item's words covered by tiles.

    Seed number i says that the five words from ``at[i]`` of the item stand from
    ``position[i]`` of the document.
    """
    order = np.lexsort((at, position - at))
    at, position = at[order], position[order]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(position) != 1)) + 1
    starts, ends = np.r_[0, breaks], np.r_[breaks, len(at)]
    size = min(SEED_WORDS, n_words)
    matches = [(-(e - s + size - 1), int(at[s]), int(position[s])) for s, e in zip(starts, ends, strict=True)]
    heapq.heapify(matches)
    used_item, used_text = set(), set()
    while matches:
        length, a, p = heapq.heappop(matches)
        free = [a + i not in used_item and p + i not in used_text for i in range(-length)]
        if all(free):
            used_item.update(range(a, a - length))
            used_text.update(range(p, p - length))
            continue
        edges = np.flatnonzero(np.diff([0, *free, 0]))
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            if end - start >= size:
                heapq.heappush(matches, (int(start - end), a + int(start), p + int(start)))
    return len(used_item) / n_words


def _rare_seeds(seeds: DataFrame, hits: DataFrame, least_coverage: float) -> DataFrame:
    """The rarest seeds of every item: whatever covers enough of it holds at least one.

    Tiles have five words or more, so they use at least one seed for five covered words. Of an
    item's seeds, one less than that number may be left out.
    """
    item = Window.partitionBy("item_id", "n_words")
    used = F.greatest(F.lit(1), F.ceil(F.col("n_words") * least_coverage / SEED_WORDS - 1e-9))
    return (seeds.join(hits.groupBy("seed").agg(F.count("*").alias("places")), "seed", "left")
            .withColumn("rank", F.row_number().over(item.orderBy(F.coalesce("places", F.lit(0)), "seed", "at")))
            .withColumn("all", F.count("*").over(item))
            .where(F.col("rank") <= F.col("all") - used + 1)
            .select("seed", "item_id", "n_words").distinct())


def contaminated_documents(docs: DataFrame, items: DataFrame,
                           least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) for each benchmark item that a document gives away.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters and digits and of
    everything beyond ASCII; case and punctuation do not matter. An item of fewer than five
    words must stand in one piece; a single word only matches documents that consist of it,
    as it says nothing inside a longer text. Null and empty texts match nothing.
    Rows that repeat a document or an item give one result row.
    """
    seeds = _item_seeds(items.where("item_id is not null").dropDuplicates(["item_id", "text"]))
    table = _seed_filter(seeds)
    short = [r["n_words"] for r in seeds.where(F.col("n_words").between(2, SEED_WORDS - 1))
             .select("n_words").distinct().collect()]

    def compute(texts: list[bytes]) -> list:
        found = []
        for text in texts:
            positions, runs = _runs(text, short)
            bits = (runs % np.uint64(FILTER_BITS)).astype(np.int64)
            at = np.flatnonzero(table[bits >> 5] >> (bits & 31).astype(np.uint32) & 1)
            found.append((positions[at], runs[at].view(np.int64)))
        return [[a for a, _ in found], [r for _, r in found]]

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("doc_id is not null")
    hits = (add_text_columns(rows, "text", ["doc_id", "text_hash"], lambda: compute,
                             [T.StructField("positions", LONGS), T.StructField("runs", LONGS)])
            .select("doc_id", "text_hash", F.explode(F.arrays_zip("positions", "runs")).alias("hit"))
            .select("doc_id", "text_hash", F.col("hit.positions").alias("position"), F.col("hit.runs").alias("seed")))
    stash = Stash(docs.sparkSession, "benchmark-leaks")
    hits, seeds = stash.keep(hits), stash.keep(seeds)
    met = (hits.join(_rare_seeds(seeds, hits, least_coverage), "seed")
           .select("doc_id", "text_hash", "item_id", "n_words").distinct())
    pairs = (met.join(seeds, ["item_id", "n_words"]).join(hits, ["doc_id", "text_hash", "seed"])
             .groupBy("doc_id", "text_hash", "item_id", "n_words")
             .agg(F.collect_set(F.struct("at", "position")).alias("seeds"))
             .where(F.size("seeds") * SEED_WORDS >= F.col("n_words") * least_coverage)
             .select("doc_id", "item_id", "n_words", F.col("seeds.at").alias("at"),
                     F.col("seeds.position").alias("position")))

    def tile(batches):
        for batch in batches:
            covered = [tile_coverage(np.asarray(a), np.asarray(p), n) for a, p, n in zip(
                batch.column("at").to_pylist(), batch.column("position").to_pylist(),
                batch.column("n_words").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(covered, pa.float64())],
                                             names=["doc_id", "item_id", "coverage"])

    schema = T.StructType([*pairs.schema.fields[:2], T.StructField("coverage", T.DoubleType())])
    return (pairs.mapInArrow(tile, schema).where(F.col("coverage") >= least_coverage)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage")))
