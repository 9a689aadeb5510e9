"""Fixed phrases of a corpus, by counts from a weighted de Bruijn graph of its words.

From every word an edge of up to four words starts; it is shorter where a piece of text
ends, or where two words follow each other too rarely to be part of a phrase. Only these edges
are counted and sorted. The beginning of an edge is a node, and as
many edges run through it as the phrase has occurrences, those cut short by the end of a
piece included. So the counts of all shorter phrases follow from sums over neighbouring
edges. Nodes that a single edge runs through form a path with it and are kept as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkiln.llm.storage import Stash
from feedkiln.llm.texts import Words, byte_set, mix

LONGEST = 4
LEAST_COUNT = 30
#: A phrase is part of a longer one that has this share of its occurrences, in percent.
ABSORBED_PERCENT = 80
SCALE = 2_000_000
PER_LANGUAGE = 2000

#: Texts are cut into edges in slices of about this many bytes.
SLICE_BYTES = 2 << 20
#: Edges are written out in parts of this many, which bounds the working arrays.
PART = 1 << 17

#: Bits of the table that tells most rare pairs of words from frequent ones. Its size is fixed;
#: with more frequent pairs it lets more rare ones through, which costs time but changes nothing.
PAIR_BITS = 1 << 26

_ENDS = byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
_INSIDE = ~(_ENDS | np.isin(np.arange(256), list(b" \t")))
#: Words end with a zero byte, so that edges sort by their words; zeros in words become spaces.
_STORED = np.arange(256, dtype=np.uint8)
_STORED[0x41:0x5B] += 0x20
_STORED[[0, 32]] = 32, 0
_SHOWN = bytes(_STORED[i] if i in (0, 32) else i for i in range(256))


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings ``data[start:end]``, which may overlap."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


class _Text:
    """The words of a text, and which of them follow each other within a piece."""

    def __init__(self, text: bytes, lang: str):
        self.data, self.words = np.frombuffer(text, np.uint8), Words(text, _INSIDE)
        self.hashes = self.words.hashes()
        # A word's piece is the number of piece ends before it.
        piece = np.concatenate([[0], np.cumsum(_ENDS[self.data])])[self.words.starts]
        self.joined = piece[1:] == piece[:-1]
        self.pairs = mix(self.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[1:] + np.uint64(crc32(lang.encode())))


def _pairs(text: bytes, lang: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the different pairs of neighbouring words, and how often each occurs."""
    own = _Text(text, lang)
    pairs, times = np.unique(own.pairs[own.joined].view(np.int64), return_counts=True)
    yield pairs, times


def edges_of(text: bytes, lang: str, frequent: np.ndarray | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The different edges of a text and how often each occurs, in parts.

    ``frequent`` is a bit table of word pairs; edges end before all others.
    """
    own = _Text(text, lang)
    words, joined = own.words, own.joined
    n = len(words.starts)
    if not n:
        return
    if frequent is not None:
        bit = own.pairs % np.uint64(PAIR_BITS)
        joined = joined & (frequent[(bit >> np.uint64(5)).astype(np.int64)] >> (bit & np.uint64(31)).astype(np.uint32) & 1 > 0)
    run = np.concatenate([[0], np.cumsum(~joined)])
    size = np.minimum(LONGEST, np.searchsorted(run, run, side="right") - np.arange(n))
    code = size.astype(np.uint64)
    for i in range(LONGEST):
        more = np.flatnonzero(size > i)
        code[more] = mix(code[more] * np.uint64(0x9E3779B97F4A7C15) + own.hashes[more + i])
    _, first, times = np.unique(code, return_index=True, return_counts=True)
    # Words stand next to each other in the stored text, each with one byte behind it.
    lengths = words.ends - words.starts + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    stored = np.zeros(ends[-1], np.uint8)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    stored[inside] = _STORED[own.data[_INSIDE[own.data]]]
    for part in range(0, len(first), PART):
        at = first[part:part + PART]
        yield _gather(stored, starts[at], ends[at + size[at] - 1]), times[part:part + PART]


def _cut(docs: DataFrame, cut: Callable[[bytes, str], Iterator], kind: str) -> DataFrame:
    """(lang, item, n) of what ``cut`` finds in all texts; equal items may come in several rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}

        def found() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                # A line break ends a piece, so texts can be cut together.
                for items, times in cut(b"\n".join(texts), lang):
                    yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(times), int))),
                                                      pa.array(items), pa.array(times)], names=["lang", "item", "n"])
            waiting.clear()

        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                waiting.setdefault(lang, []).append(text.as_py())
                held += len(waiting[lang][-1])
                if held >= SLICE_BYTES:
                    yield from found()
                    held = 0
        yield from found()

    return (docs.where("text is not null")
            .select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
            .mapInArrow(run, f"lang string, item {kind}, n long"))


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bit table in which the pairs of words that occur ``least`` times are set."""
    bit = F.pmod("item", F.lit(PAIR_BITS))
    words = (_cut(docs, _pairs, "long").groupBy("item").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.floor(bit / 32).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(item, {PAIR_BITS}) % 32 as int))")).alias("bits"))
             .toPandas())
    table = np.zeros(PAIR_BITS // 32, np.uint32)
    table[words.word] = words.bits
    return table


def node_flows(edges: pa.Array, n: np.ndarray, least: int) -> Iterator[tuple[bytes, int, int, int]]:
    """Paths of sorted edges of one language: (words, shortest, longest, occurrences).

    A path stands for the beginnings of its words from ``shortest`` to ``longest`` words.
    Those that occur fewer than ``least`` times are left out, unless they begin or end the
    given edges, as others of them may stand elsewhere. All words together count as the
    occurrences of the phrase without words.
    """
    offsets = np.frombuffer(edges.buffers()[1], np.int32)[edges.offset:edges.offset + len(edges) + 1]
    text = bytes(edges.buffers()[2])[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0) + 1
    before = np.searchsorted(ends, offsets, side="right")
    size, before = np.diff(before), before[:-1]
    hashes = Words(text, ~byte_set((0, 0))).hashes()
    new = np.zeros(len(edges), bool)
    new[0] = True
    groups = [(np.zeros(1, int), n.sum(keepdims=True))]
    for k in range(1, LONGEST + 1):
        has = size >= k
        code = np.where(has, hashes[np.minimum(before + k - 1, len(hashes) - 1)], 0)
        new = new.copy()
        new[1:] |= code[1:] != code[:-1]
        starts = np.flatnonzero(new)
        total = np.add.reduceat(n, starts)
        # An edge that ended earlier has no beginning of this length.
        groups.append((starts[has[starts]], total[has[starts]]))
    yield b"", 0, 0, int(groups[0][1][0])
    longer: dict[int, tuple[int, int]] = {}
    for k in range(LONGEST, 0, -1):
        starts, total = groups[k]
        edge = np.flatnonzero((total >= least) | (starts == starts[:1]) | (starts == starts[-1:]))
        paths = {int(starts[i]): (int(total[i]), k) for i in edge}
        for start, (count, longest) in longer.items():
            # The longer phrase goes on as part of this path if nothing else runs through here.
            own = paths.get(start)
            if own and own[0] == count:
                paths[start] = (count, longest)
            else:
                yield text[offsets[start]:ends[before[start] + longest - 1]], k + 1, longest, count
        longer = paths
    for start, (count, longest) in longer.items():
        yield text[offsets[start]:ends[before[start] + longest - 1]], 1, longest, count


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, words, n) of phrases of up to four words that occur ``least`` times.

    The phrase without words counts all words of a language. Edges are dealt by ranges, so
    that even those with the same beginning spread over tasks.
    """
    frequent = frequent_pairs(docs, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.filter(pc.equal(batch.column(0), lang))
                rows += [(lang, words.translate(_SHOWN)[:-1].decode("utf-8", "replace"), shortest, longest, n)
                         for words, shortest, longest, n in node_flows(own.column(1), own.column(2).to_numpy(), least)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)] if rows else
                                             [pa.array([], t) for t in (pa.string(), pa.string(), *[pa.int64()] * 3)],
                                             names=["lang", "path", "shortest", "longest", "n"])

    edges = _cut(docs, lambda text, lang: edges_of(text, lang, frequent), "binary")
    paths = (edges.repartitionByRange("item").sortWithinPartitions("item")
             .mapInArrow(run, "lang string, path string, shortest long, longest long, n long"))
    return (paths.select("lang", "path", "n", F.explode(F.sequence("shortest", "longest")).alias("words"))
            .groupBy("lang", F.expr("substring_index(path, ' ', cast(words as int))").alias("phrase"),
                     F.col("words").cast("int").alias("words"))
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, absorbed_percent: int = ABSORBED_PERCENT,
                 per_language: int = PER_LANGUAGE) -> DataFrame:
    """The words that stand together most exclusively, per language.

    ``docs`` has ``text`` and ``lang``; null texts have no words and a null ``lang`` counts
    as ``und``. Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends,
    pieces into words at spaces and tabs. Phrases of two to four words that occur ``least``
    times are scored by their weakest cut into two parts: occurrences of the phrase over
    those of both parts together. A phrase that mostly stands inside a longer one, in
    ``absorbed_percent`` of its places or more, is left out.

    Columns: lang, rank (from 1), phrase, a (its occurrences), l and r (those of the parts),
    n (all words of the language) and score.
    """
    stash = Stash(docs.sparkSession, "phrases")
    counted = stash.keep(phrase_counts(docs, least))
    phrases = counted.where("words between 2 and 4").withColumn("word", F.split("phrase", " "))
    part = "array_join(slice(word, {}, {}), ' ')"
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), "word",
                          F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).selectExpr(
        "lang", "phrase", "a", "cut", f"{part.format('1', 'cut')} as left", f"{part.format('cut + 1', 'words')} as right")
    firsts, rests = (counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0]))
                     for side in ("left", "right"))
    # Decimals hold products beyond 64 bits; div drops the fraction.
    scored = (cuts.join(firsts, ["lang", "left"]).join(rests, ["lang", "right"])
              .withColumn("score", F.expr(f"cast({SCALE} as decimal(18, 0)) * cast(a as decimal(18, 0)) div "
                                          "cast(l + r as decimal(18, 0))")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    inner = phrases.where("words > 2").select(
        "lang", "n", F.explode(F.expr(f"""flatten(transform(sequence(2, words - 1), size -> transform(
            sequence(1, words - size + 1), at -> {part.format('at', 'size')})))""")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    absorbed = F.col("longer") * F.lit(100).cast("decimal(18, 0)") >= F.col("a") * F.lit(absorbed_percent).cast("decimal(18, 0)")
    left = weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    total = counted.where("words = 0").select("lang", F.col("n").alias("total"))
    return (left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
            .join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r",
                    F.col("total").alias("n"), "weakest.score"))
