"""Helpers to run numpy code over whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows are handed to the text function in slices of about this many bytes, so that its
#: working arrays stay small whatever the batch size.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def add_text_columns(docs: DataFrame, text: str, keep: Sequence[str],
                     start: Callable[[], Callable[[list[bytes]], list]],
                     fields: Sequence[T.StructField]) -> DataFrame:
    """The ``keep`` columns of every row, plus ``fields`` computed from its whole text.

    ``start`` runs once per task and returns a function from a list of UTF-8 texts to one
    sequence of values per field. A null text counts as empty.
    """
    rows = docs.select(*[F.col(c) for c in keep], F.col(text).cast("binary").alias("__text"))
    schema = T.StructType([*rows.schema.fields[:-1], *fields])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in _slices(batch):
                found = compute([t or b"" for t in part.column(part.num_columns - 1).to_pylist()])
                columns = [part.column(i).cast(types.field(i).type)
                           for i in range(part.num_columns - 1)]
                columns += [v if isinstance(v, pa.Array) else pa.array(v, f.type)
                            for v, f in zip(found, list(types)[len(columns):], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=types)

    return rows.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, start: Callable[[], Callable[[list[bytes]], list[bool]]],
                 text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose whole text passes, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = start()
        for batch in batches:
            for part in _slices(batch, at):
                texts = part.column(at).cast(pa.binary()).to_pylist()
                yield part.filter(pa.array(passes([t or b"" for t in texts]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _slices(batch: pa.RecordBatch, text: int = -1) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text % batch.num_columns)), 0)
    sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells which byte values lie in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words that end at ASCII white space only.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(_BASE)) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(max(n, 1 << 16), base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


class Words:
    """The words of one text, A-Z lower-cased, as byte positions and 64-bit hashes."""

    def __init__(self, text: bytes, inside: np.ndarray = SPACED):
        data = np.frombuffer(text, np.uint8)
        flags = np.zeros(len(data) + 2, np.int8)
        flags[1:-1] = inside[data]
        edges = np.flatnonzero(flags[1:] != flags[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:len(data)], out=self._sums[1:])

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """One hash per word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._inverse[self.starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; shorter sequences give one in all."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)
