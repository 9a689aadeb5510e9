"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens. A minimal perfect hash finds those that are a token
already; only the others are merged, by a heap of candidate pairs over linked bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.llm.texts import add_text_columns

#: How texts are split before merging, as published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space. Some regular expression libraries also count U+001C to U+001F.
_WHITE = r"\t-\r \x85\xa0  -     　"

#: A worker remembers the tokens of up to this many different words, then forgets the older half.
REMEMBERED_WORDS = 700_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token, space, rank) with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class PerfectHash:
    """Finds a token's id by one probe of a table without gaps.

    Keys fall into small buckets. Each bucket, largest first, gets the first seed that
    sends all its keys to free slots; buckets of one key store a free slot directly.
    """

    def __init__(self, ids: dict[bytes, int]):
        self.size = max(1, len(ids))
        self.seeds = [0] * self.size
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in self.seeds]
        for key in ids:
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % len(buckets)].append((h, key))
        slots: list[bytes | None] = [None] * self.size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = None
        for b in order:
            keys = buckets[b]
            if len(keys) > 1:
                seed = 1
                while True:
                    at = [self._slot(h, seed) for h, _ in keys]
                    if len(set(at)) == len(at) and all(slots[i] is None for i in at):
                        break
                    seed += 1
                self.seeds[b] = seed
            elif keys:
                free = free or [i for i, key in enumerate(slots) if key is None]
                at = [free.pop()]
                self.seeds[b] = -at[0] - 1
            else:
                break
            for i, (_, key) in zip(at, keys, strict=True):
                slots[i] = key
        self.keys = slots
        self.ids = [ids.get(key, -1) for key in slots]

    def _slot(self, h: int, seed: int) -> int:
        h = (h ^ seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
        return ((h ^ h >> 29) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF) % self.size

    def find(self, key: bytes) -> int:
        """The id of ``key``, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else self._slot(h, seed)
        return self.ids[slot] if self.keys[slot] == key else -1


class BytePairCoder:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.tokens = {i: token for token, i in ranks.items()}
        self.pieces = regex.compile(PATTERN.replace(r"[^\s", f"[^{_WHITE}")
                                    .replace(r"\s", f"[{_WHITE}]")
                                    .replace(r"\S", f"[^{_WHITE}]"))
        # A space before a visible character always starts a pre-token, so words can be
        # looked up together with their punctuation.
        self.words = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
        self.known = _Remembered(self)

    def encode(self, text: str) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            for word in list(islice(self.known, REMEMBERED_WORDS // 2)):
                del self.known[word]
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.words.findall(text))),
                             np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def piece_ids(self, piece: bytes) -> list[int]:
        found = self.whole.find(piece)
        return [found] if found >= 0 else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined.

        Parts are linked by their start positions. ``joined[i]`` is the rank of part i with
        the next one; heap entries that no longer agree with it are stale.
        """
        rank_of, n, none = self.ranks.get, len(piece), 1 << 31
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        joined = [rank_of(piece[i:i + 2], none) for i in range(n - 1)] + [none]
        heap = [rank << 32 | i for i, rank in enumerate(joined) if rank != none]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            i = top & 0xFFFFFFFF
            if joined[i] != top >> 32:
                continue
            j = after[i]
            end = after[i] = after[j]
            joined[i] = joined[j] = none
            if end < n:
                before[end] = i
                joined[i] = rank = rank_of(piece[i:after[end]], none)
                if rank != none:
                    heapq.heappush(heap, rank << 32 | i)
            if i:
                h = before[i]
                joined[h] = rank = rank_of(piece[h:end], none)
                if rank != none:
                    heapq.heappush(heap, rank << 32 | h)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return ids


@lru_cache(maxsize=1)
def coder(rank_file: bytes) -> BytePairCoder:
    """The coder of a rank file; worker processes keep it from task to task."""
    return BytePairCoder(parse_ranks(rank_file))


class _Remembered(dict):
    """The ids of words met before, as packed 32-bit numbers."""

    def __init__(self, coder: BytePairCoder):
        self.coder = coder

    def __missing__(self, word: str) -> bytes:
        ids = [i for piece in self.coder.pieces.findall(word)
               for i in self.coder.piece_ids(piece.encode())]
        packed = self[word] = np.array(ids, np.int32).tobytes()
        return packed


def encode_and_decode(docs: DataFrame, ranks_path: str, keep: list[str] | None = None,
                      text: str = "text") -> DataFrame:
    """``keep`` columns (default doc_id), ``token_ids`` and ``decoded`` bytes of every row.

    The vocabulary file is read once, where the job is planned, and travels to the tasks
    with the function; its size does not depend on the data. Null and empty texts have no
    tokens. One row comes out for each row that goes in, repeated ones too.
    """
    with open(ranks_path, "rb") as file:
        rank_file = file.read()

    def start():
        own = coder(rank_file)

        def compute(texts: list[bytes]) -> list:
            ids = [own.encode(t.decode("utf-8", "replace")) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                    [own.decode(i) for i in ids]]

        return compute

    return add_text_columns(docs, text, keep or ["doc_id"], start,
                            [T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
                             T.StructField("decoded", T.BinaryType())])


def digests(coded: DataFrame) -> DataFrame:
    """Token count and SHA-256 of ids and decoded bytes, to compare encoders by."""
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
