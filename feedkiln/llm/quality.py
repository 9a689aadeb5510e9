"""Text quality from a convolutional network over bytes, written in numpy.

Learned filters slide over the whole text. Each chunk keeps every filter's strongest
response, chunks overlap by half, and the responses of all chunks, by mean and by maximum,
combine into one probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.llm.learning import balanced, labelled_sample, sigmoid
from feedkiln.llm.texts import add_text_columns

WIDTH, STRIDE, FILTERS = 8, 2, 24
#: Filter positions per half chunk: a chunk covers 256 bytes and begins every 128.
HALF_CHUNK = 64
#: Texts are read in pieces of this many half chunks, so long ones need no more memory.
PIECE = 512

#: About this many labelled texts of each label are learnt from, as a whole.
SAMPLE_PER_LABEL = 1000
EPOCHS = 8


class ByteNetwork:
    def __init__(self, seed: int = 7):
        chance = np.random.default_rng(seed)
        #: The response of each filter to each byte value at each place under it.
        self.filters = chance.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.offset = np.zeros(FILTERS, np.float32)
        self.mean_weights = np.zeros(FILTERS, np.float32)
        self.max_weights = np.zeros(FILTERS, np.float32)
        self.bias = np.float32(0)

    def _halves(self, data: np.ndarray, places: bool = False):
        """The strongest response per half chunk and filter, and where it is."""
        n = max(1, -(-(len(data) - WIDTH + 1) // STRIDE))
        padded = np.zeros(STRIDE * n + WIDTH, np.uint8)
        padded[:len(data)] = data[:len(padded)]
        total = np.take(self.filters[0], padded[0:STRIDE * n:STRIDE], axis=0)
        for i in range(1, WIDTH):
            total += np.take(self.filters[i], padded[i:i + STRIDE * n:STRIDE], axis=0)
        starts = np.arange(0, n, HALF_CHUNK)
        halves = np.maximum.reduceat(total, starts, axis=0)
        if not places:
            return halves
        at = np.stack([start + total[start:start + HALF_CHUNK].argmax(0) for start in starts])
        return halves, at, padded

    def _chunks(self, data: np.ndarray) -> np.ndarray:
        size = PIECE * HALF_CHUNK * STRIDE
        halves = np.concatenate([self._halves(data[i:i + size + WIDTH - STRIDE])
                                 for i in range(0, max(1, len(data)), size)])
        return self._pooled(halves)

    def _pooled(self, halves: np.ndarray) -> np.ndarray:
        whole = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
        return np.maximum(whole + self.offset, 0)

    def _margin(self, chunks: np.ndarray) -> float:
        return chunks.mean(0) @ self.mean_weights + chunks.max(0) @ self.max_weights + self.bias

    def score(self, text: bytes) -> float:
        return float(sigmoid(self._margin(self._chunks(np.frombuffer(text, np.uint8)))))

    def learn(self, data: np.ndarray, label: int, moments: dict, rate: float) -> None:
        """One step of gradient descent, scaled per parameter by past gradients."""
        halves, at, padded = self._halves(data, places=True)
        chunks = self._pooled(halves)
        error = np.float32(sigmoid(self._margin(chunks)) - label)
        rows = np.arange(len(chunks))[:, None]
        # The half chunk that each chunk's response comes from, and the byte position there.
        source = rows + (halves[1:] > halves[:-1]) if len(halves) > 1 else np.zeros((1, FILTERS), int)
        place = np.take_along_axis(at, source, 0)
        passed = np.repeat(self.mean_weights[None] / len(chunks), len(chunks), 0)
        passed[chunks.argmax(0), np.arange(FILTERS)] += self.max_weights
        passed *= error * (chunks > 0)
        filters = np.zeros_like(self.filters)
        for i in range(WIDTH):
            np.add.at(filters[i], (padded[place * STRIDE + i], np.arange(FILTERS)), passed)
        for name, gradient in (("filters", filters), ("offset", passed.sum(0)),
                               ("mean_weights", error * chunks.mean(0)),
                               ("max_weights", error * chunks.max(0)), ("bias", error)):
            moments[name] = moments.get(name, np.float32(1e-2)) + gradient ** 2
            setattr(self, name, getattr(self, name) - rate * gradient / np.sqrt(moments[name]))


def train(texts: list[bytes], labels: list[int], seed: int = 7) -> ByteNetwork:
    network, moments = ByteNetwork(seed), {}
    order = np.random.default_rng(seed)
    data = [np.frombuffer(t, np.uint8) for t in texts]
    for epoch in range(EPOCHS):
        for i in balanced(labels, order, least=2000):
            network.learn(data[i], labels[i], moments, rate=0.05 / (1 + epoch))
    return network


def train_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  per_label: int = SAMPLE_PER_LABEL) -> ByteNetwork:
    """Learn from about ``per_label`` texts of each label (``labels.quality``, 0 or 1)."""
    rows = labels if learn_from is None else labels.where(learn_from)
    sample = labelled_sample(rows.where("quality in (0, 1)"), "quality", per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    table = texts.select("label", F.coalesce("text", F.lit("")).cast("binary").alias("text")).toPandas()
    return train([bytes(t) for t in table.text], [int(y) for y in table.label])


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, quality) with a probability from 0 to 1 for every row.

    Null and empty texts are scored as a text of zero bytes.
    """
    return add_text_columns(docs, "text", ["doc_id"],
                            lambda: lambda texts: [[network.score(t) for t in texts]],
                            [T.StructField("quality", T.DoubleType())])
