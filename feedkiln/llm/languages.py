"""Language identification by sparse multinomial regression on character n-grams."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.llm.learning import FollowTheRegularisedLeader, labelled_sample
from feedkiln.llm.texts import add_text_columns

BITS = 15
FEATURES = 1 << BITS
#: About this many texts of each language are learnt from; document frequencies count all.
SAMPLE_PER_LANGUAGE = 1500
EPOCHS = 4

#: Lower-cases A-Z and turns every other ASCII character into a space.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


def _ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and counts of the n-grams of two and three bytes."""
    b = _LETTERS[np.frombuffer(text, np.uint8)]
    pairs = b[:-1] * np.uint32(0x9E3779B1) + b[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + b[2:] * np.uint32(0x27D4EB2F)
    counts = np.bincount(np.concatenate([pairs, triples]) >> np.uint32(32 - BITS), minlength=FEATURES)
    present = np.flatnonzero(counts)
    return present, counts[present]


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, and the number of texts.

    Tasks send one count per n-gram number, so what is gathered has a fixed size.
    """
    def count(batches):
        seen, texts = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    seen[_ngrams(text.as_py())[0]] += 1
                    texts += 1
        seen[-1] = texts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(seen)],
                                         names=["ngram", "texts"])

    counted = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "ngram long, texts long")
               .groupBy("ngram").agg(F.sum("texts").alias("texts")).toPandas())
    found = np.zeros(FEATURES + 1, np.int64)
    found[counted.ngram] = counted.texts
    return found[:-1], int(found[-1])


class LanguageModel:
    """Softmax over TF-IDF n-gram features, sharpened or softened by a temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float):
        self.languages, self.idf = languages, idf.astype(np.float32)
        self.weights, self.temperature = weights.astype(np.float32), temperature

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        return _tfidf(*_ngrams(text), self.idf)

    def probabilities(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return _softmax(values @ self.weights[at] / self.temperature)

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        if not self.languages or not _has_letter(text):
            return "und", 0.0
        chances = self.probabilities(*self.vector(text))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _tfidf(present: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = (1 + np.log(counts)) * idf[present]
    return present, values / max(np.sqrt((values ** 2).sum()), 1e-9)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(texts: list[bytes], languages: list[str], frequencies: np.ndarray, n_texts: int,
          seed: int = 7) -> LanguageModel:
    """Fit weights on four fifths of the texts and the temperature on the others."""
    names = sorted(set(languages))
    idf = np.log((1 + n_texts) / (1 + frequencies)) + 1
    examples = [(*_tfidf(*_ngrams(t), idf), names.index(y)) for t, y in zip(texts, languages, strict=True)]
    shuffle = np.random.default_rng(seed)
    order = shuffle.permutation(len(examples))
    held, taught = order[:len(order) // 5], order[len(order) // 5:]
    learner = FollowTheRegularisedLeader(FEATURES, len(names), rate=1.0, l1=0.02, l2=0.01)
    for _ in range(EPOCHS):
        for i in shuffle.permutation(taught):
            at, values, language = examples[i]
            error = _softmax(values @ learner.weights(at))
            error[language] -= 1
            learner.learn(at, values[:, None] * error)
    model = LanguageModel(names, idf, learner.weights(), 1.0)
    if len(held):
        margins = [(values @ model.weights[at], y) for at, values, y in (examples[i] for i in held)]
        model.temperature = min(np.geomspace(0.01, 5, 41), key=lambda t: -sum(
            np.log(_softmax(m / t)[y] + 1e-12) for m, y in margins))
    return model


def train_languages(docs: DataFrame, learn_from: Column | None = None,
                    per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the values of ``lang`` from documents that have one.

    Document frequencies cover all texts allowed by ``learn_from``; weights are fitted on
    about ``per_language`` texts of each language.
    """
    known = docs.where("lang is not null and text is not null")
    known = known if learn_from is None else known.where(learn_from)
    sample = labelled_sample(known, "lang", per_language)
    table = (known.select("doc_id", F.col("text").cast("binary").alias("text"))
             .join(F.broadcast(sample), "doc_id").toPandas())
    return train([bytes(t) for t in table.text], list(table.label), *document_frequencies(known))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row.

    Null texts and texts without a letter get ``und`` and the score 0.
    """
    def compute(texts: list[bytes]) -> list:
        return list(zip(*map(model.predict, texts), strict=True))

    return add_text_columns(docs, "text", ["doc_id"], lambda: compute,
                            [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
