"""Toxicity scores from a classifier that ignores which group a text mentions.

For each labelled text that names a group of people, a counterfactual text names another
group instead. Training penalises any difference between the two scores, so that neutral
mentions of a group that toxic texts often name do not count as toxic.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.llm.learning import FollowTheRegularisedLeader, balanced, labelled_sample, sigmoid
from feedkiln.llm.texts import ALPHANUMERIC, Words, add_text_columns, filter_texts

#: Terms for groups of people; within a line they can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "locals"), ("disabled", "blind", "deaf"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "vecinos"),
)

FEATURES = 1 << 18
#: About this many labelled texts of each label are learnt from.
SAMPLE_PER_LABEL = 4000
EPOCHS = 6


def _features(text: bytes) -> np.ndarray:
    """Which words and beginnings of words occur, as feature numbers."""
    words = Words(text, ALPHANUMERIC)
    found = np.concatenate([words.hashes(n) ^ np.uint64(n or 0) for n in (None, 4, 5, 6)])
    return np.unique(found >> np.uint64(64 - 18)).astype(np.int64)


def swap_terms(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with each identity term replaced by the next one of its line."""
    following = {a: b for g in groups for a, b in zip(g, g[1:] + g[:1], strict=True)}
    terms = "|".join(map(re.escape, following))
    return re.sub(rf"(?i)\b({terms})\b", lambda m: following.get(m[0].lower(), m[0]), text)


class ToxicityModel:
    """Logistic regression over word features."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def score(self, text: bytes) -> float:
        return float(sigmoid(self.weights[_features(text)].sum() + self.bias))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], fairness: float = 1.0,
          seed: int = 7) -> ToxicityModel:
    """Fit on (features, counterfactual features, label) triples.

    Counterfactual features are empty where a text names no group. ``fairness`` weighs the
    squared difference between a text's score and its counterfactual's.
    """
    learner = FollowTheRegularisedLeader(FEATURES + 1, 1, rate=0.3, l1=6.0, l2=0.01)
    bias = np.array([FEATURES])
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in balanced([label for *_, label in examples], order):
            present, swapped, label = examples[i]
            at = np.concatenate([present, bias])
            margin = learner.weights(at).sum()
            learner.learn(at, np.full((len(at), 1), sigmoid(margin) - label))
            if len(swapped):
                ours, theirs = (np.setdiff1d(a, b, assume_unique=True)
                                for a, b in ((present, swapped), (swapped, present)))
                gap = fairness * 2 * (learner.weights(ours).sum() - learner.weights(theirs).sum())
                learner.learn(ours, np.full((len(ours), 1), gap))
                learner.learn(theirs, np.full((len(theirs), 1), -gap))
    weights = learner.weights()[:, 0]
    return ToxicityModel(weights[:-1], float(weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from about ``per_label`` texts of each label (``labels.toxic``, 0 or 1).

    ``learn_from`` restricts the labels by doc_id. Features are extracted on the cluster;
    only those of the bounded sample reach the driver.
    """
    rows = labels if learn_from is None else labels.where(learn_from)
    sample = labelled_sample(rows.where("toxic in (0, 1)"), "toxic", per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def compute(texts: list[bytes]) -> list:
        swapped = [swap_terms(t.decode("utf-8", "replace")).encode() for t in texts]
        return [[_features(t) for t in texts],
                [_features(s) if s != t else [] for s, t in zip(swapped, texts, strict=True)]]

    numbers = T.ArrayType(T.IntegerType())
    found = add_text_columns(texts, "text", ["label"], lambda: compute,
                             [T.StructField("present", numbers), T.StructField("swapped", numbers)])
    table = found.toPandas()
    return train([(np.asarray(p, np.int64), np.asarray(s, np.int64), int(y))
                  for y, p, s in zip(table.label, table.present, table.swapped, strict=True)])


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default doc_id) and ``toxicity`` from 0 to 1 for every row.

    Null and empty texts get the score of a text without words.
    """
    return add_text_columns(docs, "text", keep or ["doc_id"],
                            lambda: lambda texts: [[model.score(t) for t in texts]],
                            [T.StructField("toxicity", T.DoubleType())])


def drop_toxic(docs: DataFrame, model: ToxicityModel, least_score: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``least_score`` or more."""
    return filter_texts(docs, lambda: lambda texts: [model.score(t) < least_score for t in texts])
