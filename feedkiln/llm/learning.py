"""What the classifiers share: bounded samples and an online linear learner."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` (doc_id, label) rows of every label, or all if it has fewer.

    Each row's hash decides whether it belongs to the share that its label may keep, so no
    task needs to see all rows of a label. The result's size does not grow with the data,
    so it may be broadcast, as may the counts, one row per label.
    """
    rows = (labelled.select("doc_id", F.col(label).alias("label"))
            .where("doc_id is not null and label is not null"))
    counts = rows.groupBy("label").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return (rows.join(F.broadcast(counts), "label").where(chance * F.col("n") < per_label)
            .select("doc_id", "label"))


def balanced(labels: list[int], chance: np.random.Generator, least: int = 0) -> np.ndarray:
    """An epoch of example numbers in random order, with as many of each label.

    Examples of rarer labels, and of all if there are fewer than ``least``, come repeatedly.
    """
    groups = [np.flatnonzero(np.equal(labels, label)) for label in sorted(set(labels))]
    size = max([*map(len, groups), least // max(1, len(groups))])
    drawn = [np.resize(chance.permutation(group), size) for group in groups]
    return chance.permutation(np.concatenate(drawn)) if drawn else np.zeros(0, int)


class FollowTheRegularisedLeader:
    """Linear weights learnt by FTRL-proximal with an elastic-net penalty.

    Weights whose evidence stays below ``l1`` are exactly zero.
    """

    def __init__(self, features: int, outputs: int, rate: float, l1: float, l2: float):
        self.z = np.zeros((features, outputs))
        self.n = np.zeros((features, outputs))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, gradient: np.ndarray) -> None:
        n = self.n[at]
        grown = n + gradient ** 2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * self.weights(at)
        self.n[at] = grown


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
