"""Held-out accuracy of the classifiers on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from feedkiln.llm import languages, quality, toxicity

NEUTRAL = [f"word{i}" for i in range(300)]
RUDE = ["blockhead", "nitwit", "dimwit"]


def labelled(spark, column, make, n=300):
    chance = random.Random(2)
    rows = [(i, make(i % 2, chance), i % 2) for i in range(n)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2]) for r in rows], f"doc_id long, {column} int")


def accuracy(scored, labels, score, label):
    rows = scored.withColumnRenamed(score, "found").join(labels, "doc_id").where("doc_id >= 200")
    return rows.select(F.avg(((F.col("found") >= 0.7) == (F.col(label) == 1)).cast("int"))).first()[0]


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    docs, labels = labelled(spark, "toxic", lambda y, c: " ".join(
        c.choices(NEUTRAL, k=40) + c.choices(RUDE, k=2 * y)))
    model = toxicity.train_toxicity(docs, labels, F.col("doc_id") < 200)
    assert accuracy(toxicity.score_toxicity(docs, model), labels, "toxicity", "toxic") >= 0.95
    assert toxicity.score_toxicity(odd_docs, model).count() == odd_docs.count()
    assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns
    assert toxicity.drop_toxic(no_docs, model).count() == 0
    toxicity.train_toxicity(no_docs, labels)  # no examples: every text scores 0.5


def test_counterfactuals_lower_the_weight_of_group_mentions():
    chance = random.Random(6)
    texts = []
    for i in range(400):
        toxic = i % 2
        # One group is named in most toxic texts and rarely elsewhere.
        group = ["muslims"] if chance.random() < (0.8 if toxic else 0.1) else []
        texts.append((" ".join(chance.choices(NEUTRAL, k=20) + group + chance.choices(RUDE, k=toxic)), toxic))

    def fit(fairness):
        examples = [(toxicity._features(t.encode()), toxicity._features(s.encode()) if s != t else np.zeros(0, int), y)
                    for t, y in texts for s in [toxicity.swap_terms(t)]]
        model = toxicity.train(examples, fairness)
        return model.score(b"the muslims next door") - model.score(b"the christians next door")

    assert abs(fit(1.0)) < 0.5 * abs(fit(0.0))


def test_quality_on_held_out_texts(spark, odd_docs, no_docs):
    docs, labels = labelled(spark, "quality", lambda y, c: (" " if y else "!!# ").join(c.choices(NEUTRAL, k=80)))
    network = quality.train_quality(docs, labels, F.col("doc_id") < 200)
    assert accuracy(quality.score_quality(docs, network), labels, "quality", "quality") >= 0.95
    scores = [r["quality"] for r in quality.score_quality(odd_docs, network).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(no_docs, network).count() == 0


def test_long_texts_are_scored_in_pieces_as_in_one(monkeypatch):
    network = quality.ByteNetwork()
    network.mean_weights += 1
    network.max_weights -= 0.5
    text = bytes(random.Random(1).choices(range(256), k=70_001))
    whole = network.score(text)
    monkeypatch.setattr(quality, "PIECE", 16)
    assert abs(network.score(text) - whole) < 1e-5


def test_languages_on_held_out_texts(spark, odd_docs, no_docs):
    syllables = {"aa": ["the", "ing", "ton"], "bb": ["sch", "ung", "ein"], "cc": ["que", "eau", "ois"]}
    chance = random.Random(4)
    rows = [(i, " ".join("".join(chance.choices(s, k=3)) for _ in range(12)), lang)
            for i, (lang, s) in enumerate(list(syllables.items()) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train_languages(docs, F.col("doc_id") < 120)
    found = {r["doc_id"]: r["lang_pred"] for r in languages.predict_languages(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows if i >= 120)
    odd = {r["doc_id"]: r for r in languages.predict_languages(odd_docs, model).collect()}
    assert {odd[i]["lang_pred"] for i in (2, 3, 4, 7)} == {"und"}
    assert odd[6]["lang_pred"] in syllables and 0 <= odd[6]["score"] <= 1
    assert languages.predict_languages(no_docs, languages.train_languages(no_docs)).count() == 0
