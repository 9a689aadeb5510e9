"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkiln.llm import bpe, contamination, jobs, line_runs, near_texts, toxicity
from feedkiln.llm.storage import Stash


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not find toxic."""
    corpus, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(corpus, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand further up; those with nothing new go."""
    left = line_runs.remove_repeated_runs(docs, drop_emptied=True)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in left.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    copies = near_texts.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that give away no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = contamination.contaminated_documents(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to."""
    keep = [c for c in docs.columns if c not in ("text", "token_ids", "decoded")]
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY), keep)


#: The stages in order. Each takes (spark, docs, tables folder) and returns documents.
STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next begins."""
    stash = Stash(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stash.keep(stage(spark, docs, sf_dir))
    return docs
