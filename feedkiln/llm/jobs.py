"""Named jobs over the corpus tables: (spark, tables_dir) -> DataFrame.

``tables_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkiln.llm import (bpe, contamination, languages, licenses, line_runs, near_texts,
                          near_vectors, personal_data, phrases, quality, toxicity, urls)

#: From this score on, a classifier's label counts as predicted.
LEAST_SCORE = 0.7

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The cross-validation fold of a document, by a hash of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _graded(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         F.col(score).alias("score"), (F.col(score) >= LEAST_SCORE).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.summarise_licenses(licenses.scan_licenses(_table(spark, tables_dir, "documents")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two folds of three."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(3) == 1
    model = toxicity.train_toxicity(docs, _table(spark, tables_dir, "labels"), ~held_out)
    return _graded(toxicity.score_toxicity(docs, model), "toxicity", held_out)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.digests(bpe.encode_and_decode(_table(spark, tables_dir, "documents"), path))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their runs of three words."""
    return near_texts.near_duplicates(_table(spark, tables_dir, "documents"), 3, 85)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from three folds of four."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(4) == 2
    network = quality.train_quality(docs, _table(spark, tables_dir, "labels"), ~held_out)
    return _graded(quality.score_quality(docs, network), "quality", held_out)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two folds of three."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(3) == 1
    found = languages.predict_languages(docs, languages.train_languages(docs, ~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without line runs of 50 words or more seen further up."""
    return line_runs.remove_repeated_runs(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.summarise_personal_data(
        personal_data.find_personal_data(_table(spark, tables_dir, "documents")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that give away benchmark items."""
    return contamination.contaminated_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most exclusive phrases of every language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its url: by rule, else by what its domain's name says."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    hosts = pages.select(urls.split_url("url")[0].alias("host"))
    judged = urls.judge_urls(pages, urls.unwanted_domains(hosts))
    return judged.select("page_id", "host", "path", "rule", "verdict")
