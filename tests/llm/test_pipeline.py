"""The stages from raw documents to tokens, each alone and all in a row.

All texts but the stored tables are made up for the tests.
"""

import corpus_pipeline as pipeline
from sqlcheck import tables_dir

from feedkiln.llm import near_texts

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in texts], COLUMNS)


def kept(docs):
    return sorted(r["doc_id"] for r in docs.select("doc_id").collect())


def test_toxic_documents_go_and_clean_ones_stay(spark):
    folder = tables_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    share = {toxic: left.join(labels.where(labels.toxic == toxic), "doc_id").count()
             / docs.join(labels.where(labels.toxic == toxic), "doc_id").count() for toxic in (0, 1)}
    assert share[0] > 0.98 and share[1] < 0.5


def test_repeated_passages_go_with_documents_that_hold_nothing_else(spark):
    passage = "\n".join(f"line {n} of a passage that is shared" for n in range(12))
    docs = docs_of(spark, [(1, passage), (2, f"new\n{passage}"), (3, passage), (4, None), (5, "")])
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: (passage, len(passage)), 2: ("new", 3), 4: (None, None), 5: ("", 0)}


def test_one_document_of_each_group_of_copies_stays(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [(3, " ".join(words)), (7, " ".join([*words, "more"])), (8, " ".join(words[:50])), (9, None), (10, ""), (11, "")]
    left = pipeline.drop_near_duplicates(spark, docs_of(spark, texts), "")
    assert kept(left) == [3, 8, 9, 10, 11] and sorted(left.columns) == sorted(["doc_id", "text", "lang", "source", "n_chars"])


def test_documents_with_benchmark_items_go(spark):
    folder = tables_dir()
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").first()["text"]
    docs = docs_of(spark, [(1, f"before {item} after"), (2, "nothing of the kind"), (3, None)])
    assert kept(pipeline.drop_benchmark_leaks(spark, docs, folder)) == [2, 3]


def test_tokens_decode_to_the_text(spark):
    texts = [(1, "Hello, Welt! 日本 😀"), (2, None), (3, "")]
    rows = {r["doc_id"]: r for r in pipeline.encode(spark, docs_of(spark, texts), "").collect()}
    assert {i: bytes(r["decoded"]).decode() for i, r in rows.items()} == {1: texts[0][1], 2: "", 3: ""}
    assert len(rows[1]["token_ids"]) > 3 and len(rows[3]["token_ids"]) == 0


def test_the_whole_run_leaves_one_text_of_each_kind(spark):
    result = pipeline.run(spark, tables_dir())
    texts = result.selectExpr("doc_id", "cast(decoded as string) as text")
    assert 0 < texts.count() == texts.distinct().count()
    assert near_texts.near_duplicates(texts).where("not kept").isEmpty()
