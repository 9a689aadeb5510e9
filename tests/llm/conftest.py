"""Rows that every corpus operator must take, made up for the tests."""

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty, blank and very long texts, repeats, and clashing columns."""
    rows = [(1, "one two three four five six", "en"), (1, "one two three four five six", "en"),
            (2, None, None), (3, "", "fr"), (4, " \n\t\n ", None), (None, "one two three four five six", "en"),
            (5, "word " * 60_000, "de"), (6, "é日本 😀\x00 \x1c 'll", None), (7, "7" * 50_000, "en")]
    return spark.createDataFrame([(*r, i, "x", i) for i, r in enumerate(rows)],
                                 "doc_id long, text string, lang string, score int, label string, words int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
