"""License phrases, personal data and benchmark leaks against plain searches.

All names, numbers and keys here are made up for the tests.
"""

import random
import re

import numpy as np

from feedkiln.llm import contamination, licenses, personal_data


def docs_of(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_license_phrases_and_notices(spark):
    docs = docs_of(spark, "x CC-BY y. cc by, All  rights RESERVED", "all rights are reserved", "nothing",
                   "Permission is hereby granted, free of any charge, to any person obtaining one copy of "
                   "this software and its associated documentation files", "cc by cc by")
    found = {r["doc_id"]: r for r in licenses.summarise_licenses(licenses.scan_licenses(docs)).collect()}
    assert (found[0]["n_words"], found[0]["n_base"], found[0]["first_word"], found[0]["last_word"]) == (9, 3, 1, 6)
    assert found[0]["base_labels"] == "cc-by,reserved"
    assert (found[1]["n_base"], found[1]["first_word"], found[2]["labels"]) == (0, None, "")
    assert found[2]["score"] == 0
    assert (found[3]["n_base"], found[3]["labels"]) == (0, "mit-grant")
    assert 0.6 <= found[3]["score"] < 1
    assert (found[4]["n_base"], found[4]["last_word"]) == (2, 2)


def test_notices_need_their_words_in_order(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    docs = docs_of(spark, "2.0, 2.0, 2.0, 2.0", f"2.0 2.0 {notice}", "version 2 license version apache license the apache",
                   "it was released under the old regime, the MIT team said", "Released under the MIT license.")
    found = {r["doc_id"]: r for r in licenses.summarise_licenses(licenses.scan_licenses(docs)).collect()}
    assert [found[i]["labels"] for i in range(5)] == ["", "apache-2.0", "", "", "mit"]
    assert found[1]["score"] == 1


def test_licenses_of_odd_rows(odd_docs, no_docs):
    rows = licenses.summarise_licenses(licenses.scan_licenses(odd_docs)).collect()
    assert sorted(r["n_words"] for r in rows) == [0, 0, 0, 1, 3, 6, 6, 6, 60_000]
    assert licenses.scan_licenses(no_docs).count() == 0


def by_pattern(text):
    """The same formats by their plain patterns."""
    def digits(s):
        return re.sub(r"\D", "", s)

    def luhn(s):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(s[::-1])) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(k, *m.span()) for k, p, good in kinds for m in re.finditer(p, text) if good(m[0])]


def test_known_formats_match_plain_patterns():
    chance = np.random.default_rng(8)
    for text in ["a@b.com@c.org", "@b.com@c.org", "x@y@z.de", "1.2.3.4.5.6.7.8 300.1.1.1 00001.2.3.4",
                 "4111 1111 1111 1111", "+1 (555) 010-9999)", "a@b.c-@d.e",
                 *("".join(chance.choice(list("a@.1 +-(9b"), 40)) for _ in range(3000))]:
        assert personal_data.known_formats(text) == by_pattern(text), text


def test_labels_give_unseen_identifiers_away(spark):
    keys = ["deadbeef0123456789", "0123456789abcdef01", "fedcba98765432100f", "Hunter2-unseen"]
    docs = docs_of(spark, *[f"note password={k} end" for k in keys], "released: 2024edition", None, "")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[3]] == [("secret", 14, 14 + len(keys[3]))]
    assert found[4] == found[5] == found[6] == []


def test_long_labelled_values_are_found_to_their_end(spark):
    # Made-up tokens.
    keys = ["deadbeef0123456789", "0123456789abcdef01", "fedcba98765432100f", "aB3.x_" * 100 + "end"]
    docs = docs_of(spark, *[f"token={k} end" for k in keys])
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[3]] == [("secret", 6, 6 + len(keys[3]))]


def test_labels_do_not_trust_themselves(spark):
    docs = docs_of(spark, "server: 10.0.0.1", "server: apache2x", "server: nginx12",
                   *[f"token={n}deadbeef{n}cafe{n}00" for n in range(10, 13)], "token=Unseen-1 key=Unseen-1")
    found = personal_data.summarise_personal_data(personal_data.find_personal_data(docs)).collect()
    assert {r["doc_id"]: r["n_secret"] for r in found} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1}


def test_personal_data_of_odd_rows(odd_docs, no_docs):
    assert personal_data.summarise_personal_data(personal_data.find_personal_data(odd_docs)).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_leaks_are_found_whole_reordered_and_left_alone_in_part(spark):
    item = [f"q{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (1, " ".join(item))],
                                  "item_id long, text string")
    docs = docs_of(spark, "intro " + ", ".join(item).upper() + " outro",
                   " ".join([*item[10:], "between", *item[:10]]), " ".join(item[:12]), "clean text", None,
                   " ".join(item[:5] * 40))
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in
             contamination.contaminated_documents(docs, items).collect()}
    assert found == {(0, 1): 1.0, (1, 1): 1.0}


def tiled_by_hand(item, text):
    """The share of an item's words that the longest free common runs cover, one after another."""
    free_item, free_text, size = [True] * len(item), [True] * len(text), min(5, len(item))
    while True:
        best = (size - 1, 0, 0)
        for a in range(len(item)):
            for p in range(len(text)):
                n = 0
                while (a + n < len(item) and p + n < len(text) and item[a + n] == text[p + n]
                       and free_item[a + n] and free_text[p + n]):
                    n += 1
                best = max(best, (n, -a, -p))
        n, a, p = best[0], -best[1], -best[2]
        if n < size:
            return free_item.count(False) / len(item)
        free_item[a:a + n] = free_text[p:p + n] = [False] * n


def test_leaks_match_tiling_by_hand(spark):
    chance = random.Random(6)
    common = "which of the following is true about".split()
    items = [[*common, *(f"i{n}w{chance.randrange(30)}" for _ in range(chance.randrange(1, 25)))] for n in range(12)]
    texts = []
    for n in range(60):
        item = items[n % 12]
        cuts = sorted(chance.choices(range(len(item)), k=chance.randrange(3)))
        parts = [item[a:b] for a, b in zip([0, *cuts], [*cuts, len(item)], strict=True)]
        chance.shuffle(parts)
        texts.append([w for part in parts for w in [*part, *["x"] * chance.randrange(2)]] + common)
    expected = {(d, i): tiled_by_hand(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    for least in (0.5, 0.8):
        found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in contamination.contaminated_documents(
            docs_of(spark, *map(" ".join, texts)), table, least).collect()}
        assert found == {pair: share for pair, share in expected.items() if share >= least}
    assert 20 < len(found) < 600


def test_short_items_are_found_inside_longer_documents(spark):
    items = spark.createDataFrame([(1, "Ulan Bator"), (2, "a blue whale calf"), (3, "whale")], "item_id long, text string")
    docs = docs_of(spark, "The capital is Ulan Bator, they say.", "It was a blue whale calf", "a blue whale",
                   "whale", "blue whale calf a", "in Ulan Bator")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in
             contamination.contaminated_documents(docs, items).collect()}
    assert found == {(0, 1): 1.0, (1, 2): 1.0, (3, 3): 1.0, (5, 1): 1.0}


def test_leaks_of_odd_rows(odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.contaminated_documents(
        odd_docs.where("doc_id = 1"), items).collect()}
    assert found == {(1, 1)}
    assert contamination.contaminated_documents(no_docs, items).count() == 0
    assert contamination.contaminated_documents(odd_docs, items.where("false")).count() == 0
