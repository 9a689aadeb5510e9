"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from feedkiln.llm import phrases


def by_hand(rows, least, percent=80, first=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = any(100 * b >= percent * a and len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, i, phrase.decode(), -a, l, r, total[lang], -score)
                  for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:first], 1)]
    return sorted(found)


def test_equals_plain_counting(spark):
    chance = random.Random(3)
    words = ["the", "The", "of", "a", "B", "no\x00w", "été", "x\x1c", "😀"]
    rows = [(chance.choice(["en", "fr", None]), "".join(chance.choice(words) + chance.choice([" ", " ", "\t ", ", ", ".\n"])
                                                        for _ in range(chance.randrange(60)))) for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("de", " ,. \n"), ("en", "all rights reserved by us " * 40),
             *[("en", "terms of use apply here")] * 25]
    docs = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "lang string, text string, phrase string, n int")
    found = phrases.collocations(docs.repartition(7), least=5, per_language=300)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5, first=300)


def test_odd_texts(spark, odd_docs, no_docs):
    assert phrases.collocations(no_docs).isEmpty()
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n) for r in phrases.collocations(odd_docs).collect()}
    assert found == {("de", "word word word word"): (59_997, 60_000, 59_998, 60_000)}


def test_paths_hold_every_beginning():
    edges = ["a\0b\0c\0d\0", "a\0b\0c\0e\0", "b\0c\0", "b\0c\0d\0e\0", "c\0"]
    found = set(phrases.node_flows(pa.array([e.encode() for e in edges], pa.binary()), np.array([3, 1, 1, 4, 2]), 1))
    assert found == {(b"", 0, 0, 11), (b"a\0b\0c\0d\0", 4, 4, 3), (b"a\0b\0c\0e\0", 4, 4, 1), (b"a\0b\0c\0", 1, 3, 4),
                     (b"b\0c\0", 1, 2, 5), (b"b\0c\0d\0e\0", 3, 4, 4), (b"c\0", 1, 1, 2)}
