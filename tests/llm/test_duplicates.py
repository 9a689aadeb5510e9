"""Near-duplicate texts and vectors and repeated lines against brute force.

Texts are random made-up words.
"""

import random

import numpy as np
import pytest

from feedkiln.llm import line_runs, near_texts, near_vectors


def components(ids, linked):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize(("block", "pivots"), [(400_000, 16), (900, 16), (900, 1)])
def test_text_components_match_brute_force(spark, monkeypatch, block, pivots):
    monkeypatch.setattr(near_texts, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_texts, "PIVOTS", pivots)
    chance = random.Random(5)
    base = [[chance.choice("abcdefghijklmnop") + str(chance.randrange(60)) for _ in range(80)] for _ in range(4)]
    texts = {}
    for i in range(60):
        words = list(base[i % 4])
        for _ in range(chance.randrange(5)):
            words[chance.randrange(80)] = f"new{i}"
        texts[i] = words
    docs = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in texts.items()], "doc_id long, text string")
    sets = {i: set(zip(w, w[1:], w[2:], strict=False)) for i, w in texts.items()}
    expected = components(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    found = {r["doc_id"]: r for r in near_texts.near_duplicates(docs, 3, 85).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (expected[i] == i) for i, r in found.items())


def test_bands_join_copies_and_part_half_similar_templates():
    chance = np.random.default_rng(3)

    def texts(similarity, number=150, size=400):
        """Sets that share a template, so that any two have this similarity."""
        common = round(size * 2 * similarity / (1 + similarity))
        template = chance.integers(0, 1 << 63, common, np.uint64)
        return [np.r_[template, chance.integers(0, 1 << 63, size - common, np.uint64)] for _ in range(number)]

    for percent in (80, 85):
        shape = near_texts.band_shape(percent)
        met = {}
        for similarity in (0.5, percent / 100):
            keys = np.stack([near_texts.band_keys(s, *shape) for s in texts(similarity)])
            pairs = (keys[:, None] == keys[None]).any(2)[np.triu_indices(len(keys), 1)]
            met[similarity] = pairs.mean()
        assert met[0.5] < 0.3 and met[percent / 100] > 0.998


def test_odd_texts(odd_docs, no_docs):
    rows = near_texts.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["kept"] for r in rows)  # the copies of document 1 share its id
    assert {r["n_shingles"] for r in rows if r["doc_id"] in (2, 3, 4)} == {0}
    assert near_texts.near_duplicates(no_docs).count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BUCKET", 40)
    monkeypatch.setattr(near_vectors, "TILE", 25)
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(12, 16))
    vectors = [centres[i % 12] + chance.normal(size=16) * 0.2 for i in range(240)]
    vectors[7] = vectors[19]
    unit = np.stack([v / np.linalg.norm(v) for v in vectors])
    linked = unit @ unit.T >= 0.95
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v])
                                  for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(rows).collect()}
    expected = components(range(240), lambda a, b: linked[a, b])
    right = sum(found[i]["n_links"] == linked[i].sum() - 1 for i in range(240))
    assert right >= 238  # a pair at the threshold may be missed with a chance of 0.001
    assert {i: found[i]["component_id"] for i in range(240)} == expected
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(240, 247))
    assert near_vectors.near_duplicate_vectors(rows.where("false")).count() == 0


def test_exact_search_equals_brute_force_beyond_one_bucket(spark):
    chance = np.random.default_rng(12)
    centres = chance.normal(size=(300, 16))
    vectors = np.concatenate([centres + chance.normal(0, spread, centres.shape) for spread in np.linspace(0, 0.35, 6)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    links = {exact: {r["vec_id"]: r["n_links"] for r in near_vectors.near_duplicate_vectors(rows, exact=exact).collect()}
             for exact in (True, False)}
    assert links[True] == {i: linked[i].sum() - 1 for i in range(len(vectors))}
    assert sum(links[False].values()) >= 0.995 * sum(links[True].values())


def cut_by_hand(texts, least):
    seen, out = set(), {}
    for i in sorted(texts):
        lines = texts[i].split("\n")
        gone, full = set(), [n for n, line in enumerate(lines) if line.strip(" ")]
        for start in range(len(full)):
            words = 0
            for end in range(start, len(full)):
                words += len([w for w in lines[full[end]].split(" ") if w])
                if words >= least:
                    run = tuple(lines[n].strip(" ") for n in full[start:end + 1])
                    if run in seen:
                        gone.update(range(full[start], full[end] + 1))
                    seen.add(run)
        out[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return out


def test_repeated_line_runs_match_brute_force(spark):
    chance = random.Random(9)
    lines = [" ".join(f"w{n}" for _ in range(chance.randrange(1, 9))) for n in range(12)]
    lines += ["", "  ", f"  {lines[0]} ", f"    {lines[3]}", "w3  w3"]
    texts = {i: "\n".join(chance.choices(lines, k=chance.randrange(1, 40))) for i in range(40)}
    passage = "\n".join("a passage that many documents share word for word".split() * 6)
    texts |= {i: f"own {i}\n{passage}\nend {i}" for i in range(100, 104)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for least in (10, 50):
        left = {r["doc_id"]: r["text"] for r in line_runs.remove_repeated_runs(docs, least).collect()}
        assert left == cut_by_hand(texts, least)
    assert left[100] == texts[100] and left[103] == "own 103\nend 103"


def test_indented_copies_go_and_blank_lines_stay(spark):
    lines = [f"line {n} of a passage" for n in range(12)]
    texts = {1: "\n".join(lines), 2: "\n".join(f"    {line}" for line in lines), 3: "a" + "\n" * 60 + "b",
             4: "new\n\n" + "\n\n".join(lines) + "\n\nend"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_runs.remove_repeated_runs(docs).collect()}
    assert left == {1: texts[1], 2: "", 3: texts[3], 4: "new\n\n\nend"}


def test_short_lines_after_a_long_one_go_with_their_run(spark):
    passage = "\n".join(" ".join(f"{n}w{i}" for i in range(n)) for n in (10, 22, 93, 2))
    docs = spark.createDataFrame([(1, passage), (2, passage), (3, f"new\n{passage}\nend")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_runs.remove_repeated_runs(docs).collect()}
    assert left == {1: passage, 2: "", 3: "new\nend"}
    assert [r["doc_id"] for r in line_runs.remove_repeated_runs(docs.where("doc_id < 3"), drop_emptied=True).collect()] == [1]


def test_line_runs_keep_odd_rows_and_columns(odd_docs, no_docs):
    left = line_runs.remove_repeated_runs(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, odd_docs.collect()))
    assert line_runs.remove_repeated_runs(no_docs).count() == 0
