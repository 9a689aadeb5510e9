"""License scans by diagonal voting.

Every pair of neighbouring words of a text is looked up among the word pairs of known
license phrases and notices. Pairs that agree on the offset between text and template lie
on one diagonal: a phrase stands where its diagonal holds all its pairs, and a notice,
which may have gained or lost words, where neighbouring diagonals together hold enough
pairs that follow each other as in the template.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that must stand word for word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening words of public license notices, found even where some words differ.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy "
                 "of this software and associated documentation files",
    "bsd": "redistribution and use in source and binary forms with or without modification "
           "are permitted provided that the following conditions are met",
    "gpl-notice": "this program is free software you can redistribute it and or modify it "
                  "under the terms of the gnu general public license",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license "
               "v 2 0",
    "cc-by-notice": "this work is licensed under a creative commons attribution 4 0 "
                    "international license",
}

#: Pairs of these words alone say nothing about licenses and are not looked up.
COMMON_WORDS = frozenset("a and any are by in is it of or that the this to under with you".split())

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: How many words may be missing or added between two diagonals of one notice.
DRIFT = 3
#: Share of a notice's word pairs that must be found in order.
LEAST_COVERAGE = 0.6
#: Notices of up to so many pairs say too little when one is missing.
SHORT_NOTICE = 4


def template_pairs(spark: SparkSession, phrases: dict[str, str],
                   notices: dict[str, str]) -> DataFrame:
    """The word pairs of all templates with their positions.

    The table follows from the templates, not from the data, so it may be broadcast.
    """
    rows = []
    for exact, templates in ((True, {v: k for k, v in phrases.items()}), (False, notices)):
        for label, text in templates.items():
            words = re.findall(r"[^\W_]+", text.lower())
            pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:], strict=False))
                     if exact or not {a, b} <= COMMON_WORDS]
            rows += [(label, exact, len(pairs), i, a, b) for i, a, b in pairs]
    table = spark.createDataFrame(
        rows, "label string, exact boolean, pairs int, at int, first string, second string")
    return table.select("label", "exact", "pairs", "at", F.xxhash64("first", "second").alias("pair"))


#: The most template pairs of a place that stand in the order of the template: the longest
#: chain of hits in which both positions grow. Hits at one word come with the last pair first.
IN_ORDER = """aggregate(array_sort(hits),
    array_repeat(0, 1 - array_min(transform(hits, h -> h.minus_at))),
    (best, hit) -> transform(best, (n, at) -> if(at = -hit.minus_at,
        greatest(n, 1 + coalesce(array_max(slice(best, 1, at)), 0)), n)),
    best -> array_max(best))"""


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """Where license phrases and notices stand in each document.

    Columns: ``doc_id``, ``n_words``, and ``spans``, an array of (label, exact, start,
    coverage) with word positions counted from 0. Phrases have at least two words. Null and
    empty texts have no words and no spans. Each row of ``docs`` gives one row, repeated
    rows included. Other columns of ``docs`` are ignored.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words"))
    # The last element has no pair: it stands for the document itself.
    pairs = texts.select(
        "doc_id", "text_hash", F.size("words").alias("n_words"),
        F.posexplode(F.expr("""concat(
            transform(slice(words, 2, greatest(size(words) - 1, 0)),
                      (word, i) -> xxhash64(words[i], word)),
            array(cast(null as bigint)))""")).alias("position", "pair"))
    templates = template_pairs(docs.sparkSession, phrases, notices)
    document = ["doc_id", "text_hash", "n_words"]
    votes = (pairs.join(F.broadcast(templates), "pair", "left")
             .where("label is not null or pair is null")
             .groupBy(*document, "label", "exact", "pairs",
                      (F.col("position") - F.coalesce("at", "position")).alias("diagonal"))
             .agg(F.collect_set("at").alias("ats"), F.count("*").alias("times")))
    # Neighbouring diagonals of a notice join into one place; a phrase has one diagonal.
    along = Window.partitionBy(*document, "label").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(DRIFT)
    hits = F.expr("transform(ats, at -> struct(diagonal + at as position, -at as minus_at))")
    places = (votes.withColumn("hits", hits)
              .withColumn("place", F.sum(F.coalesce(apart, F.lit(True)).cast("long")).over(along))
              .groupBy(*document, "label", "exact", "pairs", "place")
              .agg(F.min("diagonal").alias("start"), F.flatten(F.collect_list("hits")).alias("hits"),
                   F.max("times").alias("times"))
              .withColumn("votes", F.when(F.size("hits") >= LEAST_COVERAGE * F.col("pairs"), F.expr(IN_ORDER))
                          .otherwise(0))
              .withColumn("coverage", F.col("votes") / F.col("pairs")))
    whole = F.col("exact") | (F.col("pairs") <= SHORT_NOTICE)
    found = F.when(whole, F.col("votes") == F.col("pairs")).otherwise(F.col("coverage") >= LEAST_COVERAGE)
    found &= F.col("label").isNotNull()
    span = F.struct("label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), "coverage")
    return (places.groupBy(*document)
            .agg(F.sort_array(F.collect_list(F.when(found, span))).alias("spans"),
                 F.max(F.when(F.col("label").isNull(), F.col("times"))).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", F.col("n_words").cast("long"), "spans"))


def summarise_licenses(scanned: DataFrame) -> DataFrame:
    """Counts, positions and labels of each scanned document."""
    labels = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    exact = "filter(spans, s -> s.exact)"
    return scanned.selectExpr(
        "doc_id", "n_words", f"cast(size({exact}) as bigint) as n_base",
        f"array_min(transform({exact}, s -> s.start)) as first_word",
        f"array_max(transform({exact}, s -> s.start)) as last_word",
        f"{labels.format(exact)} as base_labels", f"{labels.format('spans')} as labels",
        "coalesce(array_max(transform(spans, s -> s.coverage)), 0D) as score")
