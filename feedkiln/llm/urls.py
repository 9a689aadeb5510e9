"""URL filters: rules for hosts and paths, and exact membership in a list of domains.

A cascade of Bloom filters holds the list. The first filter holds the listed domains. Other
domains of the corpus that it lets through by mistake go into the second one, listed domains
that this one lets through into the third, and so on until no mistake is left. As the
cascade knows every domain of the corpus, it judges each of them rightly, and no page has to
be joined with the list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.llm.storage import Stash
from feedkiln.llm.texts import mix


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

#: Trades whose sites hold little text worth reading, as they name themselves in domains.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

#: Domains whose filters one task builds at once.
DOMAINS_PER_PART = 1 << 20
#: Filters that travel to the tasks at once. A longer list is applied in several passes.
MOST_FILTER_BYTES = 64 << 20


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both are empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col(host) == rule.host) | F.endswith(F.col(host), F.lit(f".{rule.host}"))) & F.startswith(
            F.col(path), F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def domains(host: str | Column) -> Column:
    """A host and all domains above it: a.b.c, b.c and c. An empty host has none."""
    labels = F.split(host, r"\.")
    whole = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    return F.filter(whole, lambda d: d != "")


def unwanted_domains(hosts: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """(domain) of all domains in ``hosts`` (host) whose own label contains one of ``words``.

    Labels are cut into words at everything but letters.
    """
    own = F.split(F.substring_index("domain", ".", 1), "[^a-z]+")
    return (hosts.select("host").distinct().select(F.explode(domains("host")).alias("domain")).distinct()
            .where(F.arrays_overlap(own, F.array(*map(F.lit, words)))))


def _bits(a: np.ndarray, b: np.ndarray, level: int, size: int, probes: int) -> np.ndarray:
    """The places of keys in a filter, one row per probe."""
    a = mix(a + np.uint64(level))
    return (a + np.arange(probes, dtype=np.uint64)[:, None] * (b | np.uint64(1))) % np.uint64(size)


def build_filters(a: np.ndarray, b: np.ndarray, listed: np.ndarray) -> list[tuple[int, int, bytes]]:
    """The cascade (size in bits, probes, bits) that tells ``listed`` keys from the others."""
    filters = []
    inside, outside = np.flatnonzero(listed), np.flatnonzero(~listed)
    while len(inside):
        # The first filter lets through about as many others as there are keys inside.
        probes = max(1, round(np.log2(max(2, len(outside) / len(inside))))) if not filters else 1
        size = int(np.ceil(len(inside) * probes / np.log(2))) + 8
        table = np.zeros(size, bool)
        table[_bits(a[inside], b[inside], len(filters), size, probes)] = True
        passed = table[_bits(a[outside], b[outside], len(filters), size, probes)].all(0)
        filters.append((size, probes, np.packbits(table).tobytes()))
        inside, outside = outside[passed], inside
    return filters


def passed_filters(filters: list[tuple[int, int, bytes]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether keys are listed: an odd number of filters lets them through in a row."""
    listed, left = np.zeros(len(a), bool), np.arange(len(a))
    for level, (size, probes, bits) in enumerate(filters):
        at = _bits(a[left], b[left], level, size, probes).astype(np.int64)
        table = np.frombuffer(bits, np.uint8)
        left = left[(table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(0)]
        listed[left] = level % 2 == 0
    return listed


#: Two independent 64-bit numbers of a domain, which no two domains of a corpus share.
KEYS = {"a": lambda domain: F.xxhash64(domain), "b": lambda domain: F.xxhash64(F.lit("domain"), domain)}


FILTERS = "part long, level long, size long, probes long, bits binary"


def domain_filters(hosts: DataFrame, listed: DataFrame, stash: Stash) -> tuple[DataFrame, int]:
    """The cascades of all domains of ``hosts`` (host), and how many parts they were dealt into.

    Each part has a bounded number of domains and a cascade of its own.
    """
    every = hosts.select("host").distinct().select(F.explode(domains("host")).alias("domain"))
    marked = stash.keep(every.select("domain", F.lit(False).alias("is_listed"))
                        .union(listed.where("domain is not null").select("domain", F.lit(True)))
                        .groupBy("domain").agg(F.max("is_listed").alias("is_listed"))
                        .select(*[key("domain").alias(n) for n, key in KEYS.items()], "is_listed"))
    parts = -(-marked.count() // DOMAINS_PER_PART) or 1

    def build(table: pa.Table) -> pa.Table:
        a, b = (table.column(c).to_numpy().view(np.uint64) for c in "ab")
        filters = build_filters(a, b, table.column("is_listed").to_numpy())
        sizes, probes, bits = zip(*filters, strict=True) if filters else ((), (), ())
        part = table.column("part")[0].as_py()
        return pa.table({"part": pa.array([part] * len(filters), pa.int64()),
                         "level": pa.array(range(len(filters)), pa.int64()), "size": pa.array(sizes, pa.int64()),
                         "probes": pa.array(probes, pa.int64()), "bits": pa.array(bits, pa.binary())})

    dealt = marked.withColumn("part", F.pmod("a", F.lit(parts)))
    return stash.keep(dealt.groupBy("part").applyInArrow(build, FILTERS)), parts


def add_listed(urls: DataFrame, listed: DataFrame, host: str = "host") -> DataFrame:
    """``urls`` with ``is_listed``: whether its host or a domain above it is in ``listed`` (domain).

    All rows and columns stay. Null and empty hosts are not listed.
    """
    stash = Stash(urls.sparkSession, "url-filters")
    filters, parts = domain_filters(urls.select(F.col(host).alias("host")), listed, stash)
    sizes = filters.groupBy("part").agg(F.sum(F.length("bits")).alias("bytes")).orderBy("part").collect()
    passes: list[list[int]] = [[]]
    held = 0
    for row in sizes:
        if held and held + row["bytes"] > MOST_FILTER_BYTES:
            passes.append([])
            held = 0
        passes[-1].append(row["part"])
        held += row["bytes"]
    names, marked = urls.columns, urls.withColumn("is_listed", F.lit(False))
    for n, own in enumerate(passes):
        rows = filters.where(F.col("part").isin(own)).orderBy("part", "level").collect()
        marked = _marked(marked, host, parts, {p: [(r["size"], r["probes"], bytes(r["bits"])) for r in rows
                                                   if r["part"] == p] for p in own})
        if n + 1 < len(passes):
            marked = stash.keep(marked)
    return marked.select(*names, "is_listed")


def _marked(urls: DataFrame, host: str, parts: int, filters: dict[int, list]) -> DataFrame:
    keyed = urls.select("*", *[F.transform(domains(host), key).alias(f"__{n}") for n, key in KEYS.items()])
    schema = T.StructType(urls.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            keys = [batch.column(batch.num_columns - 2 + i) for i in (0, 1)]
            a, b = (k.flatten().to_numpy().view(np.uint64) for k in keys)
            owner = np.repeat(np.arange(rows), [len(k) if k.is_valid else 0 for k in keys[0]])
            part = a.view(np.int64) % parts
            found = np.array(batch.column(batch.num_columns - 3).to_numpy(zero_copy_only=False), bool)
            for number, own in filters.items():
                here = np.flatnonzero(part == number)
                found[owner[here[passed_filters(own, a[here], b[here])]]] = True
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(found)], names=batch.schema.names[:-2])

    return keyed.mapInArrow(run, schema)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``is_listed`` and ``verdict`` (allow or block).

    The longest rule that fits decides; without one, pages of ``listed`` domains (domain) are
    blocked. Columns of these names are replaced. Every row gives one row; a null or broken
    url has an empty host and is allowed.
    """
    host, path = split_url(url)
    own = ["host", "path", "rule", "is_listed", "verdict"]
    split = pages.select(*[c for c in pages.columns if c not in own], host.alias("host"), path.alias("path"))
    judged = add_listed(split, listed).withColumn("found", longest_rule(rules))
    other = F.when(F.col("is_listed"), "block").otherwise("allow")
    return judged.select(*split.columns, F.col("found.rule").alias("rule"), "is_listed",
                         F.coalesce("found.verdict", other).alias("verdict"))
