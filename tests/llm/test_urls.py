"""URL filters against plain lookups. All addresses are made up for the tests."""

import random

import numpy as np
import pytest

from feedkiln.llm import urls


def above(host):
    labels = host.split(".")
    return {d for i in range(len(labels)) if (d := ".".join(labels[i:]))}


def test_cascade_judges_every_known_key_rightly():
    chance = np.random.default_rng(2)
    for n, share in ((0, 0.5), (1, 1.0), (1, 0.0), (5_000, 0.5), (200_000, 0.01), (20_000, 0.99)):
        a, b = chance.integers(0, 1 << 63, (2, n)).astype(np.uint64)
        listed = chance.random(n) < share
        filters = urls.build_filters(a, b, listed)
        assert (urls.passed_filters(filters, a, b) == listed).all()
        assert len(filters) or not listed.any()


@pytest.mark.parametrize("limits", [(1 << 20, 64 << 20), (50, 100)])
def test_listed_hosts_equal_plain_lookup(spark, monkeypatch, limits):
    monkeypatch.setattr(urls, "DOMAINS_PER_PART", limits[0])
    monkeypatch.setattr(urls, "MOST_FILTER_BYTES", limits[1])
    chance = random.Random(4)
    label = lambda: "".join(chance.choices("abc", k=chance.randrange(1, 4)))
    hosts = [".".join(label() for _ in range(chance.randrange(1, 5))) for _ in range(800)] + ["", None, ".", "a..b", "a."]
    known = sorted({d for h in hosts for d in above(h or "")})
    listed = set(chance.sample(known, 60)) | {"not.in.corpus"}
    rows = spark.createDataFrame([(i, h, "x") for i, h in enumerate(hosts)], "id int, host string, a string")
    table = spark.createDataFrame([(d,) for d in [*listed, *listed, None]], "domain string")
    found = urls.add_listed(rows, table)
    assert found.columns == ["id", "host", "a", "is_listed"]
    assert {r.id: r.is_listed for r in found.collect()} == {
        i: bool(above(h or "") & listed) for i, h in enumerate(hosts)}


def test_verdicts(spark):
    cases = {
        "https://WWW.Example.org/es/1?x=/de/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
        "http://m.casino-win.com/fr/x": ("m.casino-win.com", "/fr/x", "com/fr/", "allow"),
        "http://m.casino-win.com/en/x": ("m.casino-win.com", "/en/x", None, "block"),
        "http://casinos.com/en": ("casinos.com", "/en", None, "allow"),
        "http://É.NET?a://b": ("É.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, rule string")
    hosts = pages.select(urls.split_url("url")[0].alias("host"))
    found = urls.judge_urls(pages.union(pages), urls.unwanted_domains(hosts)).collect()
    assert len(found) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases


def test_no_pages(spark):
    none = spark.createDataFrame([], "url string, domain string")
    assert urls.judge_urls(none, none).isEmpty()
    assert urls.judge_urls(spark.createDataFrame([("http://a.b/c",)], "url string"), none).first().verdict == "allow"
