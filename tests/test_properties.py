"""Property tests against plain-Python models of the same rules on random inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedkiln.functions.filenames import parse_report_filename
from feedkiln.operators.latest import latest_per_key

REPORTS = {"Fee-Earnings": "commissions", "Fee-Orders": "orders",
           "Fee-DailyTrends": "daily_clicks"}


def python_parse(name):
    """Python model: the checks in order, first failure wins."""
    if not name.endswith(".csv"):
        return None, "suffix"
    parts = name[:-4].split("-")
    if len(parts) != 6:
        return None, "part_count"
    if not all(re.fullmatch(r"[+-]?[0-9]+", parts[i]) for i in (0, 3, 4, 5)):
        return None, "not_integer"
    report = f"{parts[1]}-{parts[2]}"
    if report not in REPORTS:
        return None, "unknown_report"
    try:
        refresh = dt.date(int(parts[3]), int(parts[4]), int(parts[5]))
    except (ValueError, OverflowError):
        return None, "invalid_date"
    return (int(parts[0]), report, REPORTS[report], refresh), None


token = st.one_of(st.sampled_from(["2023", "2025", "+2024", "-1", "0", "02", "9", "13", "31",
                                   "29", "30", "x1", "", "Fee", "Earnings", "Orders",
                                   "DailyTrends", "Bounty", "٣", " 1"]),
                  st.text(alphabet="0123456789-+aF.", max_size=4))
names = st.builds(lambda ts, sep, suffix: sep.join(ts) + suffix,
                  st.lists(token, min_size=1, max_size=7),
                  st.sampled_from(["-", "-", "_"]),
                  st.sampled_from([".csv", ".csv", ".CSV", ".txt", ""]))


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=40))
def test_file_name_parser_matches_python_model(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "n string")
    got = [r["p"] for r in df.select(parse_report_filename("n").alias("p")).collect()]
    for name, row in zip(batch, got):
        parsed, reason = python_parse(name)
        assert row["reject_reason"] == reason, name
        if parsed is not None and -2**31 <= parsed[0] < 2**31:
            assert (row["data_year"], row["report_name"], row["target_table"],
                    row["refresh_date"]) == parsed, name


stamps = st.one_of(st.none(), st.sampled_from([dt.datetime(2024, 1, d, 6) for d in (1, 2, 3)]))
loads = st.sampled_from([dt.datetime(2024, 2, d, 7) for d in (1, 2, 3)])
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["d1", "d2", None]),
                          stamps, loads, st.sampled_from(["1", "2", "3", None])),
                min_size=1, max_size=30)


def python_latest(data):
    """Python model: per key, max by (NULL stamp first, stamp, load, value text)."""
    best = {}
    for key_a, key_b, stamp, load, value in data:
        rank = (stamp is None, stamp or dt.datetime.min, load, value is not None, value or "")
        key = (key_a, key_b)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (key_a, key_b, stamp, load, value))
    return sorted((v for _, v in best.values()), key=repr)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(rows)
def test_latest_per_key_matches_python_model(spark, data):
    df = spark.createDataFrame(data, "a string, b string, s3_run_ts timestamp, "
                                     "wh_loaded_at timestamp, v string")
    got = latest_per_key(df, ["a", "b"], "s3_run_ts", ["wh_loaded_at", "v"]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == python_latest(data)


def python_plain(x):
    """Python model: shortest round-trip digits, written without exponent, at least one
    digit after the point; zero of either sign is 0.0."""
    import decimal
    if x == 0:
        return "0.0"
    text = format(decimal.Decimal(repr(x)), "f")
    if "." not in text:
        text += ".0"
    text = text.rstrip("0")
    return text + "0" if text.endswith(".") else text


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.floats(min_value=1e-15, max_value=1e15),
                          st.floats(min_value=-1e6, max_value=1e6),
                          st.integers(min_value=0, max_value=10**9).map(float)),
                min_size=1, max_size=200))
def test_plain_decimal_is_shortest_round_trip(spark, values):
    from feedkiln.operators.payload import plain_decimal
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(plain_decimal(F.col("v"))).collect()]
    assert got == [python_plain(v) for v in values]


def test_plain_decimal_extremes(spark):
    from feedkiln.operators.payload import plain_decimal
    values = [1.5e-151, 2.5e30, 5.960464477539063e-08, -0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(plain_decimal(F.col("v"))).collect()]
    assert got == [python_plain(v) for v in values[:4]] + [None]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(
    st.from_regex(r"\A-?(0|[1-9][0-9]{0,17})(\.[0-9]{1,18})?\Z"), st.from_regex(r"\A-?[0-9]\.[0-9]{1,17}[eE]-?[0-9]{1,2}\Z"),
    st.sampled_from(["-0", "0.000", "12.50", "100", "-0.00001", "N/A", "", "5.9604644775390625E-8"])), min_size=40, max_size=80))
def test_shortest_decimal_of_text_equals_that_of_its_value(spark, values):
    from feedkiln.operators import payload as pl
    df = spark.createDataFrame([(v,) for v in values], "v string")
    value = F.when(F.col("v").rlike(pl.ANY_NUMBER), F.col("v").try_cast("double"))
    long = pl.is_long_number(F.col("v"))
    found = df.select("v", pl.plain_decimal(value), pl.shortest_decimal(F.col("v")),
                      F.when(~long, pl.shortest_decimal(F.col("v"), any_long=False)), long).collect()
    for text, want, got, native, is_long in found:
        assert got == want, text
        assert is_long or native == want, text
