"""Report payloads: header names plus positional rows, as returned by the analytics API.

A payload is JSON ``{"columnHeaders": [{"name": ...}, ...], "rows": [[...], ...]}``.
It is parsed once with ``from_json``; rows are read as text so each number keeps the
way it was written (``12`` versus ``12.0``), and positions of the wanted headers are
resolved once per payload before the rows are exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkiln.session import stored

PAYLOAD_TEXT = "struct<columnHeaders: array<struct<name: string>>, rows: array<array<string>>>"
PAYLOAD_VARIANT = "struct<rows: array<array<variant>>>"
INTEGER_TEXT = r"^-?[0-9]+\z"
PLAIN_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
ANY_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Two numbers of so many digits are never read as the same double, so these digits are the
# shortest text of it.
SAFE_DIGITS = 15

# API column -> typed output column and type of the decoded report rows.
DECODED = [
    ("day", "day", "string"), ("deviceType", "device_type", "string"),
    ("views", "views", "bigint"), ("engagedViews", "engaged_views", "bigint"),
    ("estimatedMinutesWatched", "minutes_watched", "bigint"),
    ("estimatedRevenue", "revenue", "double"), ("likes", "likes", "bigint"),
    ("dislikes", "dislikes", "bigint"), ("shares", "shares", "bigint"),
    ("comments", "comments", "bigint"), ("subscribersGained", "subscribers_gained", "bigint"),
    ("subscribersLost", "subscribers_lost", "bigint"),
]
API_COLUMNS = [api for api, _, _ in DECODED]


def numeric_value(text: Column, kind: str) -> Column:
    """The numeric value of JSON number text: bigint of the value (12.0 gives 12) or double."""
    if kind == "double":
        return text.try_cast("double")
    if kind == "bigint":
        return text.try_cast("decimal(38,6)").cast("bigint")
    return text


def payload_rows(responses: DataFrame, columns: Sequence[str] = API_COLUMNS,
                 carry: Sequence[str] = ("run_ts", "report", "video_id", "fetched_at")
                 ) -> DataFrame:
    """One row per element of ``rows``, with each API column's text (NULL when the header
    is absent or the value is a JSON null) and the 0-based ``row_index``.

    Payloads without rows, or with an empty list, yield nothing."""
    parsed = responses.select(*carry, F.from_json("payload", PAYLOAD_TEXT).alias("p"))
    names = F.transform("p.columnHeaders", lambda h: h["name"])
    located = parsed.select(
        *carry, F.col("p.rows").alias("rows"),
        *[F.array_position(names, c).cast("int").alias(f"_pos_{c}") for c in columns])
    exploded = located.select(*carry, *[f"_pos_{c}" for c in columns],
                              F.posexplode("rows").alias("row_index", "row"))
    values = [F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("row", F.col(f"_pos_{c}")))
              .alias(c) for c in columns]
    return exploded.select(*carry, F.col("row_index").cast("int"), *values)


def row_count(payload: Column | str) -> Column:
    """Number of elements of ``rows`` in a payload (0 when absent), without exploding."""
    rows = F.from_json(payload, "struct<rows: array<string>>")["rows"]
    return F.coalesce(F.size(rows), F.lit(0)).cast("bigint")


def decode_report_payload(responses: DataFrame) -> DataFrame:
    """Decoded report rows with typed columns, tagged with the request they answer."""
    rows = payload_rows(responses)
    return rows.select("run_ts", "report", "video_id", "fetched_at", "row_index",
                       *[numeric_value(F.col(api), kind).alias(name)
                         for api, name, kind in DECODED])


def header_names(responses: DataFrame, carry: Sequence[str] = ("run_ts", "report")) -> DataFrame:
    """(carry..., column_name) for every header name of every payload."""
    parsed = responses.select(*carry, F.from_json("payload", PAYLOAD_TEXT).alias("p"))
    return parsed.select(*carry, F.explode("p.columnHeaders.name").alias("column_name"))


def plain_decimal(value: Column) -> Column:
    """Shortest decimal text of a double, without exponent and with at least one digit
    after the point (12.0, 0.0189, 0.00001); zero of either sign is 0.0.

    Python's float repr is the shortest text that reads back as the same double (the
    JVM's is not, for some values), so this runs as an Arrow-batched pandas UDF. It is a
    closure over standard modules only, so executors need nothing but pandas, and the
    loader applies it only to columns of runs that wrote numbers with a point.
    """
    @F.pandas_udf("string")
    def shortest_plain(values: pd.Series) -> pd.Series:
        import decimal

        def one(x):
            if x is None or x != x:
                return None
            if x == 0:
                return "0.0"
            text = format(decimal.Decimal(repr(float(x))), "f")
            if "." not in text:
                return text + ".0"
            text = text.rstrip("0")
            return text + "0" if text.endswith(".") else text

        return values.map(one)

    return shortest_plain(value)


def _digits(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"^-?[0.]*", ""), F.lit("."), F.lit(""))


def is_long_number(text: Column) -> Column:
    """Whether the shortest decimal of a number can't be told from how it is written."""
    short = text.rlike(PLAIN_NUMBER) & (F.length(_digits(text)) <= SAFE_DIGITS)
    return text.rlike(ANY_NUMBER) & ~short


def shortest_decimal(text: Column, any_long: bool = True) -> Column:
    """The ``plain_decimal`` of a number given as text; other text becomes NULL.

    Up to 15 digits lose their trailing zeros and nothing else. Only longer numbers and those
    with an exponent need to be formatted anew; ``any_long`` says whether there may be any.
    """
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+\z", "$1")
    whole = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).when(
        trimmed.contains("."), trimmed).otherwise(F.concat(trimmed, F.lit(".0")))
    short = F.when(_digits(text) == "", "0.0").otherwise(whole)
    if not any_long:
        return F.when(text.rlike(ANY_NUMBER), short)
    return F.when(text.rlike(ANY_NUMBER) & ~is_long_number(text), short).otherwise(
        plain_decimal(F.when(is_long_number(text), text.try_cast("double"))))


def to_raw_text(rows: DataFrame, columns: Sequence[str], unit: Sequence[str]) -> DataFrame:
    """Write number columns as raw-table text, consistently within each load ``unit``.

    If every value of a column within the unit (a run) is written without point or
    exponent, its digits are kept; otherwise every value becomes its ``shortest_decimal``, so
    one run never mixes ``12`` and ``12.0``. What each unit needs is found first and stored,
    one row per unit, so that the planner knows the size of this side of the join; only
    columns with long numbers are formatted in Python.
    """
    flags = stored(rows.groupBy(*unit).agg(
        *[F.bool_and(F.col(c).isNull() | F.col(c).rlike(INTEGER_TEXT)).alias(f"_int_{c}") for c in columns],
        *[F.bool_or(is_long_number(F.col(c))).alias(f"_long_{c}") for c in columns]), "number-formats")
    long = flags.agg(*[F.bool_or(F.col(f"_long_{c}") & ~F.col(f"_int_{c}")).alias(c) for c in columns]).first()
    joined = rows.join(flags, list(unit))
    return joined.select(*[
        F.when(F.col(f"_int_{c}"), F.col(c)).otherwise(
            F.coalesce(shortest_decimal(F.col(c), bool(long[c])), F.col(c))).alias(c)
        if c in columns else F.col(c) for c in rows.columns])


def _is_number(cell: Column) -> Column:
    """A JSON number, by the type its parsed value has."""
    return F.coalesce(cell["kind"].rlike(r"^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.lit(False))


def value_types(responses: DataFrame) -> DataFrame:
    """Per payload and header name, how its values are written: integer, float, text, null.

    Rows are parsed twice: as text (which keeps '12.0' apart from '12') and as variant
    (which tells strings and JSON nulls from numbers). Counting runs over array functions
    per header, so rows are never exploded.
    """
    parsed = responses.select(
        "run_ts", "report", F.from_json("payload", PAYLOAD_TEXT).alias("t"),
        F.from_json("payload", PAYLOAD_VARIANT).alias("v"))
    per_header = parsed.select(
        "run_ts", "report", F.col("t.rows").alias("trows"), F.col("v.rows").alias("vrows"),
        F.posexplode("t.columnHeaders.name").alias("pos", "column_name"))
    at = F.col("pos") + 1
    texts = F.transform(F.coalesce("trows", F.array()), lambda r: F.try_element_at(r, at))
    kinds = F.transform(F.coalesce("vrows", F.array()),
                        lambda r: F.schema_of_variant(F.try_element_at(r, at)))
    cells = per_header.select("run_ts", "report", "column_name",
                              F.arrays_zip(texts.alias("text"), kinds.alias("kind"))
                              .alias("cells"))
    return cells.select(
        "run_ts", "report", "column_name",
        F.size(F.filter("cells", lambda x: _is_number(x) & x["text"].rlike(INTEGER_TEXT)))
        .alias("n_integer_values"),
        F.size(F.filter("cells", lambda x: _is_number(x) & ~x["text"].rlike(INTEGER_TEXT)))
        .alias("n_float_values"),
        F.size(F.filter("cells", lambda x: x["kind"] == "STRING")).alias("n_text_values"),
        F.size(F.filter("cells", lambda x: x["kind"] == "VOID")).alias("n_null_values"))
