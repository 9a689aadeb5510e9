"""Personal data in texts: fixed formats, and identifiers that their context gives away.

Addresses and numbers of known formats are found by their form. Values of known formats
also serve as seeds: labels that usually stand before them ("password=") become patterns,
and what else follows a trusted pattern is an identifier too, whatever its form. Patterns
and values are scored in turn over the graph of which label stands before which value.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkiln.llm.storage import Stash
from feedkiln.llm.texts import add_text_columns

KINDS = ("email", "ip", "card", "phone", "secret")

#: Rounds of scoring, and what a pattern needs to be trusted.
ROUNDS = 3
LEAST_VALUES = 3
LEAST_CONFIDENCE = 0.6

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A whole value behind a separator such as ``=``, ``:`` or a quote.
_LABELLED = re.compile(r"[:=#][ \t:=#\"'(]*([^\s\"'<>(),;]{6,})")
_LABEL = re.compile(r"[A-Za-z][A-Za-z_-]{1,29}[ \t\"']{0,2}$")
#: Forms of access keys and of random hexadecimal strings.
_KEY = re.compile(r"AKIA[0-9A-Z]{16}|(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{16,}")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of e-mail and IP addresses, card and phone numbers."""
    spans, free = [], 0
    for m in _AT.finditer(text) if "@" in text else ():
        # The part before @ reaches back to the end of the last match or the last @.
        free = max(free, text.rfind("@", free, m.start()) + 1)
        start = free + len(text[free:m.start()].rstrip(_LOCAL))
        if start < m.start():
            spans.append(("email", start, m.end()))
            free = m.end()
        else:
            free = m.start() + 1
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in (_PHONE.finditer(text) if "+" in text else ())
              if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def labelled_values(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str, int, int, bool, bool]]:
    """(label, value, start, end, seed, known) of values with a digit that follow a label."""
    found = []
    for m in _LABELLED.finditer(text):
        start, end = m.span(1)
        value = m[1].rstrip(".:!?")
        end = start + len(value)
        label = _LABEL.search(text, max(0, m.start() - 32), m.start())
        if label and any(map(str.isdigit, value)):
            known = any(s < end and start < e for _, s, e in spans)
            found.append((" ".join(text[label.start():start].lower().split()), value, start, end,
                          known or bool(_KEY.fullmatch(value)), known))
    return found


def trusted_labels(values: DataFrame) -> DataFrame:
    """The labels behind which identifiers stand.

    ``values`` has distinct (label, value, seed) rows. A label's confidence is the mean of
    its values'. Seeds have 1, and other values what the best of their other labels has, so
    that no label is trusted for what only it says.
    """
    scored = values.withColumn("trust", F.col("seed").cast("double"))
    by_value = Window.partitionBy("value").orderBy(F.desc("confidence"), "label")
    all_labels = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for _ in range(ROUNDS):
        labels = scored.groupBy("label").agg(F.avg("trust").alias("confidence"), F.count("*").alias("n"))
        said = values.join(labels.where(F.col("n") >= LEAST_VALUES).drop("n"), "label", "left")
        others = F.when(F.row_number().over(by_value) == 1, F.nth_value("confidence", 2).over(all_labels)).otherwise(
            F.first("confidence").over(all_labels))
        scored = said.withColumn("trust", F.greatest(F.col("seed").cast("double"), F.coalesce(others, F.lit(0.0)))).drop(
            "confidence")
    return labels.where((F.col("n") >= LEAST_VALUES) & (F.col("confidence") >= LEAST_CONFIDENCE)).select("label")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row; spans are (kind, start, end) in code points.

    Spans of known formats come first, by kind, then start; identifiers found by context
    follow as ``secret``. Null and empty texts have no spans. Repeated rows each give a row.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    value = T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType()),
                          *span.fields[1:], T.StructField("seed", T.BooleanType()),
                          T.StructField("known", T.BooleanType())])

    def compute(texts: list[bytes]) -> list:
        decoded = [t.decode("utf-8", "replace") for t in texts]
        spans = list(map(known_formats, decoded))
        values = [labelled_values(t, s) for t, s in zip(decoded, spans, strict=True)]
        return [[[dict(zip(span.names, s, strict=True)) for s in row] for row in spans],
                [[dict(zip(value.names, v, strict=True)) for v in row] for row in values]]

    stash = Stash(docs.sparkSession, "personal-data")
    found = stash.keep(add_text_columns(
        docs, "text", ["doc_id"], lambda: compute,
        [T.StructField("spans", T.ArrayType(span)), T.StructField("labelled", T.ArrayType(value))])
        .withColumn("row", F.monotonically_increasing_id()))
    values = found.select("row", F.explode("labelled").alias("v")).select("row", "v.*")
    graph = stash.keep(values.groupBy("label", "value").agg(F.max("seed").alias("seed")))
    secrets = (values.where("not known").join(trusted_labels(graph), "label").groupBy("row")
               .agg(F.sort_array(F.collect_list(F.struct(F.lit("secret").alias("kind"), "start", "end")))
                    .alias("secrets")))
    return (found.join(secrets, "row", "left")
            .select("doc_id", F.expr("concat(spans, coalesce(secrets, array()))").alias("spans")))


def summarise_personal_data(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the known formats, and all spans as text."""
    text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.selectExpr(
        "doc_id", *[f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint) as n_{k}" for k in KINDS[:-1]],
        f"sha2({text.format('''filter(spans, s -> s.kind <> 'secret')''')}, 256) as base_sha256",
        f"{text.format('spans')} as spans", "cast(size(filter(spans, s -> s.kind = 'secret')) as bigint) as n_secret")
