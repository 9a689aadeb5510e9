"""Strict text-to-type casts for raw report text.

Raw tables keep every business value as text. Staging casts them strictly: a value that
is not exactly an integer, a decimal number or an ISO date fails the job instead of
silently becoming NULL or being trimmed. The checks are regular expressions plus
``try_cast`` so the work stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits.
INT_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with at most one decimal point, at least one digit.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A calendar date written YYYY-MM-DD.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_null(c: Column | str) -> Column:
    """The 32-bit integer written by ``c``, or NULL when it is not a plain integer."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def money_or_null(c: Column | str) -> Column:
    """``c`` as decimal(10,2), halves rounded away from zero, or NULL when malformed."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(10,2)"))


def date_or_null(c: Column | str) -> Column:
    """``c`` as a date when it is a valid calendar date written YYYY-MM-DD."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_bad_int(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & int_or_null(c).isNull()


def is_bad_money(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & money_or_null(c).isNull()


def is_bad_date(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & date_or_null(c).isNull()


#: Kind of a strict cast -> SQL type, pattern of well-formed text, and its description.
STRICT = {
    "int": ("int", INT_TEXT, "a 32-bit integer"),
    "money": ("decimal(10,2)", DECIMAL_TEXT, "a decimal(10,2) amount"),
    "date": ("date", ISO_DATE_TEXT, "a YYYY-MM-DD date"),
    "flag": ("boolean", r"^[01]\z", "0 or 1"),
}


def strict_sql(column: str, kind: str) -> str:
    """SQL text that casts a text column strictly: NULL stays NULL, malformed text fails."""
    target, pattern, what = STRICT[kind]
    c, cast = f"`{column}`", f"try_cast(`{column}` AS {target})"
    return (f"CASE WHEN {c} IS NULL OR {c} RLIKE r'{pattern}' AND {cast} IS NOT NULL THEN {cast} "
            f"ELSE raise_error(concat('{column}: not {what}: ', {c})) END")


def strict_int(column: str) -> Column:
    """Cast text to int; anything but a plain 32-bit integer fails."""
    return F.expr(strict_sql(column, "int"))


def strict_money(column: str) -> Column:
    """Cast text to decimal(10,2), rounding halves away from zero."""
    return F.expr(strict_sql(column, "money"))


def leading_date(c: Column | str) -> Column:
    """The date at the start of ``c`` (YYYY-MM-DD, anything may follow), else NULL."""
    c = _col(c)
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def text_to_year(c: Column | str) -> Column:
    """Year of a text date that starts with YYYY-MM-DD, else NULL."""
    return F.year(leading_date(c))
