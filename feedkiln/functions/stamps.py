"""Run stamps: the 14-digit UTC ``yyyyMMddHHmmss`` label of a landing run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyMMddHHmmss"
RUN_KEY_PATTERN = r"(^|/)run_ts=([^/]*)(/|$)"


def stamp_to_ts(c: Column | str) -> Column:
    """Parse a 14-digit run stamp as a UTC timestamp; NULL unless exactly 14 valid digits."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{14}\z"), F.try_to_timestamp(c, F.lit(STAMP_FORMAT)))


def ts_to_stamp(c: Column | str) -> Column:
    """Format a timestamp as a run stamp, dropping fractions of a second."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, STAMP_FORMAT)


def parse_run_key(c: Column | str) -> Column:
    """The ``run_ts=`` segment of an object key, or NULL when the key has none."""
    c = F.col(c) if isinstance(c, str) else c
    value = F.regexp_extract(c, RUN_KEY_PATTERN, 2)
    return F.when(c.rlike(RUN_KEY_PATTERN), value)
