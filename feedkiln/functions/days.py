"""Calendar days and device categories of viewer events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedkiln.registry import ACCEPTED_DEVICES

REPORT_TIME_ZONE = "America/Los_Angeles"


def report_day(ts: Column | str) -> Column:
    """The Pacific calendar date of a UTC instant (the analytics reports' day).

    Requires the session time zone to be UTC (see ``feedkiln.session.configure``).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.from_utc_timestamp(ts, REPORT_TIME_ZONE))


def normalize_device(c: Column | str) -> Column:
    """Trim and upper-case a device; NULL or unknown values become UNKNOWN_PLATFORM."""
    c = F.col(c) if isinstance(c, str) else c
    norm = F.upper(F.trim(c))
    return F.when(norm.isin(*ACCEPTED_DEVICES), norm).otherwise(F.lit("UNKNOWN_PLATFORM"))
