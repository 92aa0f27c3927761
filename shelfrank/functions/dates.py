"""Date helpers.

Dates are UTC calendar days.  Expressions that turn timestamps into days or build the
daily run's start instant go through epoch seconds, so they give the same answer
whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The daily run for recommendation date R starts at R 01:45:00 UTC.
RUN_START_SECONDS = 1 * 3600 + 45 * 60
SECONDS_PER_DAY = 86400

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(text: str | _dt.date) -> _dt.date:
    """Parse ``YYYY-MM-DD`` strictly; anything else raises ``ValueError``."""
    if isinstance(text, _dt.datetime):
        raise ValueError(f"expected a date, got a timestamp: {text!r}")
    if isinstance(text, _dt.date):
        return text
    if not isinstance(text, str) or not _ISO_DAY.match(text):
        raise ValueError(f"not a YYYY-MM-DD date: {text!r}")
    return _dt.date.fromisoformat(text)


def day_lit(day: str | _dt.date) -> Column:
    return F.lit(parse_day(day))


def as_of_day(as_of: str | _dt.date | None = None) -> Column:
    """The reader's day: the given date, or today's UTC date when none is given."""
    return utc_day(F.current_timestamp()) if as_of is None else F.lit(parse_day(as_of))


def day_range(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """All calendar days from ``start`` to ``end`` inclusive."""
    s, e = parse_day(start), parse_day(end)
    return [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def run_start(reco_date: Column) -> Column:
    """Start instant of the daily run for a recommendation date: that day 01:45 UTC."""
    return F.timestamp_seconds(F.unix_date(reco_date).cast("long") * SECONDS_PER_DAY + RUN_START_SECONDS)


def first_run_after(received_at: Column) -> Column:
    """Earliest recommendation date whose run starts strictly after ``received_at``."""
    shifted = F.unix_micros(received_at) - F.lit(RUN_START_SECONDS * 1_000_000)
    return F.date_add(
        F.date_from_unix_date(F.floor(shifted / (SECONDS_PER_DAY * 1_000_000)).cast("int")), 1
    )
