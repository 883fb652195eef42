"""Date parsing and arithmetic used by the reports.

All expressions are independent of the session time zone: instants are parsed with their offsets,
naive dates become ``timestamp_ntz`` through ``date``, and shifts add exact seconds.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of a module's ``mod_time``: local date and time followed by a +hhmm offset.
MOD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"
# Format of a module's ``disclosure_date``: a calendar date without zone.
DISCLOSURE_FORMAT = "yyyy-MM-dd"
# Strict ISO-8601 with an offset or Z, optional fraction, as git's %aI and %cI print it.
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_by_offset(ts: Column | str, offset_seconds: Column | str) -> Column:
    """``ts`` plus the offset in seconds; null when either is null."""
    return F.timestamp_add("SECOND", _c(offset_seconds), _c(ts))


def earlier_of(a: Column | str, b: Column | str) -> Column:
    """The earlier of two timestamps, ignoring a null one (``least`` skips nulls)."""
    return F.least(_c(a), _c(b))


def parse_mod_time(text: Column | str) -> Column:
    """``2021-04-01 14:17:28 +0200`` as the instant it names; null when unparsable."""
    return F.try_to_timestamp(_c(text), F.lit(MOD_TIME_FORMAT))


def parse_naive_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` as midnight without zone (``timestamp_ntz``); null when unparsable."""
    return F.try_to_date(_c(text), DISCLOSURE_FORMAT).cast("timestamp_ntz")


def parse_iso_instant(text: Column | str) -> Column:
    """Strict ISO-8601 text with an offset (``2020-01-10T10:00:00+02:00``) as an instant."""
    return F.try_to_timestamp(_c(text), F.lit(ISO_OFFSET_FORMAT))


def iso_offset_seconds_west(text: Column | str) -> Column:
    """Offset of ISO-8601 text in seconds west of UTC, as git stores it: ``+02:00`` gives -7200."""
    t = _c(text)
    m = r"([+-])(\d{2}):?(\d{2})$"
    sign = F.regexp_extract(t, m, 1)
    secs = F.regexp_extract(t, m, 2).cast("int") * 3600 + F.regexp_extract(t, m, 3).cast("int") * 60
    return (
        F.when(t.endswith("Z"), F.lit(0))
        .when(sign == "+", -secs)
        .when(sign == "-", secs)
        .otherwise(F.lit(None).cast("int"))
    )


def recent_cutoff(as_of: dt.date | str, tz: str, days: int) -> dt.datetime | None:
    """Midnight at the start of ``as_of`` in zone ``tz`` minus ``days``, as a UTC instant.

    ``None`` when ``days`` is zero or negative, meaning no cutoff.
    """
    if days <= 0:
        return None
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    local_midnight = dt.datetime.combine(as_of, dt.time(0, 0), tzinfo=ZoneInfo(tz))
    return (local_midnight - dt.timedelta(days=days)).astimezone(dt.timezone.utc)
