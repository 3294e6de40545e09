"""Time expressions on zone-less timestamps.

Post and price times are UTC wall-clock values stored as TIMESTAMP_NTZ.  The
helpers below work on microseconds since the epoch computed between two NTZ
values, so their results never depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SECONDS = {
    "second": 1, "seconds": 1, "minute": 60, "minutes": 60,
    "hour": 3600, "hours": 3600, "day": 86400, "days": 86400,
}
# ISO 8601 durations used by the upstream query API, and pandas offset
# aliases used by the original resampler, with their width in seconds.
_ALIASES = {
    "PT1M": 60, "PT15M": 900, "PT1H": 3600, "P1D": 86400,
    "1T": 60, "15T": 900, "60T": 3600, "240T": 14400, "1H": 3600, "4H": 14400, "1D": 86400,
}


def period_seconds(period: str | int) -> int:
    """Width of a bucket period such as "15 minutes", "PT15M", "240T" or 900.

    Only periods that divide a day are accepted, so every bucket grid starts
    at midnight UTC whatever the first timestamp is.
    """
    if isinstance(period, int):
        secs = period
    elif period in _ALIASES:
        secs = _ALIASES[period]
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", period)
        if not m or m.group(2).lower() not in _UNIT_SECONDS:
            raise ValueError(f"unknown period {period!r}")
        secs = int(m.group(1)) * _UNIT_SECONDS[m.group(2).lower()]
    if secs <= 0 or 86400 % secs:
        raise ValueError(f"period {period!r} must divide 24 hours")
    return secs


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of an NTZ timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(col) if isinstance(col, str) else col)


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of epoch_micros, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def time_floor(col: str | Column, period: str | int = "15 minutes") -> Column:
    """Start of the bucket of width `period` that holds the timestamp."""
    step = period_seconds(period) * 1_000_000
    us = epoch_micros(col)
    return from_epoch_micros(us - F.pmod(us, F.lit(step)))


def week_start(col: str | Column) -> Column:
    """Monday of the week holding the timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    d = F.to_date(c)
    # dayofweek: Sunday = 1 ... Saturday = 7; Monday is 0 days back.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds, fractional, for NTZ timestamps."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / 1e6


_TEXT_TIME = (
    r"^\s*(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?"
    r"(Z|[+-]\d{2}:?\d{2})?\s*$"
)


def parse_utc_text(col: str | Column) -> Column:
    """Read a text timestamp as a UTC TIMESTAMP_NTZ, NULL when unreadable.

    Accepts 'YYYY-MM-DD HH:MM:SS' and the 'T' form, an optional fraction and
    an optional 'Z' or +HH:MM / -HH:MM offset, which is converted to UTC.  Text
    without a zone is taken as UTC.  Impossible dates give NULL.
    """
    s = F.col(col) if isinstance(col, str) else col

    def part(i: int) -> Column:
        return F.regexp_extract(s, _TEXT_TIME, i)

    ok = s.rlike(_TEXT_TIME)
    frac = F.when(part(7) == "", F.lit("0")).otherwise(F.concat(F.lit("0"), part(7)))
    seconds = part(6).cast("int").cast("decimal(16,6)") + F.substring(frac, 1, 8).cast("decimal(16,6)")
    base = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds)
    zone = part(8)
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    offset_min = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")))
    valid = ok & (part(6).cast("int") < 60) & (part(4).cast("int") < 24)
    return F.when(valid, F.timestamp_add("MINUTE", -offset_min, base))
