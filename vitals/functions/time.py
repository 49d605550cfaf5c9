"""Calendar days, instants and durations.

Each source has its own notion of "day", and they are deliberately not
unified:

* Apple: the date written in the local wall-clock text (:func:`wall_clock_day`).
* Google: UTC time plus the row's own offset, or UTC when it has none
  (:func:`offset_day`).
* Withings: the UTC date of an epoch (:func:`epoch_utc_date_text`).
* Weather: the location's own date, as sent.

An interval always belongs wholly to the day it starts on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_ZONE_SUFFIX = r"([+-]\d\d:?\d\d)$"


def utc_wall_clock(text: Column | str) -> Column:
    """RFC 3339 text to a ``TIMESTAMP_NTZ`` holding the UTC wall clock.

    ``...Z`` and zone-less text is read directly, independent of the session
    time zone; text with a numeric offset is read as an instant first.
    Malformed text fails the query (ANSI mode), as dates are strict.
    """
    t = _col(text)
    return F.when(t.rlike(_ZONE_SUFFIX), t.cast("timestamp").cast("timestamp_ntz")).otherwise(
        t.cast("timestamp_ntz")
    )


def offset_day(text: Column | str, offset_s: Column | str) -> Column:
    """Local calendar day of a UTC time: UTC plus ``offset_s`` seconds (0 if NULL)."""
    shifted = F.timestamp_add("SECOND", F.coalesce(_col(offset_s), F.lit(0)), utc_wall_clock(text))
    return F.to_date(shifted)


def wall_clock_day(text: Column | str) -> Column:
    """The date written in local text such as ``2026-01-01 07:00:00 +0100``."""
    return F.substring(_col(text), 1, 10).cast("date")


def parse_zoned(text: Column | str) -> Column:
    """``2026-01-02 07:00:00 +0100`` to an instant; malformed text fails the query."""
    return F.to_timestamp(_col(text), "yyyy-MM-dd HH:mm:ss Z")


def minute_boundaries(start: Column, end: Column) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    10:00:50 to 10:01:10 gives 1 (a plain minute difference would give 0).
    """
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))


def civil_date_text(year: Column, month: Column, day: Column) -> Column:
    """Civil date parts to zero-padded ``YYYY-MM-DD`` text; NULL if any part is."""
    return F.when(
        year.isNotNull() & month.isNotNull() & day.isNotNull(),
        F.format_string("%04d-%02d-%02d", year, month, day),
    )


def epoch_utc_date_text(seconds: Column | str) -> Column:
    """UTC date of epoch seconds as ``YYYY-MM-DD``; NULL for NULL or 0."""
    s = _col(seconds)
    days = F.floor(s / F.lit(86400)).cast("int")
    return F.when(s.isNotNull() & (s != 0), F.date_from_unix_date(days).cast("string"))


def round_half_away(x: Column, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Scaling first and rounding to an integer avoids the decimal detour of
    ``round(x, n)``, whose result can differ from ordinary float rounding.
    """
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)
