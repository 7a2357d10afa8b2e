"""Durations as integer milliseconds, and the clock text they are shown as.

Lap and split times arrive as ``HH:mm:ss[.fffffff]`` text and are stored as
integer milliseconds, truncating the fraction.  Results are shown in the
timing clock format: the value wraps at 24 hours and is rounded to its
1/300 s clock tick before being written ``HH:mm:ss:SSS``, so the last digit
is 0, 3 or 7.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000

# HH 00-23, mm and ss 00-59, then optionally '.' and one to seven digits.
CLOCK_PATTERN = r"\A([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.([0-9]{1,7}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(x: Column, n: int) -> Column:
    # x is non-negative and below 2**53 here, so the double quotient is exact.
    return F.floor(x / F.lit(n)).cast("long")


def clock_text(ms: Column | str) -> Column:
    """Wrapped clock text of a signed millisecond value; NULL stays NULL."""
    w = F.pmod(_col(ms).cast("long"), F.lit(DAY_MS))
    ticks = F.pmod(_div(_div(w * 3 + 5, 10) * 10 + 1, 3), F.lit(DAY_MS))
    return F.when(w.isNotNull(), F.format_string(
        "%02d:%02d:%02d:%03d",
        _div(ticks, 3_600_000), F.pmod(_div(ticks, 60_000), F.lit(60)),
        F.pmod(_div(ticks, 1000), F.lit(60)), F.pmod(ticks, F.lit(1000))))


def clock_is_valid(text: Column | str) -> Column:
    """True for well-formed clock text, False for malformed, NULL for NULL."""
    return _col(text).rlike(CLOCK_PATTERN)


def clock_ms(text: Column | str) -> Column:
    """Milliseconds of clock text already known to be valid.

    A valid clock has fixed positions: hours, minutes and seconds at 1, 4
    and 7, and the fraction from 10, of which the first three digits count.
    """
    t = _col(text)
    fraction = F.substring(F.rpad(F.substring(t, 10, 3), 3, "0"), 1, 3)
    return (F.substring(t, 1, 2).cast("long") * 3_600_000 + F.substring(t, 4, 2).cast("long") * 60_000
            + F.substring(t, 7, 2).cast("long") * 1000 + fraction.cast("long"))


def parse_clock(text: Column | str) -> Column:
    """Milliseconds of valid clock text; NULL for NULL or malformed text."""
    return F.when(clock_is_valid(text), clock_ms(text))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, whatever the session or process time zone."""
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp.

    Built from the date and time fields, so no session time zone takes part:
    a wall-clock time that a zone skips (a daylight-saving gap) still counts
    as written.
    """
    t = _col(ts)
    return (F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000
            + F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000
            + F.second(t).cast("long") * 1_000_000 + F.date_format(t, "SSSSSS").cast("long"))


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01, truncating the sub-millisecond digits."""
    return F.floor(epoch_micros(ts) / 1000).cast("long")


def ms_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in milliseconds, counting millisecond boundaries.

    Both sides are truncated to the millisecond first, so 12:00:00.0011 minus
    12:00:00.0009 is 1.
    """
    return epoch_millis(later) - epoch_millis(earlier)
