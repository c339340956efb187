"""Timestamp parsing and elapsed-time arithmetic.

Exports carry timestamps as zone-less text.  The models read that text as
UTC (the session zone must be UTC, see :mod:`dispatchlens.session`) and never
shift it; :func:`local_time` is the separate conversion to São Paulo clock
time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of every timestamp in the exports.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text becomes NULL; other values pass through."""
    return F.nullif(_col(c), F.lit(""))


def parse_ts(c, strict: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a timestamp.

    NULL and empty text give NULL.  Any other text that does not match the
    layout fails the job when ``strict`` (whatever the session's ANSI
    setting), and gives NULL otherwise.
    """
    text = blank_to_null(c)
    parsed = F.try_to_timestamp(text, F.lit(TS_FORMAT))
    if not strict:
        return parsed
    bad = text.isNotNull() & parsed.isNull()
    return F.when(
        bad, F.raise_error(F.concat(F.lit("unparseable timestamp text: "), text))
    ).otherwise(parsed)


def _elapsed_seconds(start, end) -> Column:
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` as a double.

    Truncated toward zero, negative when ``end`` is earlier, NULL when either
    side is NULL.  This is elapsed time, not a count of calendar boundaries:
    23:00 to 01:00 the next day is 0 days.
    """
    return (_elapsed_seconds(start, end) / SECONDS_PER_DAY).cast("long").cast("double")


def elapsed_hours(start, end) -> Column:
    """Exact elapsed hours from ``start`` to ``end``; negative when earlier."""
    return _elapsed_seconds(start, end) / float(SECONDS_PER_HOUR)


def local_time(c, zone: str = "America/Sao_Paulo") -> Column:
    """Wall-clock time in ``zone`` of a UTC instant, as a zone-less timestamp.

    Daylight-saving rules of the zone at that instant apply.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c).cast("timestamp_ntz"))


def month_text(c) -> Column:
    """``yyyy-MM`` text of a timestamp, NULL for NULL."""
    return F.date_format(_col(c), "yyyy-MM")
