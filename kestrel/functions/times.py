"""Time parsing for the trip log and the rating log.

Trip times are wall-clock text with no zone. They are parsed strictly and read as UTC
whatever the session time zone is: the text gets a ``' Z'`` suffix and the pattern an
offset field, so no daylight-saving gap of the session zone can shift a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted for trip times and for time-range bounds.
WALL_CLOCK_PATTERN = "yyyy-M-d H:m:s"
DAY_FIRST_PATTERN = "d-M-yyyy"

# Match times carry their offset from UTC.
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssxx"

_EPOCH_TEXT = "1970-01-01 00:00:00"


def wall_clock_millis(col: Column | str, pattern: str = WALL_CLOCK_PATTERN) -> Column:
    """Milliseconds since the epoch of wall-clock text read as UTC; NULL unless it parses.

    Only text of exactly ``pattern`` naming a real date and time parses: a fraction of a
    second, an impossible date or hour, another layout or an empty string give NULL.
    """
    text = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(pattern + " X"))
    return F.unix_millis(parsed)


def millis_to_ntz(col: Column | str) -> Column:
    """A zoneless timestamp from milliseconds since 1970-01-01 00:00:00."""
    ms = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", ms, F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))


def wall_clock_ntz(col: Column | str, pattern: str = WALL_CLOCK_PATTERN) -> Column:
    """Wall-clock text as a zoneless timestamp, NULL unless it parses."""
    return millis_to_ntz(wall_clock_millis(col, pattern))


def to_epoch_millis(col: Column | str) -> Column:
    """Date text to epoch milliseconds: with a space it is ``yyyy-M-d H:m:s``, else day-first ``d-M-yyyy``."""
    text = F.col(col) if isinstance(col, str) else col
    return (
        F.when(text.contains(" "), wall_clock_millis(text))
        .otherwise(F.unix_millis(F.try_to_timestamp(F.concat(text, F.lit(" Z")),
                                                    F.lit(DAY_FIRST_PATTERN + " X"))))
    )


def instant_millis(col: Column | str) -> Column:
    """Milliseconds since the epoch of text like ``2025-01-31T18:05:00+0000``; NULL unless it names a real time."""
    text = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(F.try_to_timestamp(text, F.lit(INSTANT_PATTERN)))


def trip_duration_ms(start: Column | str, end: Column | str) -> Column:
    """End minus start of two zoneless timestamps, in milliseconds, signed; NULL if either is NULL.

    The session time zone has no effect: the difference of zoneless times is an interval.
    """
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    apart = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(part), apart) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (((days * 24 + hours) * 60 + minutes) * 60_000 + seconds * 1000).cast("long")


def epoch_seconds_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds as an instant (``TIMESTAMP``)."""
    return F.timestamp_seconds(col)


def parse_bound(text: str) -> dt.datetime:
    """A time-range bound given as text, parsed once on the client.

    Text with a space is ``yyyy-M-d H:m:s``; otherwise it is a day-first date
    ``d-M-yyyy``, meaning midnight at the start of that day. Bad text raises ``ValueError``.
    """
    text = text.strip()
    if " " in text:
        day, clock = text.split(" ", 1)
        y, mo, d = (int(p) for p in day.split("-"))
        h, mi, s = (int(p) for p in clock.split(":"))
        return dt.datetime(y, mo, d, h, mi, s)
    d, mo, y = (int(p) for p in text.split("-"))
    return dt.datetime(y, mo, d)
