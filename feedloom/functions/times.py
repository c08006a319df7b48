"""Feed clocks as zone-less wall times.

The numbered feed writes submit times as ``yyyy-MM-dd HH:mm:ss ZONE`` in the
survey service's own clock; the rating target stores that wall time moved
forward a fixed number of hours (Moscow time), and the cursor sent back to the
feed moves it back again.  The offset feed counts epoch seconds and is
filtered by UTC wall time.  Every helper here works on ``TIMESTAMP_NTZ`` and
on text casts, never on ``date_format`` or session-zone conversions, so the
session time zone (daylight saving included) cannot change a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours between the feed's clock and the rating target's clock.
MOSCOW_SHIFT_HOURS = 8

# Shape of a wall time the feeds write: date, one space, time of day.
WALL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_time(text: Column) -> Column:
    """First 19 characters of ``text`` read as ``yyyy-MM-dd HH:mm:ss``.

    The zone token after them is ignored.  Anything that is not a valid
    calendar date and time gives null.
    """
    head = F.substring(text, 1, 19)
    return F.when(head.rlike(WALL_TIME_TEXT), head.try_cast("timestamp_ntz"))


def shift_hours(ts: Column, hours: int) -> Column:
    """Add ``hours`` (may be negative) to a zone-less time, rolling days."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def epoch_to_wall(seconds: Column) -> Column:
    """UTC wall time ``seconds`` after 1970-01-01 00:00:00, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def wall_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zone-less time (seconds kept, no fraction)."""
    return F.substring(ts.cast("string"), 1, 19)


def date_part(ts: Column) -> Column:
    """Date of a zone-less time."""
    return ts.cast("date")


def time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` of a zone-less time."""
    return F.substring(ts.cast("string"), 12, 8)


def cursor_text(ts: Column, sep: str) -> Column:
    """Feed time filter: date, ``sep``, time of day; null stays null."""
    text = ts.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit(sep), F.substring(text, 12, 8))


def parse_cursor_text(text: Column) -> Column:
    """Read a feed time filter back (``+`` is a URL-encoded space)."""
    return wall_time(F.regexp_replace(text, r"\+", " "))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
