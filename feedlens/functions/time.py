"""Event-time parsing and calendar functions.

Event times are kept as ``timestamp_ntz``: the wall clock as written, with any zone or
offset ignored.  Landing stamps are real instants; :func:`utc_wall_clock` reads them as
UTC wall clocks whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, 'T' or one space, HH:MM:SS, up to six fraction digits, optional Z or offset;
# group 1 is the wall clock without the zone.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"

WEEK_CODES = ("sun1", "mon0", "mon1")


def parse_event_time(col: Column | str) -> Column:
    """Zone-less event time; other layouts and impossible dates give NULL, never an error.

    One regular-expression pass extracts the wall clock (empty when the layout does not
    match) and ``try_cast`` rejects impossible dates and times."""
    text = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(text, EVENT_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def utc_wall_clock(col: Column | str) -> Column:
    """An instant (``timestamp``) as its UTC wall clock (``timestamp_ntz``)."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def day_of_week(ts: Column, week: str = "sun1") -> Column:
    """Weekday number: ``sun1`` Sunday 1..Saturday 7, ``mon0`` Monday 0..Sunday 6,
    ``mon1`` Monday 1..Sunday 7."""
    if week == "sun1":
        return F.dayofweek(ts)
    if week == "mon0":
        return F.weekday(ts)
    if week == "mon1":
        return F.weekday(ts) + 1
    raise ValueError(f"week must be one of {WEEK_CODES}, got {week!r}")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond fractions, for two ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch; a ``timestamp_ntz`` is read as a UTC wall clock."""
    return F.unix_timestamp(ts)


def full_hour(ts: Column | str) -> Column:
    """The start of the hour a ``timestamp_ntz`` lies in, whatever the session time zone is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    past = F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))
    return ts - past
