"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import _col


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS`` or ``YYYY-MM-DD`` into a
    timestamp without time zone.  NULL, empty or unparseable text gives NULL.

    The cast is independent of the session time zone, so no instant conversion (and
    no daylight-saving gap) is involved.
    """
    c = _col(c)
    return F.when(F.trim(c) != "", c.try_cast("timestamp_ntz"))


def is_valid_timestamp_text(c: Column | str) -> Column:
    """True when the text is exactly ``YYYY-MM-DD HH:MM:SS`` and names a real instant."""
    c = _col(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return shaped & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def is_valid_date_text(c: Column | str) -> Column:
    """True when the text is exactly ``YYYY-MM-DD`` and names a real day."""
    c = _col(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return shaped & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def year_week(c: Column | str) -> tuple[Column, Column]:
    """Calendar year and the Monday-based week number that never crosses the year.

    With ``j`` the weekday of 1 January (Monday 0), the week is
    ``floor((day_of_year - 1 + j) / 7)`` plus one when ``j <= 3``; it runs 0..53.
    2021-01-01 is week 0, 2021-01-04 week 1, 2024-12-30 week 53.  Spark's
    ``weekofyear`` (ISO weeks) differs at year boundaries.
    """
    d = F.to_date(_col(c))
    j = F.weekday(F.trunc(d, "year"))
    week = F.floor((F.dayofyear(d) - 1 + j) / 7) + F.when(j <= 3, 1).otherwise(0)
    return F.year(d).cast("int"), week.cast("int")


def week_start(c: Column | str) -> Column:
    """Monday 00:00 of the week holding the timestamp, as timestamp without zone."""
    c = _col(c)
    return F.date_trunc("week", c).cast("timestamp_ntz")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone (its wall clock
    read as UTC), independent of the session time zone."""
    c = _col(c)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def utc_instant(c: Column | str) -> Column:
    """The instant whose UTC wall clock is the given timestamp without zone."""
    return F.timestamp_micros(ntz_micros(c))


def instant_wall_clock(c: Column | str) -> Column:
    """Inverse of ``utc_instant``: the UTC wall clock of an instant, without zone."""
    c = _col(c)
    return F.timestamp_add("MICROSECOND", F.unix_micros(c),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
