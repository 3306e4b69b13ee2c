"""Timestamp parsing for log records.

Event times arrive in four accepted layouts; anything else falls back to the
caller's ``as_of`` (a literal in batch jobs, the receipt time in streams).
All layouts are matched by one anchored pattern and assembled with
``try_make_timestamp``, so impossible dates become null instead of failing
the task, and a numeric offset is converted to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.regex import search_groups

# Field patterns of the accepted layouts: a 4-digit year, 1-2 digit month,
# day, hour, minute and second, as strict strptime-style parsing accepts them.
# Seconds stop at 59: a leap second is not a valid time of day.
_DATE = r"(\d{4})-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12]\d|0[1-9]|[1-9]| [1-9])"
_TIME = r"(2[0-3]|[01]\d|\d):([0-5]\d|\d):([0-5]\d|\d)"

# The accepted layouts:
#   yyyy-MM-ddTHH:mm:ssZ, yyyy-MM-ddTHH:mm:ss.ffffffZ (1-6 digits),
#   yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss+HH[:]MM (any numeric offset).
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]


def as_timestamp(value) -> Column:
    """A literal or Column as a ``timestamp`` column.

    Literal times without a zone (``"2024-04-01 00:00:00"``, a date, a naive
    datetime) are UTC, whatever the session's time zone.
    """
    if isinstance(value, Column):
        return value.cast("timestamp")
    if not isinstance(value, dt.datetime):
        text = str(value).strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def in_utc(col: Column) -> Column:
    """A timestamp shifted so that session-zone field functions (year,
    date, formatting) read its UTC wall clock."""
    return F.to_utc_timestamp(col, F.current_timezone())


def utc_date(col: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(in_utc(col))


# All four layouts in one pattern: date, separator, clock, then an optional
# fraction, a Z, or a numeric offset. Which combinations are accepted is
# decided from the captured pieces, so each text is matched only once.
ANY_LAYOUT = (
    rf"(?i)^{_DATE}(T|\s+){_TIME}(?:\.(\d{{1,6}}))?(Z|[+-]\d\d:?[0-5]\d)?$"
)


def parse_event_time(col: Column, as_of) -> Column:
    """Parse an event-time text in one of the four layouts, else ``as_of``."""
    g = search_groups(col, ANY_LAYOUT, 9, anchored=True)
    # get() is null past the end: the groups may be computed before the match test.
    year, month, day, sep, hour, minute, second, frac, zone = [F.get(g, i) for i in range(9)]
    zone = F.upper(zone)
    is_t = F.upper(sep) == "T"
    accepted = ((is_t & (frac == "") & (zone == "Z"))
                | (is_t & (frac != "") & (zone == "Z"))
                | (~is_t & (frac == "") & (zone == ""))
                | (is_t & (frac == "") & (F.length(zone) > 1)))
    secs = F.concat(second, F.lit("."), F.rpad(frac, 6, "0")).try_cast("decimal(8,6)")
    offset = F.regexp_replace(zone, r"^([+-]\d\d):?(\d\d)$", "$1:$2")
    tz = F.when(zone == "Z", F.lit("UTC")).when(zone == "", F.lit("UTC")).otherwise(offset)
    made = F.try_make_timestamp(year.try_cast("int"), month.try_cast("int"),
                                F.trim(day).try_cast("int"), hour.try_cast("int"),
                                minute.try_cast("int"), secs, tz)
    parsed = F.when(col.rlike(ANY_LAYOUT) & accepted, made)
    return F.coalesce(parsed, as_timestamp(as_of))


def syslog_time(month: Column, day: Column, clock: Column, as_of) -> Column:
    """A BSD syslog header time, placed in the year of ``as_of``.

    The month is a case-insensitive English abbreviation; an impossible date
    or clock (Feb 30, 25:00:00) gives ``as_of``. Feb 29 is accepted in a leap
    year.
    """
    base = as_timestamp(as_of)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(month))
    hh = F.split(clock, ":").getItem(0).cast("int")
    mm = F.split(clock, ":").getItem(1).cast("int")
    ss = F.split(clock, ":").getItem(2).cast("decimal(8,6)")
    made = F.try_make_timestamp(F.year(in_utc(base)), month_no.cast("int"), day.cast("int"),
                                hh, mm, ss, F.lit("UTC"))
    return F.coalesce(F.when((month_no > 0) & (ss < 60), made), base)
