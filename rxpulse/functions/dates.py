"""Reading report event times into calendar months.

Exports mix several date styles. The month is read, after trimming, in this
order:

1. ``d/M/yyyy`` with an optional ``H:mm[:ss]`` or ``h:mm[:ss] AM/PM`` time,
   the first number taken as the day; when that date does not exist the first
   number is taken as the month instead (``10/21/2024`` is October);
2. ``yyyy-M-d`` with an optional ``H:mm[:ss]`` time (``T`` or a space between);
3. ``d-Mon-yyyy`` with an English month abbreviation in any case.

Anything else (blank, ``00/00/0000``, ``N/A``, ``#VALUE!``) reads as null. No
time zone is applied: the month is the one written in the cell.

Cost matters here: this runs on every row of every report table. Each form
is recognised by one anchored ``rlike`` (the time part is validated inside
the pattern); ``regexp_replace`` reorders its captured numbers into
``yyyy-M-d`` and ``try_to_date`` checks that the date exists. The expression
stays small, because the optimizer copies it into pushed-down filters, and it
never uses lenient timestamp parsing (a bare ``45000`` is not the year 45000).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.functions.text import strip_ws

_TIME24 = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_TIME12 = r"(?:0?\d|1[0-2]):[0-5]\d(?::[0-5]\d)?\s*[AaPp][Mm]"

SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: +(?:" + _TIME12 + "|" + _TIME24 + "))?$"
ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]" + _TIME24 + ")?$"
NAMED_DATE = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"


def _reordered(s: Column, pattern: str, replacement: str, fmt: str) -> Column:
    return F.when(s.rlike(pattern), F.try_to_date(F.regexp_replace(s, pattern, replacement), fmt))


def event_date(c: Column) -> Column:
    """The calendar date written in an exported event time, or null when it does not read."""
    s = strip_ws(c)
    return F.coalesce(
        _reordered(s, SLASH_DATE, "$3-$2-$1", "yyyy-M-d"),
        _reordered(s, SLASH_DATE, "$3-$1-$2", "yyyy-M-d"),
        _reordered(s, ISO_DATE, "$1-$2-$3", "yyyy-M-d"),
        _reordered(s, NAMED_DATE, "$3-$2-$1", "yyyy-MMM-d"),
    )


def event_month(c: Column) -> Column:
    """yyyy-MM of an exported event time, or null when it does not read."""
    return F.date_format(event_date(c), "yyyy-MM")


def event_seconds(c: Column) -> Column:
    """Seconds from 1970 to an exported event time, or null when it does not read or has no time of day."""
    clock = r"(\d{1,2}):(\d\d)(?::(\d\d))?\s*([AaPp]?)[Mm]?$"
    part = lambda i: F.regexp_extract(strip_ws(c), clock, i)
    number = lambda i: F.coalesce(part(i).try_cast("long"), F.lit(0))
    half = F.upper(part(4))
    hour = F.when(half == "", number(1)).otherwise(number(1) % 12 + F.when(half == "P", 12).otherwise(0))
    day = F.unix_date(event_date(c)).cast("long")
    return F.when(part(1) != "", day * 86400 + hour * 3600 + number(2) * 60 + number(3))


def with_event_month(df: DataFrame, source: str = "event_time", out: str = "month") -> DataFrame:
    """Add column ``out``: the yyyy-MM of text column ``source``, or null."""
    return df.withColumn(out, event_month(F.col(source)))


def month_of_timestamp(ts: Column) -> Column:
    """yyyy-MM of a timestamp column, as written (the session time zone is UTC)."""
    return F.date_format(ts, "yyyy-MM")
