"""Dispensing durations of urgent (STAT) orders, reduced to minutes.

Exports hold the duration in whatever form the spreadsheet cell had;
``duration_kind`` records it:

* ``number``: a day fraction when ``0 <= v < 1`` (Excel duration), else
  already minutes;
* ``time``: ``H:MM:SS`` as minutes since midnight;
* ``interval``: ``N days HH:MM:SS`` as total minutes;
* ``text``: a clock time, with or without days before it, whose minutes are
  not limited to 59 (``1:75`` is 135), else a plain number taken as minutes.

All but numbers are read in two steps: the words before the last one hold the
days, the last one holds the clock time, and each piece is cast on its own.
Null, non-finite and negative results are unusable; zero is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxpulse.functions.text import read_number, strip_ws


def _digits(piece: Column, least: int, most: int) -> Column:
    """The piece as a number if it has only digits, and as many as allowed."""
    plain = (F.translate(piece, "0123456789", "") == "") & F.length(piece).between(least, most)
    return F.when(plain, piece.try_cast("long"))


def _days(words: Column) -> Column:
    """Days named before the clock time: 0 where it stands alone, null where other words do."""
    named = (F.size(words) == 3) & F.get(words, F.lit(1)).isin("day", "days")
    return F.when(F.size(words) == 1, F.lit(0)).when(named, _digits(F.get(words, F.lit(0)), 1, 9))


def _seconds(piece: Column) -> Column:
    """Seconds with two whole digits and any fraction; 0 where the clock time has none."""
    fraction = F.split(piece, r"\.", 2)
    fits = _digits(fraction[0], 2, 2).isNotNull() & ((F.size(fraction) == 1) | _digits(F.get(fraction, F.lit(1)), 1, 18).isNotNull())
    return F.when(piece.isNull(), F.lit(0.0)).when(fits, piece.try_cast("double"))


def duration_minutes(duration: Column, kind: Column) -> Column:
    """Minutes as a double, or null when the cell holds no usable duration."""
    s = strip_ws(duration)
    k = F.lower(strip_ws(kind))
    number = read_number(s)
    words = F.split(s, r"\s+")
    clock = F.split(F.element_at(words, -1), ":")
    days, seconds = _days(words), _seconds(F.get(clock, F.lit(2)))
    whole = days * 1440 + _digits(clock[0], 1, 2) * 60 + _digits(F.get(clock, F.lit(1)), 2, 2)
    minutes = F.when(F.size(clock) <= 3, whole.cast("double") + seconds / 60.0)
    return (
        F.when(k == "number", F.when((number >= 0) & (number < 1), number * 1440.0).otherwise(number))
        .when(k == "time", F.when(F.size(words) == 1, minutes))
        .when(k == "interval", F.when((F.size(words) == 3) & (F.size(clock) == 3), ((whole * 60).cast("double") + seconds) / 60.0))
        .when(k == "text", F.coalesce(minutes, number))
    )


_MAX_DOUBLE = 1.7976931348623157e308


def usable_minutes(minutes: Column) -> Column:
    """Filter condition: a finite, non-negative number of minutes.

    ``minutes`` is named once, because the optimizer copies the duration
    expression into pushed-down filters for each time. NaN sorts above every
    double in Spark, so the upper bound also rejects it.
    """
    usable = lambda m: (m >= F.lit(0.0)) & (m <= F.lit(_MAX_DOUBLE))
    return F.coalesce(F.exists(F.array(minutes), usable), F.lit(False))
