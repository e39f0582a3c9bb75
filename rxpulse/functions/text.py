"""Text cleaning expressions shared by every report domain.

All functions return Column expressions, so they stay inside whole-stage
codegen. Exported spreadsheets carry names with odd padding, doubled and
no-break spaces; the Unicode white-space class below (Java's ``(?U)\\s`` plus
the information separators U+001C..U+001F that Python also treats as space)
makes the keys independent of that noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = r"(?U)" + WS + "+"


def normalize_key(c: Column) -> Column:
    """Trim, collapse white-space runs to one space and upper-case; null gives ''."""
    return F.upper(F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), _WS_RUN, " ")))


# Unicode white space (the White_Space property) plus U+001C..U+001F, as one string
# of characters for btrim: tab, LF, VT, FF, CR, the separators, space, NEL,
# no-break space, ogham space mark, the U+2000..U+200A spaces, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends; inner spacing and case stay.

    A character-set trim, not a regular expression: this runs on every cell
    of the largest tables.
    """
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def read_number(c: Column) -> Column:
    """Text as a double, null where it is no number.

    A cast also accepts Java's number suffixes and hexadecimal notation, so
    ``12d`` would read as 12; cells with such letters are no numbers here.
    """
    return F.when(~c.rlike("[dDfFxX]"), c.try_cast("double"))


def is_dispensed(status: Column) -> Column:
    """A status counts as dispensed when it contains DISPENSED and not NOT (case-insensitive).

    Substring tests on purpose: 'Undispensed' and 'Partially Dispensed' count,
    'Dispensed - see note' does not. Null is false.
    """
    u = F.upper(status)
    return F.coalesce(u.contains("DISPENSED") & ~u.contains("NOT"), F.lit(False))
