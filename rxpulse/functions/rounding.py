"""Rounding rules of the published KPIs.

Two rules are in use and neither is Spark's ``round``:

* ``r1``: one decimal, half-to-even on the exact binary value of the double
  (0.35 is stored as 0.34999.. and gives 0.3). ``format_number`` with an
  explicit pattern rounds on the binary value.
* ``r1_scaled``: multiply by ten, round half to even to an integer and divide
  by ten (0.35 gives 0.4). Used for STAT compliance.

Keep operands in doubles: a decimal literal such as ``100.0`` in SQL would turn
the arithmetic into decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r1(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.0")).try_cast("double")


def r1_scaled(x: Column) -> Column:
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)
