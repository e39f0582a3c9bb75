"""Column expressions: key normalisation, month reading, durations, rounding, counting."""

from rxpulse.functions.counting import approx_distinct_with_null, count_true, distinct_with_null
from rxpulse.functions.dates import event_date, event_month, month_of_timestamp, with_event_month
from rxpulse.functions.durations import duration_minutes, usable_minutes
from rxpulse.functions.rounding import r1, r1_scaled
from rxpulse.functions.text import is_dispensed, normalize_key, read_number, strip_ws

__all__ = [
    "approx_distinct_with_null",
    "count_true",
    "distinct_with_null",
    "duration_minutes",
    "event_month",
    "is_dispensed",
    "month_of_timestamp",
    "normalize_key",
    "r1",
    "r1_scaled",
    "read_number",
    "strip_ws",
    "usable_minutes",
    "with_event_month",
    "event_date",
]
