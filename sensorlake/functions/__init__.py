"""Column expressions shared by the operators (all built-in Spark functions)."""

from sensorlake.functions.dates import parse_day
from sensorlake.functions.formatting import fixed2, long_date, round_half_away, signed_fixed2
from sensorlake.functions.text import canonical_status_expr, title_case, trim_spaces

__all__ = [
    "canonical_status_expr",
    "fixed2",
    "long_date",
    "parse_day",
    "round_half_away",
    "signed_fixed2",
    "title_case",
    "trim_spaces",
]
