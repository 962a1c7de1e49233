"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.spec import BAD, GOOD, UNKNOWN


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs are kept)."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Lower-case every letter, then upper-case the first letter of each
    space-separated word: 'north-east' -> 'North-east'."""
    return F.initcap(c)


def canonical_status_expr(c: Column) -> Column:
    """Trim and upper-case a status; keep GOOD and BAD, map the rest
    (NULL, empty, 'N/A', ...) to UNKNOWN."""
    s = F.upper(trim_spaces(c))
    return F.when(s.isin(GOOD, BAD), s).otherwise(F.lit(UNKNOWN))
