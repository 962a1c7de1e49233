"""Display formatting used by the dashboard report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def round_half_away(c: Column, scale: int = 2) -> Column:
    """Round a double to `scale` decimals, halves away from zero, as an
    exact decimal: the value is first taken to 10 decimals, so a mean such
    as 31.534999999999997 (an exact 31.535) rounds up.  NaN passes through;
    values too large for decimal(38,10) and infinities round as doubles."""
    dec = c.try_cast("decimal(38,10)")
    return (
        F.when(F.isnan(c), c)
        .when(dec.isNull(), F.round(c, scale))
        .otherwise(F.round(dec, scale).cast("double"))
    )


def fixed2(c: Column) -> Column:
    """Exactly two decimals ('-0.00' keeps its sign), 'NaN' for NaN and
    'N/A' for NULL."""
    return F.when(c.isNull(), F.lit(NOT_AVAILABLE)).otherwise(F.format_string("%.2f", c))


def signed_fixed2(c: Column) -> Column:
    """Like fixed2, with '+' before positive values."""
    return (
        F.when(c.isNull(), F.lit(NOT_AVAILABLE))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c > 0, F.concat(F.lit("+"), F.format_string("%.2f", c)))
        .otherwise(F.format_string("%.2f", c))
    )


def long_date(c: Column) -> Column:
    """'Jan 5, 2024': English month abbreviation, unpadded day; 'N/A' for NULL."""
    return F.coalesce(F.date_format(c, "MMM d, yyyy"), F.lit(NOT_AVAILABLE))
