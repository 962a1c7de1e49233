"""Reading-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole day text: 4-digit year, 2-digit month, 2-digit day, with one of the
# separators '-', '.', '/' used twice (yyyy-MM-dd, yyyy.MM.dd, yyyy/MM/dd).
_DAY_SHAPE = r"^[0-9]{4}([-./])[0-9]{2}\1[0-9]{2}\z"


def parse_day(c: Column) -> Column:
    """Parse day text in any of the accepted formats to a date.

    Only whole texts of the exact shape parse, and only real calendar days:
    padded text, '2024-1-5' and '2024-02-30' give NULL.  The three formats
    differ only in the separator, so the text is normalised to dashes and
    cast once; after the shape check the cast only has to reject impossible
    days, which it does by returning NULL.
    """
    dashes = F.replace(F.replace(c, F.lit("."), F.lit("-")), F.lit("/"), F.lit("-"))
    return F.when(c.rlike(_DAY_SHAPE), dashes.try_cast("date"))
