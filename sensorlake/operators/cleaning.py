"""Cleaning of raw long-format readings.

Raw readings carry dirty text: padded ids, mixed-case locations and
parameters, several day formats, free-form statuses.  Cleaning normalises
the text, parses the day, drops rows without a day (the only row filter)
and adds calendar parts and a bad-reading flag.  It never deduplicates and
keeps NULL ids, locations, parameters and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.dates import parse_day
from sensorlake.functions.text import canonical_status_expr, title_case, trim_spaces
from sensorlake.spec import BAD

CLEAN_COLUMNS = (
    "sensor_id",
    "location",
    "parameter",
    "value",
    "status",
    "ts_date",
    "year",
    "month",
    "day",
    "ts_month",
    "is_bad",
)


def _replace(df: DataFrame, **exprs) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def normalize_strings(df: DataFrame) -> DataFrame:
    """Trim the sensor id; trim and title-case location and parameter; trim
    and upper-case status.  Idempotent; other columns pass through."""
    return _replace(
        df,
        sensor_id=trim_spaces(F.col("sensor_id")),
        location=title_case(trim_spaces(F.col("location"))),
        parameter=title_case(trim_spaces(F.col("parameter"))),
        status=F.upper(trim_spaces(F.col("status"))),
    )


def parse_dates(df: DataFrame, source: str = "reading_date", target: str = "ts_date") -> DataFrame:
    """Replace the day text column by a parsed date column (appended last)."""
    return df.select(*[c for c in df.columns if c != source], parse_day(F.col(source)).alias(target))


def drop_undated(df: DataFrame) -> DataFrame:
    """Keep exactly the rows whose day parsed."""
    return df.where(F.col("ts_date").isNotNull())


def calendar_parts(df: DataFrame) -> DataFrame:
    """Add year, month, day of month and the first day of the month."""
    d = F.col("ts_date")
    return df.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.trunc(d, "month").alias("ts_month"),
    )


def canonical_status(df: DataFrame) -> DataFrame:
    """Map status to GOOD, BAD or UNKNOWN (never NULL)."""
    return _replace(df, status=canonical_status_expr(F.col("status")))


def bad_flag(df: DataFrame) -> DataFrame:
    """Add is_bad: 1 for canonical status BAD, else 0 (UNKNOWN is not bad)."""
    return df.select("*", (F.col("status") == F.lit(BAD)).cast("int").alias("is_bad"))


def clean_readings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All cleaning steps as one projection and one filter.

    Output columns: sensor_id, location, parameter, value, status, ts_date,
    year, month, day, ts_month, is_bad.  Only the six raw fields are read, so
    the scan prunes every other column but those to `keep`, which come last.
    """
    ts_date = parse_day(F.col("reading_date"))
    status = canonical_status_expr(F.col("status"))
    dated = raw.select(
        trim_spaces(F.col("sensor_id")).alias("sensor_id"),
        title_case(trim_spaces(F.col("location"))).alias("location"),
        title_case(trim_spaces(F.col("parameter"))).alias("parameter"),
        F.col("value").cast("double").alias("value"),
        status.alias("status"),
        ts_date.alias("ts_date"),
        *keep,
    ).where(F.col("ts_date").isNotNull())
    d = F.col("ts_date")
    return dated.select(
        "sensor_id",
        "location",
        "parameter",
        "value",
        "status",
        "ts_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.trunc(d, "month").alias("ts_month"),
        (F.col("status") == F.lit(BAD)).cast("int").alias("is_bad"),
        *keep,
    )
