"""Long-to-wide daily reduction: one row per (sensor, day).

NULL sensor ids form a sensor of their own here: grouping keeps them.  The
reductions run as hash aggregates on numeric buffers; the one string
reduction (smallest location) runs after the rows are already reduced to
distinct (sensor, day, location) groups, so no raw row is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.spec import DEFAULT_SPEC, FeatureSpec

DAY_KEYS = ("sensor_id", "ts_date")
PARTIAL_KEYS = ("sensor_id", "ts_month", "ts_date", "location", "parameter")


def is_metric(name: str) -> Column:
    return F.col("parameter") == F.lit(name)


def daily_any_bad(clean: DataFrame) -> DataFrame:
    """any_bad = 1 when any reading of the sensor-day is bad, whatever its
    parameter or value."""
    return clean.groupBy(*DAY_KEYS).agg(F.max("is_bad").cast("int").alias("any_bad"))


def daily_location(clean: DataFrame) -> DataFrame:
    """Smallest non-NULL cleaned location of each sensor-day (by code points);
    NULL when the day has none."""
    distinct_places = clean.select("sensor_id", "ts_date", "location").distinct()
    return distinct_places.groupBy(*DAY_KEYS).agg(F.min("location").alias("location"))


def daily_pivot(clean: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Each metric's daily maximum (bad readings included; NaN is largest).
    Every sensor-day with a reading appears, even with all metrics NULL."""
    return clean.groupBy(*DAY_KEYS).agg(
        *[F.max(F.when(is_metric(m), F.col("value"))).alias(c) for m, c in zip(spec.metrics, spec.metric_columns)]
    )


def day_month_keys(clean: DataFrame) -> DataFrame:
    """Distinct (sensor_id, ts_date, ts_month) triples."""
    return clean.select("sensor_id", "ts_date", "ts_month").distinct()


def reading_partials(clean: DataFrame) -> DataFrame:
    """Reduce clean readings to one row per (sensor, month, day, location,
    parameter) with mergeable statistics of the value:

    n: readings (NULL values and repeats included), nv: non-NULL values,
    s: sum, m2: sum of squared deviations from the group mean, mn / mx:
    minimum / maximum, bad: bad readings.

    This is the only aggregation over raw rows; everything daily, monthly
    and lifetime is derived from these partials.  Spark combines it
    map-side, so a sensor holding a large share of all rows is reduced
    before the shuffle and spreads over its (day, parameter) keys.
    """
    nv = F.count("value")
    return clean.groupBy(*PARTIAL_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        nv.alias("nv"),
        F.sum("value").alias("s"),
        (F.var_pop("value") * nv).alias("m2"),
        F.min("value").alias("mn"),
        F.max("value").alias("mx"),
        F.sum("is_bad").alias("bad"),
    )


def daily_wide(clean: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per sensor-day: ts_month, smallest location, any_bad and the
    daily maximum of every metric."""
    partials = reading_partials(clean)
    day = partials.groupBy("sensor_id", "ts_month", "ts_date").agg(
        F.min("location").alias("location"),
        F.max((F.col("bad") > 0).cast("int")).alias("any_bad"),
        *[F.max(F.when(is_metric(m), F.col("mx"))).alias(c) for m, c in zip(spec.metrics, spec.metric_columns)],
    )
    return day.select("sensor_id", "ts_date", "ts_month", "location", "any_bad", *spec.metric_columns)
