"""Monthly statistics and lifetime profiles over clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.spec import DEFAULT_SPEC, MONTHLY_STATS, FeatureSpec

STAT_SOURCE = {
    "avg": "avg_value",
    "std": "std_value",
    "min": "min_value",
    "max": "max_value",
    "pct_bad": "pct_bad",
    "count": "readings_count",
}


def monthly_stats(clean: DataFrame) -> DataFrame:
    """Per (sensor, parameter, month): readings_count (NULL values and
    repeats included), avg/std (sample)/min/max over non-NULL values and
    pct_bad, the bad fraction of all the group's readings.  NULL sensor ids
    and parameters are groups of their own."""
    return clean.groupBy("sensor_id", "parameter", "ts_month").agg(
        F.count(F.lit(1)).alias("readings_count"),
        F.avg("value").alias("avg_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("is_bad").cast("double").alias("pct_bad"),
    )


def monthly_column(stat: str, metric_col: str) -> str:
    return f"mo_{stat}_{metric_col}"


def monthly_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    return [monthly_column(s, c) for c in spec.metric_columns for s in MONTHLY_STATS]


def monthly_pivot(stats: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (sensor, month) with six mo_<stat>_<metric> columns per
    metric.  A metric without a group gives NULL in all six, count included.
    Groups of NULL or unlisted parameters add nothing.

    Conditional aggregates with the metric list given up front: no job is
    needed to discover pivot values."""
    aggs = []
    for m, c in zip(spec.metrics, spec.metric_columns):
        hit = F.col("parameter") == F.lit(m)
        for s in MONTHLY_STATS:
            aggs.append(F.max(F.when(hit, F.col(STAT_SOURCE[s]))).alias(monthly_column(s, c)))
    return stats.groupBy("sensor_id", "ts_month").agg(*aggs)


def sensor_profile(clean: DataFrame) -> DataFrame:
    """Per sensor (NULL being one group): total_readings, total_bad,
    total_pct_bad (a fraction), first/last_seen_date, exact distinct
    locations and parameters, days_active = last - first + 1.

    Readings are first reduced to (sensor, location, parameter) groups, so
    the exact distinct counts run over a handful of rows per sensor."""
    groups = clean.groupBy("sensor_id", "location", "parameter").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_bad").alias("bad"),
        F.min("ts_date").alias("first"),
        F.max("ts_date").alias("last"),
    )
    prof = groups.groupBy("sensor_id").agg(
        F.sum("n").alias("total_readings"),
        F.sum("bad").alias("total_bad"),
        F.min("first").alias("first_seen_date"),
        F.max("last").alias("last_seen_date"),
        F.size(F.collect_set("location")).cast("bigint").alias("distinct_locations"),
        F.size(F.collect_set("parameter")).cast("bigint").alias("distinct_parameters"),
    )
    return prof.select(
        "sensor_id",
        "total_readings",
        "total_bad",
        F.try_divide(F.col("total_bad"), F.col("total_readings")).cast("double").alias("total_pct_bad"),
        "first_seen_date",
        "last_seen_date",
        "distinct_locations",
        "distinct_parameters",
        (F.datediff("last_seen_date", "first_seen_date") + 1).alias("days_active"),
    )
