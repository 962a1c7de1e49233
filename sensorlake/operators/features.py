"""The per-sensor daily feature table.

One row per (sensor, day) with, in this column order:

* identity: sensor_id, ts_date, ts_month, location
* daily maxima: one column per metric
* health: any_bad, good_streak_days
* window features: prev_, delta_, mean_7r_ per metric
* monthly statistics of the whole month: mo_avg_, mo_std_, mo_min_,
  mo_max_, mo_pct_bad_, mo_count_ per metric
* lifetime profile: total_readings, total_bad, total_pct_bad,
  first_seen_date, last_seen_date, distinct_locations,
  distinct_parameters, days_active
* bad_cum

Monthly and lifetime columns describe the whole month and life of the
sensor, later days included: they see the row's future and must not be used
as forecasting inputs as they are.

Plan: the raw readings are scanned and aggregated once, to mergeable
partials per (sensor, month, day, location, parameter).  Those reduced rows
are shuffled once, by sensor.  Daily rows, window features, monthly
statistics and profiles are then all computed inside each sensor's
partition with window functions over one sort order, so the table needs no
join and no second scan.  Variances are merged with the parallel
(Chan et al.) formula around the exact group means, which keeps the sample
deviation exact for repeated values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.daily import is_metric, reading_partials
from sensorlake.operators.rollups import monthly_column, monthly_columns
from sensorlake.operators.windows import window_features
from sensorlake.spec import DEFAULT_SPEC, MONTHLY_STATS, PROFILE_COLUMNS, FeatureSpec

IDENTITY = ("sensor_id", "ts_date", "ts_month", "location")
HEALTH = ("any_bad", "good_streak_days")


def window_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    return [f"{k}_{c}" for c in spec.metric_columns for k in ("prev", "delta", "mean_7r")]


def feature_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    return (
        list(IDENTITY)
        + list(spec.metric_columns)
        + list(HEALTH)
        + window_columns(spec)
        + monthly_columns(spec)
        + list(PROFILE_COLUMNS)
        + ["bad_cum"]
    )


def feature_layout(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Order columns by family (see the module docstring), skipping columns
    that are absent and putting columns of no family last, in their order."""
    known = feature_columns(spec)
    present = set(df.columns)
    ordered = [c for c in known if c in present]
    rest = [c for c in df.columns if c not in set(known)]
    return df.select(*ordered, *rest)


def attach_monthly(daily: DataFrame, monthly_wide: DataFrame) -> DataFrame:
    """Add the month's statistics to every daily row of that sensor and
    month.  A NULL sensor id matches nothing.  No row is dropped or
    repeated, since monthly rows are unique per (sensor, month)."""
    return daily.join(monthly_wide, ["sensor_id", "ts_month"], "left")


def attach_profile(daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the sensor's lifetime profile to every daily row of the sensor."""
    return daily.join(profile, ["sensor_id"], "left")


def _p(kind: str, c: str) -> str:
    return f"p__{kind}_{c}"


def _day_rollup(partials: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Daily rows plus per-metric mergeable day statistics, computed inside
    each sensor's partition.

    One sort per partition serves three windows: the day mean of each
    parameter (to merge deviations of several location groups), the day's
    smallest location, and the sensor's distinct locations and parameters.
    The day's location is constant within the day, so it joins the grouping
    keys and the daily reduction stays a code-generated hash aggregate
    (string minimums would force a sort aggregate)."""
    by_sensor = partials.repartition("sensor_id").sortWithinPartitions(
        "sensor_id", "ts_month", "ts_date", "parameter"
    )
    day_param = Window.partitionBy("sensor_id", "ts_month", "ts_date", "parameter")
    day = Window.partitionBy("sensor_id", "ts_month", "ts_date")
    sensor = Window.partitionBy("sensor_id")
    staged = by_sensor.select(
        "*",
        F.try_divide(F.sum("s").over(day_param), F.sum("nv").over(day_param)).alias("day_mean"),
        F.min("location").over(day).alias("day_location"),
        F.size(F.collect_set("location").over(sensor)).cast("bigint").alias("distinct_locations"),
        F.size(F.collect_set("parameter").over(sensor)).cast("bigint").alias("distinct_parameters"),
    )
    # Deviation of the group around the day's mean of the same parameter.
    dev = F.col("m2") + F.col("nv") * F.pow(F.try_divide(F.col("s"), F.col("nv")) - F.col("day_mean"), 2)
    aggs: list[Column] = [
        F.max((F.col("bad") > 0).cast("int")).alias("any_bad"),
        F.sum("n").alias("p__rows"),
        F.sum("bad").alias("p__bad"),
        F.max("distinct_locations").alias("distinct_locations"),
        F.max("distinct_parameters").alias("distinct_parameters"),
    ]
    for m, c in zip(spec.metrics, spec.metric_columns):
        hit = is_metric(m)
        aggs += [
            F.max(F.when(hit, F.col("mx"))).alias(c),
            F.min(F.when(hit, F.col("mn"))).alias(_p("mn", c)),
            F.sum(F.when(hit, F.col("n"))).alias(_p("n", c)),
            F.sum(F.when(hit, F.col("nv"))).alias(_p("nv", c)),
            F.sum(F.when(hit, F.col("s"))).alias(_p("s", c)),
            F.sum(F.when(hit, dev)).alias(_p("m2", c)),
            F.sum(F.when(hit, F.col("bad"))).alias(_p("bad", c)),
        ]
    daily = staged.groupBy("sensor_id", "ts_month", "ts_date", "day_location").agg(*aggs)
    return daily.withColumnRenamed("day_location", "location")


def _known_sensor(c: Column) -> Column:
    return F.when(F.col("sensor_id").isNotNull(), c)


def feature_table(clean: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Build the feature table from clean readings (see module docstring)."""
    day = _day_rollup(reading_partials(clean), spec)
    with_windows = window_features(day, spec)

    month = Window.partitionBy("sensor_id", "ts_month")
    sensor = Window.partitionBy("sensor_id")
    first = [F.col(c) for c in with_windows.columns]
    for c in spec.metric_columns:
        first.append(
            F.try_divide(F.sum(_p("s", c)).over(month), F.sum(_p("nv", c)).over(month)).alias(_p("mmean", c))
        )
    staged = with_windows.select(*first)

    out: list[Column] = [F.col(c) for c in IDENTITY + tuple(spec.metric_columns) + HEALTH]
    out += [F.col(c) for c in window_columns(spec)]
    for c in spec.metric_columns:
        nv = F.sum(_p("nv", c)).over(month)
        group_mean = F.try_divide(F.col(_p("s", c)), F.col(_p("nv", c)))
        m2 = F.sum(F.col(_p("m2", c)) + F.col(_p("nv", c)) * F.pow(group_mean - F.col(_p("mmean", c)), 2)).over(month)
        stats = {
            "avg": F.col(_p("mmean", c)),
            "std": F.when(nv > 1, F.sqrt(F.try_divide(m2, nv - 1))),
            "min": F.min(_p("mn", c)).over(month),
            "max": F.max(c).over(month),
            "pct_bad": F.try_divide(F.sum(_p("bad", c)).over(month), F.sum(_p("n", c)).over(month)).cast("double"),
            "count": F.sum(_p("n", c)).over(month),
        }
        out += [_known_sensor(stats[s]).alias(monthly_column(s, c)) for s in MONTHLY_STATS]
    total_readings = F.sum("p__rows").over(sensor)
    total_bad = F.sum("p__bad").over(sensor)
    first_seen = F.min("ts_date").over(sensor)
    last_seen = F.max("ts_date").over(sensor)
    profile = {
        "total_readings": total_readings,
        "total_bad": total_bad,
        "total_pct_bad": F.try_divide(total_bad, total_readings).cast("double"),
        "first_seen_date": first_seen,
        "last_seen_date": last_seen,
        "distinct_locations": F.col("distinct_locations"),
        "distinct_parameters": F.col("distinct_parameters"),
        "days_active": F.datediff(last_seen, first_seen) + 1,
    }
    out += [_known_sensor(profile[c]).alias(c) for c in PROFILE_COLUMNS]
    out.append(F.col("bad_cum"))
    return feature_layout(staged.select(*out), spec)
