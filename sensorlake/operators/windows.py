"""Per-sensor window features over daily rows.

Daily rows are unique per (sensor, day), so ordering by day has no ties.  A
sensor's window partition holds at most one row per calendar day, so even
the busiest sensor's partition stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.spec import DEFAULT_SPEC, FeatureSpec


def sensor_window():
    # ts_month is a function of ts_date; ordering by it first lets the
    # monthly window partitions reuse the same sort.
    return Window.partitionBy("sensor_id").orderBy("ts_month", "ts_date")


def _ensure_month(daily: DataFrame) -> DataFrame:
    if "ts_month" in daily.columns:
        return daily
    return daily.withColumn("ts_month", F.trunc("ts_date", "month"))


def previous_value_cols(spec: FeatureSpec) -> list[Column]:
    w = sensor_window()
    return [F.lag(c).over(w).alias(f"prev_{c}") for c in spec.metric_columns]


def value_delta_cols(spec: FeatureSpec) -> list[Column]:
    w = sensor_window()
    return [(F.col(c) - F.lag(c).over(w)).alias(f"delta_{c}") for c in spec.metric_columns]


def rolling_mean_cols(spec: FeatureSpec) -> list[Column]:
    frame = sensor_window().rowsBetween(-(spec.rolling_rows - 1), Window.currentRow)
    return [F.avg(c).over(frame).alias(f"mean_7r_{c}") for c in spec.metric_columns]


def bad_cum_col() -> Column:
    running = sensor_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(F.coalesce(F.col("any_bad"), F.lit(0))).over(running).cast("bigint").alias("bad_cum")


_STREAK_INPUTS = ("_pos", "_last_bad_pos")


def _streak_inputs() -> list[Column]:
    w = sensor_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.row_number().over(w)
    return [
        pos.alias("_pos"),
        F.max(F.when(F.col("any_bad") == 1, pos)).over(running).alias("_last_bad_pos"),
    ]


def _streak_from_inputs() -> Column:
    """0 on a bad row; rows since the latest bad row; or, before any bad
    row, the number of earlier rows.  Flags 0,0,1,0,0 give 0,1,0,1,2."""
    pos, last_bad = F.col("_pos"), F.col("_last_bad_pos")
    return (
        F.when(F.col("any_bad") == 1, F.lit(0))
        .when(last_bad.isNull(), pos - 1)
        .otherwise(pos - last_bad)
        .cast("int")
        .alias("good_streak_days")
    )


def window_features(daily: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Add prev_, delta_, mean_7r_ per metric, bad_cum and good_streak_days.

    All share one window specification, so Spark evaluates them with one
    sort of each sensor's daily rows.  The row position used by the streak
    comes from the same window; no second partitioning by (sensor, bad_cum)
    is needed.
    """
    daily = _ensure_month(daily)
    # row_number must be materialised before the running max over it.
    staged = daily.select(
        "*",
        *previous_value_cols(spec),
        *value_delta_cols(spec),
        *rolling_mean_cols(spec),
        bad_cum_col(),
        *_streak_inputs(),
    )
    return staged.select(
        *[c for c in staged.columns if c not in _STREAK_INPUTS], _streak_from_inputs()
    )


def _keyed(daily: DataFrame, cols: list[Column]) -> DataFrame:
    return _ensure_month(daily).select("sensor_id", "ts_date", *cols)


def previous_value(daily: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """prev_<m>: the metric on the sensor's previous daily row, however old;
    NULL on the first row.  Earlier rows are not searched past a NULL."""
    return _keyed(daily, previous_value_cols(spec))


def value_delta(daily: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """delta_<m>: today's value minus the previous daily row's."""
    return _keyed(daily, value_delta_cols(spec))


def rolling_mean(daily: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """mean_7r_<m>: mean of the non-NULL values on this row and up to
    rolling_rows - 1 rows before it (rows, not calendar days)."""
    return _keyed(daily, rolling_mean_cols(spec))


def cumulative_bad(daily: DataFrame) -> DataFrame:
    """bad_cum: bad days of the sensor up to and including this row."""
    return _keyed(daily, [bad_cum_col()])


def good_streak(daily: DataFrame) -> DataFrame:
    """good_streak_days: consecutive good rows since the last bad row."""
    staged = _ensure_month(daily).select("sensor_id", "ts_date", "any_bad", *_streak_inputs())
    return staged.select("sensor_id", "ts_date", _streak_from_inputs())
