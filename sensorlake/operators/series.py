"""Regular daily series, and values that stand out from a sensor's own past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.windows import sensor_window
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec


def calendar_series(daily: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per known sensor and calendar day, from its first to its last daily row.

    Each metric carries its own latest non-NULL value on, NaN included, however
    old it is.  has_readings tells whether the day has a daily row, and
    days_since_reading how long ago the latest one was.  Values are filled over
    the daily rows; only then is each row repeated up to the day before the next.
    """
    so_far = sensor_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_day = F.lead("ts_date").over(sensor_window())
    filled = daily.where("sensor_id IS NOT NULL").select(
        "sensor_id",
        "ts_date",
        F.coalesce(F.datediff(next_day, "ts_date"), F.lit(1)).alias("days"),
        *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in spec.metric_columns),
    )
    days = filled.withColumn("after", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    return days.select(
        "sensor_id",
        F.date_add("ts_date", F.col("after")).alias("ts_date"),
        (F.col("after") == 0).cast("int").alias("has_readings"),
        F.col("after").alias("days_since_reading"),
        *spec.metric_columns,
    )


def is_finite(value: Column) -> Column:
    """Whether a value is a number other than NaN and the infinities; false for NULL."""
    return F.coalesce(~F.isnan(value) & (F.abs(value) < float("inf")), F.lit(False))


def anomalies(daily: DataFrame, rows: int = 30, least: int = 10, limit: float = 3.0, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily values more than `limit` sample deviations from the mean of the sensor's `rows` daily rows before.

    A baseline needs `least` finite values that aren't all equal.  Values that
    are NULL, NaN or infinite are neither judged nor part of a baseline.  Each
    frame is summed up afresh, so large earlier values leave no rounding errors
    behind.  One row per anomaly, with the metric's name.
    """
    before = sensor_window().rowsBetween(-rows, -1)
    finite = daily.select("sensor_id", "ts_date", "ts_month", *(F.when(is_finite(F.col(c)), F.col(c)).alias(c) for c in spec.metric_columns))

    def judged(c: str) -> Column:
        return F.struct(
            F.lit(c).alias("metric"),
            F.col(c).alias("value"),
            F.avg(c).over(before).alias("baseline_mean"),
            F.stddev_samp(c).over(before).alias("baseline_std"),
            ((F.count(c).over(before) >= least) & (F.min(c).over(before) < F.max(c).over(before))).alias("usable"),
        )

    wide = finite.select("sensor_id", "ts_date", F.array(*map(judged, spec.metric_columns)).alias("metrics"))
    found = wide.select("sensor_id", "ts_date", F.inline("metrics"))
    gap = F.col("value") - F.col("baseline_mean")
    return found.where(F.col("usable") & (F.abs(gap) > limit * F.col("baseline_std"))).select(
        "sensor_id", "ts_date", "metric", "value", "baseline_mean", "baseline_std", F.try_divide(gap, F.col("baseline_std")).alias("score")
    )


def location_drift(daily: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """How far each sensor's values lie from the median of the other sensors at its location, by month and metric.

    A value is compared if at least two other sensors have a finite value of the
    metric on that day at that location.  The median of the others is read from
    the three places in the middle of all sorted values, so each day's values are
    sorted once.  Values of the same size count as different places.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in spec.metric_columns))
    values = daily.where("sensor_id IS NOT NULL AND location IS NOT NULL").select("sensor_id", "ts_month", "ts_date", "location", F.explode(pairs).alias("m"))
    values = values.select("sensor_id", "ts_month", "ts_date", "location", "m.*").where(is_finite(F.col("value")))
    peers = Window.partitionBy("location", "ts_date", "metric")
    placed = values.withColumns({"place": F.row_number().over(peers.orderBy("value", "sensor_id")), "others": F.count("*").over(peers) - 1}).where("others >= 2")
    low = F.floor((F.col("others") + 1) / 2)
    middle = [F.max(F.when(F.col("place") == low + i, F.col("value"))).over(peers).alias(f"middle{i}") for i in range(3)]
    placed = placed.select("*", low.alias("low"), *middle)
    # Without the value itself, the places from its own on move down by one.
    at = lambda i: F.when(F.col("place") <= F.col("low") + i, F.col(f"middle{i + 1}")).otherwise(F.col(f"middle{i}"))
    median = F.when(F.col("others") % 2 == 1, at(0)).otherwise((at(0) + at(1)) / 2)
    deviations = placed.select("sensor_id", "ts_month", "metric", (F.col("value") - median).alias("deviation"))
    return deviations.groupBy("sensor_id", "ts_month", "metric").agg(
        F.count("*").alias("compared_days"), F.avg("deviation").alias("mean_deviation"), F.count_if(F.col("deviation") > 1e-9).alias("days_above")
    )
