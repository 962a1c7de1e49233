"""Serving queries over the feature table: catalog, lookup, history,
summary.  Each runs for all sensors at once as one distributed plan, with
an optional exact sensor id that Catalyst pushes into the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.formatting import round_half_away
from sensorlake.operators.rollups import monthly_column
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec


def served_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    """The 82 columns a detail row carries (served metrics only)."""
    ms = [m.lower() for m in spec.served_metrics]
    order = sorted(ms)
    cols = ["sensor_id", "ts_date", "ts_month", "location"]
    cols += order
    cols += ["any_bad", "good_streak_days"]
    cols += [f"{k}_{c}" for c in order for k in ("prev", "delta", "mean_7r")]
    cols += [monthly_column(s, c) for c in order for s in ("avg", "std", "min", "max", "pct_bad", "count")]
    cols += ["total_readings", "total_bad", "total_pct_bad", "first_seen_date", "last_seen_date", "days_active"]
    return cols


def validate_limit(limit: int | None, spec: FeatureSpec = DEFAULT_SPEC) -> int:
    """History size: None means the default; outside 1..max is an error."""
    n = spec.history_default if limit is None else int(limit)
    if not 1 <= n <= spec.history_max:
        raise ValueError(f"limit must be between 1 and {spec.history_max}, got {limit}")
    return n


def sensor_lookup(features: DataFrame, sensor_id: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One sensor's feature rows, matched exactly (case and spaces count),
    projected to the served columns."""
    return features.where(F.col("sensor_id") == F.lit(sensor_id)).select(*served_columns(spec))


def sensor_history(
    features: DataFrame, sensor_id: str, limit: int | None = None, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """The earliest `limit` daily rows of one sensor (default 1,000; values
    outside 1 to 10,000 raise ValueError)."""
    n = validate_limit(limit, spec)
    return sensor_lookup(features, sensor_id, spec).orderBy("ts_date").limit(n)


def sensor_catalog(features: DataFrame) -> DataFrame:
    """Every sensor (NULL being one group) with its smallest location and
    number of daily rows (days, not raw readings), ordered by id, NULL last."""
    return (
        features.groupBy("sensor_id")
        .agg(F.min("location").alias("location"), F.count(F.lit(1)).alias("total_readings"))
        .orderBy(F.col("sensor_id").asc_nulls_last())
    )


def modal_location_col() -> Column:
    """Most frequent non-NULL location; the smallest wins ties."""
    return F.mode("location", True)


def modal_location(features: DataFrame) -> DataFrame:
    """Per non-NULL sensor, the location held by most of its daily rows."""
    return (
        features.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(modal_location_col().alias("location"))
    )


def _pct(c: Column) -> Column:
    return F.coalesce(round_half_away(c * 100.0), F.lit(0.0))


def summary_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    ms = [m.lower() for m in spec.served_metrics]
    return (
        [
            "sensor_id",
            "location",
            "days_of_data",
            "first_reading",
            "last_reading",
            "total_readings",
            "total_bad",
            "total_pct_bad",
            "days_active",
            "bad_days_count",
            "pct_bad_days",
        ]
        + [f"has_{m}" for m in ms]
        + [f"avg_{m}" for m in ms]
    )


def sensor_summary(
    features: DataFrame,
    sensor_id: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    with_location: bool = True,
) -> DataFrame:
    """Per non-NULL sensor (or one exact id): modal location, days of data,
    first and last day, lifetime totals (raw readings), total_pct_bad as a
    percentage, bad days and their percentage, and per served metric the
    number of days with a value and the mean of the daily maxima.
    Percentages and means are rounded to 2 decimals, halves away from zero;
    NULL percentages become 0.0.

    One aggregation per sensor; the modal location is computed in the same
    aggregate, not through a subquery."""
    rows = features.where(F.col("sensor_id").isNotNull())
    if sensor_id is not None:
        rows = rows.where(F.col("sensor_id") == F.lit(sensor_id))
    ms = [m.lower() for m in spec.served_metrics]
    aggs = [
        F.count(F.lit(1)).alias("days_of_data"),
        F.min("ts_date").alias("first_reading"),
        F.max("ts_date").alias("last_reading"),
        F.max("total_readings").alias("total_readings"),
        F.max("total_bad").alias("total_bad"),
        F.max("total_pct_bad").alias("_lifetime_fraction"),
        F.max("days_active").alias("days_active"),
        F.sum("any_bad").cast("bigint").alias("bad_days_count"),
        F.avg("any_bad").alias("_bad_day_fraction"),
    ]
    if with_location:
        aggs.insert(0, modal_location_col().alias("location"))
    aggs += [F.count(m).alias(f"has_{m}") for m in ms]
    aggs += [F.avg(m).alias(f"_avg_{m}") for m in ms]
    summary = rows.groupBy("sensor_id").agg(*aggs)
    out = [c for c in summary_columns(spec) if with_location or c != "location"]
    derived = {
        "total_pct_bad": _pct(F.col("_lifetime_fraction")),
        "pct_bad_days": _pct(F.col("_bad_day_fraction")),
        **{f"avg_{m}": round_half_away(F.col(f"_avg_{m}")) for m in ms},
    }
    return summary.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in out])


def attach_modal_location(summary: DataFrame, modal: DataFrame) -> DataFrame:
    """Put each sensor's modal location on its summary row (NULL if none).
    Modal rows are unique per sensor, so no row is dropped or repeated."""
    base = summary.drop("location") if "location" in summary.columns else summary
    joined = base.join(modal.select("sensor_id", "location"), ["sensor_id"], "left")
    cols = base.columns
    return joined.select(cols[0], "location", *cols[1:])


def metric_coverage_cols(spec: FeatureSpec = DEFAULT_SPEC) -> list[Column]:
    """parameters: served metric names with data, in display order;
    avg_values: lower-case name -> mean, for the means that are not NULL."""
    ms = list(spec.served_metrics)
    names = F.array_compact(
        F.array(*[F.when(F.col(f"has_{m.lower()}") > 0, F.lit(m)) for m in ms])
    ).alias("parameters")
    pairs = []
    for m in ms:
        pairs += [F.lit(m.lower()), F.col(f"avg_{m.lower()}")]
    avgs = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull()).alias("avg_values")
    return [names, avgs]


def metric_coverage(summary: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per summary row: the list of metrics with data and the map of means."""
    return summary.select("sensor_id", *metric_coverage_cols(spec))


def sensor_summary_response(
    features: DataFrame, sensor_id: str | None = None, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Summary rows with has_/avg_ folded into `parameters` and `avg_values`."""
    s = sensor_summary(features, sensor_id, spec)
    head = summary_columns(spec)[:11]
    return s.select(*head, *metric_coverage_cols(spec))


def history_positions(features: DataFrame) -> DataFrame:
    """Each non-NULL sensor's daily rows numbered 1.. by day (for serving
    histories of many requests at once)."""
    w = Window.partitionBy("sensor_id").orderBy("ts_date")
    return features.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id", "ts_date", F.row_number().over(w).cast("bigint").alias("row_pos")
    )
