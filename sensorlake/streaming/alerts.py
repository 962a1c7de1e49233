"""Alerts for arriving readings that break their parameter's validity bounds.

The stream keeps one state row per sensor, day and parameter with an alert, so
each is raised once, however often and late such readings come again.  Alerts
are written under `batch=<id>`, replacing that folder if the batch is re-run
after a failure; together with the checkpointed state, a stop at any point
neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorlake.operators.cleaning import clean_readings
from sensorlake.streaming.landing import ANY_AGE, read_or_empty
from sensorlake.streaming.rollup import READINGS_SCHEMA, write_batches

KEYS = ("sensor_id", "ts_date", "parameter")
ALERTS = "sensor_id string, ts_date date, parameter string, first_received_at timestamp, value double"


def out_of_bounds(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Cleaned readings of listed parameters with a value below valid_min or above valid_max.

    The bounds are valid, a NULL bound is unchecked, NULL values break nothing,
    and NaN is greater than every bound.
    """
    bounds = specs.select("parameter", "valid_min", "valid_max")
    checked = clean_readings(readings, keep=("received_at",)).join(bounds, "parameter")
    return checked.where("value < valid_min OR value > valid_max").select(*KEYS, "received_at", "value")


def raise_once(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest reading of a key, with the greatest value of that instant, unless its alert was raised before.

    A reading that arrives out of order, with an earlier instant than the alert
    raised, corrects it.
    """
    first = state.get if state.exists else None
    before = first
    for rows in batches:
        instants = rows["received_at"].astype("datetime64[us]").astype("int64")
        values = rows["value"][instants == instants.min()]
        found = (int(instants.min()), float("nan") if values.isna().any() else float(values.max()))
        # NaN is the greatest value.
        rank = lambda alert: (alert[0], float("-inf") if alert[1] != alert[1] else -alert[1])
        if first is None or rank(found) < rank(first):
            first = found
    if first is not before:
        state.update(first)
        yield pd.DataFrame({**{name: [value] for name, value in zip(KEYS, key)}, "first_received_at": pd.to_datetime([first[0]], unit="us"), "value": [first[1]]})


def start_range_alerts(
    spark: SparkSession,
    readings_root: str,
    specs: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the alerts over Parquet reading files appearing under `readings_root`."""
    reader = spark.readStream.schema(READINGS_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    broken = out_of_bounds(reader.parquet(readings_root), specs)
    alerts = broken.groupBy(*KEYS).applyInPandasWithState(raise_once, ALERTS, "received_at long, value double", "update", GroupStateTimeout.NoTimeout)
    # pandas hands NaN back as NULL, which breaks no bound and so is no alert's value.
    alerts = alerts.withColumn("value", F.coalesce("value", F.lit(float("nan"))))
    writer = alerts.writeStream.outputMode("update").foreachBatch(write_batches(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts raised so far, one row for each sensor, day and parameter."""
    rows = read_or_empty(spark, target, f"{ALERTS}, batch long")
    latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct("first_received_at", "value"), "batch").alias("alert"))
    return latest.select(*KEYS, "alert.*")


def run_range_alerts(
    spark: SparkSession, readings_root: str, specs: DataFrame, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Judge every reading file present now that wasn't before, then return all alerts."""
    query = start_range_alerts(spark, readings_root, specs, target, checkpoint, available_now=True, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_alerts(spark, target)
