"""Continuously maintained per-sensor-day rollup.

Readings arrive as a stream of files.  The daily reduction (smallest
location, any-bad flag, per-metric maxima) is kept in the state store
without a watermark, so a reading however late still updates its day.
Each micro-batch's updated days are written under `batch=<id>` (replaced if
the batch re-runs after a failure); the current rollup is, per day, the
row of the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.cleaning import clean_readings
from sensorlake.operators.daily import is_metric
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec
from sensorlake.streaming.landing import ANY_AGE, nothing_written_yet

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("reading_date", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def daily_rollup(clean: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The daily reduction as one aggregation (works on streams: every
    aggregate is mergeable and order-independent, so repeats and arrival
    order change nothing)."""
    agg = clean.groupBy("sensor_id", "ts_date").agg(
        F.min("location").alias("location"),
        F.max("is_bad").cast("int").alias("any_bad"),
        *[F.max(F.when(is_metric(m), F.col("value"))).alias(c) for m, c in zip(spec.metrics, spec.metric_columns)],
    )
    return agg.select(
        "sensor_id", "ts_date", F.trunc("ts_date", "month").alias("ts_month"), "location", "any_bad", *spec.metric_columns
    )


def write_batches(target: str):
    """Writes each micro-batch under its number, in place of what an earlier try left."""

    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def start_daily_rollup(
    spark: SparkSession,
    readings_root: str,
    target: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "10 seconds",
    max_files_per_trigger: int | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Start the rollup over Parquet reading files appearing under
    `readings_root`."""
    reader = spark.readStream.schema(READINGS_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(readings_root)
    rolled = daily_rollup(clean_readings(stream), spec)
    w = (
        rolled.writeStream.outputMode("update")
        .foreachBatch(write_batches(target))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def _snapshots(target: str) -> str:
    return target.rstrip("/") + "_snapshots"


def _latest(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    cols = [c for c in rows.columns if c not in ("batch", "sensor_id", "ts_date")]
    latest = rows.groupBy("sensor_id", "ts_date").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select("sensor_id", "ts_date", *[F.col(f"r.{c}").alias(c) for c in cols])


def _empty(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    schema = daily_rollup(clean_readings(spark.createDataFrame([], READINGS_SCHEMA)), spec).schema
    return spark.createDataFrame([], schema)


def _sources(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame | None:
    """Latest snapshot (as one batch) plus the batch folders after it."""
    try:
        updates = spark.read.parquet(target)
    except AnalysisException as error:
        if nothing_written_yet(error):
            return None
        raise
    if upto is not None:
        updates = updates.where(F.col("batch") <= upto)
    try:
        snaps = spark.read.parquet(_snapshots(target))
    except AnalysisException as error:
        if nothing_written_yet(error):
            return updates
        raise
    if upto is not None:
        snaps = snaps.where(F.col("upto") <= upto)
    last = snaps.agg(F.max("upto")).first()[0]
    if last is None:
        return updates
    base = snaps.where(F.col("upto") == last).withColumnRenamed("upto", "batch")
    return base.unionByName(updates.where(F.col("batch") > last))


def read_rollup(spark: SparkSession, target: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Current rollup: for each (sensor, day) the row of the latest batch,
    reading the latest snapshot and only the batches written after it."""
    rows = _sources(spark, target)
    return _empty(spark, spec) if rows is None else _latest(rows, spec)


def compact_rollup(spark: SparkSession, target: str, spec: FeatureSpec = DEFAULT_SPEC) -> int | None:
    """Write the rollup as of the newest finished batch as a snapshot next
    to the store (`<target>_snapshots/upto=<batch>`), so later reads skip
    older batch folders.  Idempotent; safe while the stream keeps writing
    newer batches.  Returns the batch the snapshot covers."""
    try:
        upto = spark.read.parquet(target).agg(F.max("batch")).first()[0]
    except AnalysisException as error:
        if nothing_written_yet(error):
            return None
        raise
    if upto is None:
        return None
    snapshot = _latest(_sources(spark, target, upto), spec)
    snapshot.write.mode("overwrite").parquet(f"{_snapshots(target)}/upto={upto}")
    return upto


def run_daily_rollup(
    spark: SparkSession,
    readings_root: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Process every reading file present now, then return the rollup."""
    q = start_daily_rollup(
        spark, readings_root, target, checkpoint, available_now=True, max_files_per_trigger=max_files_per_trigger, spec=spec
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_rollup(spark, target, spec)
