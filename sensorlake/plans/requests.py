"""Answer logged serving requests (list, data, summary) in batch.

Requests are joined to per-sensor results on the exact sensor id, so ids
differing in case or padding do not match and NULL ids match nothing.  Where
each request needs all rows of its sensor, the requests of a sensor that is
asked for often are spread over several tasks (see sensor_join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.serving import history_positions, sensor_summary_response
from sensorlake.plans.sensor_join import asked_for, join_shares, shares_of
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec

OK, NOT_FOUND, INVALID = "ok", "not_found", "invalid"


def effective_limit(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    return F.coalesce(F.col("row_limit"), F.lit(spec.history_default)).cast("bigint")


def limit_ok(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    lim = effective_limit(spec)
    return (lim >= 1) & (lim <= spec.history_max)


def _known_id() -> Column:
    return F.col("sensor_id").isNotNull() & (F.col("sensor_id") != "")


def request_outcomes(features: DataFrame, requests: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per request: outcome and result_rows.  list: the catalog row count
    ('not_found' when 0); data: 'invalid' for a limit outside 1..10,000, else
    the history row count or 'not_found'; summary: 1 row or 'not_found'."""
    per_sensor = features.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("days"))
    catalog_rows = per_sensor.agg(F.count("*")).scalar()
    known = per_sensor.where(F.col("sensor_id").isNotNull())
    j = requests.join(known.withColumnRenamed("sensor_id", "_sid"), F.col("sensor_id") == F.col("_sid"), "left")
    found = _known_id() & F.col("days").isNotNull()
    ep = F.col("endpoint")
    outcome = (
        F.when(ep == "list", F.when(catalog_rows > 0, F.lit(OK)).otherwise(F.lit(NOT_FOUND)))
        .when((ep == "data") & ~limit_ok(spec), F.lit(INVALID))
        .when(found, F.lit(OK))
        .otherwise(F.lit(NOT_FOUND))
    )
    rows = (
        F.when(ep == "list", catalog_rows)
        .when((ep == "data") & ~limit_ok(spec), F.lit(0))
        .when((ep == "data") & found, F.least(effective_limit(spec), F.col("days")))
        .when((ep == "summary") & found, F.lit(1))
        .otherwise(F.lit(0))
    )
    return j.select(
        "request_id", "endpoint", outcome.alias("outcome"), rows.cast("bigint").alias("result_rows")
    )


def history_rows(features: DataFrame, requests: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (valid history request, returned daily row): request_id,
    sensor_id, ts_date and the row's 1-based position by day."""
    data = requests.where((F.col("endpoint") == "data") & limit_ok(spec) & _known_id()).select(
        "request_id", "sensor_id", effective_limit(spec).alias("lim")
    )
    shares = shares_of(data)
    pos = asked_for(history_positions(features), shares)
    j = join_shares(data, shares, pos).where(F.col("row_pos") <= F.col("lim"))
    return j.select("request_id", "sensor_id", "ts_date", "row_pos")


def summary_rows(features: DataFrame, requests: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One summary response row per summary request of a known sensor,
    under the request's own id."""
    summ = requests.where((F.col("endpoint") == "summary") & _known_id()).select("request_id", "sensor_id")
    resp = sensor_summary_response(features, spec=spec)
    return summ.join(resp, "sensor_id").select("request_id", *resp.columns)
