"""Column order, dataset previews, failing runs and forecasts."""

import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import quality
from sensorlake.operators.cleaning import clean_readings
from sensorlake.operators.features import feature_layout, feature_table
from sensorlake.plans import jobs
from sensorlake.plans.forecast import next_day_bad_forecast
from sensorlake.sources.tables import table_path
from tests.conftest import table_dir


def test_layout_orders_families_and_keeps_unknown_columns_last(spark):
    given = ["zebra", "bad_cum", "mo_avg_noise", "prev_noise", "any_bad", "noise", "apple", "current", "total_bad", "ts_date", "sensor_id"]
    df = spark.createDataFrame([tuple(range(len(given)))], given)
    want = ["sensor_id", "ts_date", "current", "noise", "any_bad", "prev_noise", "mo_avg_noise", "total_bad", "bad_cum", "zebra", "apple"]
    ordered = feature_layout(df)
    assert ordered.columns == want
    assert ordered.first().asDict() == df.first().asDict()


def test_a_run_with_failing_checks_raises_after_writing_and_logs_them(spark, tmp_dir, caplog):
    path = os.path.join(tmp_dir, "features")
    with caplog.at_level(logging.ERROR), pytest.raises(quality.DataQualityError) as raised:
        jobs.end_to_end(spark, table_path(table_dir("odd"), "readings"), path)
    failed = [name for name, status, _ in raised.value.results if status == quality.FAIL]
    assert "critical_nulls" in failed and spark.read.parquet(path).count() > 0
    assert all(any(f"check {name}: FAIL" in message for message in caplog.messages) for name in failed)


def test_distinct_counts_of_the_suite_equal_the_single_check(spark):
    rows = [("a", "X"), ("a", "X"), ("a", "Y"), ("b", None), (None, "X")]
    df = spark.createDataFrame(rows, "sensor_id string, location string")
    [(_, status, measures)] = quality.run_checks(df, names=("completeness",))
    assert (status, measures) == ("PASS", {"total_rows": 5, "unique_sensors": 2, "unique_locations": 2})
    [(_, status, measures)] = quality.run_checks(df.limit(0), names=("completeness",))
    assert (status, measures) == ("FAIL", {"total_rows": 0, "unique_sensors": 0, "unique_locations": 0})


def test_forecast_builds_the_features_once(spark, capsys):
    columns = ("'s' AS sensor_id", "'L' AS location", "'Noise' AS parameter", "1D AS value")
    readings = spark.range(40).selectExpr(*columns, "string(date_add(DATE'2024-01-01', int(id))) AS reading_date", "if(id % 3 = 0, 'BAD', 'GOOD') AS status")
    found = next_day_bad_forecast(feature_table(clean_readings(readings)))
    found.explain("simple")
    assert found.count() == 40 and "Window" not in capsys.readouterr().out


def test_forecast_learns_that_failures_last(spark):
    """Sensors of this test stay good or bad for twelve days at a time."""
    day = lambda n: (dt.date(2024, 1, 1) + dt.timedelta(n)).isoformat()
    rows = [(f"s{s}", day(d), "Spain", "Noise", 1.0, "Bad" if (d + 5 * s) // 12 % 2 else "Good") for s in range(12) for d in range(120)]
    readings = spark.createDataFrame(rows, "sensor_id string, reading_date string, location string, parameter string, value double, status string")
    found = next_day_bad_forecast(feature_table(clean_readings(readings))).where("split = 'test' AND label IS NOT NULL")
    right, error = found.agg(F.avg((F.col("prediction") == F.col("label")).cast("int")), F.avg(F.pow(F.col("probability") - F.col("label"), 2))).first()
    assert right > 0.85 and error < 0.15  # a guess has an error of 0.25
