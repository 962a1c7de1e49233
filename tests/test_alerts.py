"""Range alerts of a stream that is stopped and started again."""

import datetime as dt
import os

from sensorlake.streaming.alerts import read_alerts, run_range_alerts
from sensorlake.streaming.rollup import READINGS_SCHEMA

NAN = float("nan")


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def reading(sensor, value, received_at, parameter=" noise", day="2024-03-01"):
    return (sensor, day, None, parameter, value, "Good", received_at, "f")


DELIVERIES = [
    [reading("a", 5.0, at(1)), reading("a", 11.0, at(1, 3)), reading("a", 12.0, at(1, 3)), reading("a", 99.0, at(1, 4)), reading(None, -1.0, at(1))],
    [reading("a", 50.0, at(2)), reading("b", 0.0, at(2)), reading("b", 10.0, at(2)), reading("b", None, at(2)), reading("b", 99.0, at(2), "Offset"), reading("b", 99.0, at(2), "Unlisted")],
    [reading("b", 11.0, at(9)), reading("b", NAN, at(9)), reading("a", 77.0, at(9)), reading("a", 11.0, at(9), day="2024-03-02"), reading("a", 11.0, at(9), day="no day")],
]
DAY = dt.date(2024, 3, 1)
WANT = {
    ("a", DAY, "Noise"): (at(1, 3), "12.0"),
    (None, DAY, "Noise"): (at(1), "-1.0"),
    ("b", DAY, "Noise"): (at(9), "nan"),
    ("a", dt.date(2024, 3, 2), "Noise"): (at(9), "11.0"),
}


def test_each_alert_is_raised_once_over_stops(spark, tmp_dir):
    specs = spark.createDataFrame([("Noise", 0.0, 10.0), ("Offset", None, None)], "parameter string, valid_min double, valid_max double")
    files, target, state = (os.path.join(tmp_dir, name) for name in ("in", "alerts", "state"))
    assert read_alerts(spark, target).count() == 0
    for rows in [*DELIVERIES, DELIVERIES[0]]:  # the last one is delivered again
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(files)
        found = run_range_alerts(spark, files, specs, target, state)  # stops, and goes on with the next delivery
    assert {tuple(r)[:3]: (r.first_received_at, str(r.value)) for r in found.collect()} == WANT
    assert spark.read.parquet(target).count() == len(WANT)  # nothing was raised twice


def test_an_earlier_reading_that_comes_later_corrects_the_alert(spark, tmp_dir):
    specs = spark.createDataFrame([("Noise", 0.0, 10.0)], "parameter string, valid_min double, valid_max double")
    files, target, state = (os.path.join(tmp_dir, name) for name in ("in", "alerts", "state"))
    for value, received_at in ((20.0, at(5)), (30.0, at(3)), (40.0, at(4))):
        spark.createDataFrame([reading("a", value, received_at)], READINGS_SCHEMA).write.mode("append").parquet(files)
        found = run_range_alerts(spark, files, specs, target, state)
    assert [tuple(r)[3:] for r in found.collect()] == [(at(3), 30.0)]
