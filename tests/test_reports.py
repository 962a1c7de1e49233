"""Reports and late files on small hand-worked inputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sensorlake.functions.dates import parse_day
from sensorlake.plans.reports import duplicate_deliveries, fleet_health, late_arrivals, sensor_gaps


def day(n):
    return dt.date(2024, 3, n)


def test_gaps_are_the_longest_stretches_without_readings(spark):
    clean = spark.createDataFrame([("a", day(1)), ("a", day(2)), ("a", day(2)), ("a", day(6)), ("b", day(4)), (None, day(1)), (None, day(9))], "sensor_id string, ts_date date")
    assert [tuple(r) for r in sensor_gaps(clean).collect()] == [("a", day(3), day(5), 3)]


def test_repeats_and_redeliveries_are_counted_by_file(spark):
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    same = ("s", "2024-03-01", None, "Noise", float("nan"), "ok")
    other = ("s", "2024-03-01", "", "Noise", float("nan"), "ok")
    rows = [(*same, "A", at(10)), (*same, "A", at(10)), (*same, "B", at(11)), (*same, "A", at(12)), (*other, "C", at(13))]
    readings = spark.createDataFrame(rows, "sensor_id string, reading_date string, location string, parameter string, value double, status string, source_file string, received_at timestamp")
    assert sorted(tuple(r) for r in duplicate_deliveries(readings).collect()) == [("A", 3, 1, 1), ("B", 1, 0, 1), ("C", 1, 0, 0)]


def test_repeats_are_counted_with_one_shuffle_of_the_readings(spark, capsys):
    readings = spark.createDataFrame([], "sensor_id string, reading_date string, location string, parameter string, value double, status string, source_file string, received_at timestamp")
    duplicate_deliveries(readings.repartition(3)).explain("simple")
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(reading") == 1 and plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_late_arrivals_are_counted_by_arrival_day(spark):
    at = lambda n: dt.datetime(2024, 3, n, 12)
    rows = [("a", day(9), at(10)), ("a", day(7), at(10)), ("a", day(7), at(10)), (None, day(7), at(10)), ("b", day(1), at(10)), ("a", day(12), at(11)), ("a", day(1), None)]
    found = late_arrivals(spark.createDataFrame(rows, "sensor_id string, ts_date date, received_at timestamp")).orderBy("arrival_date").collect()
    assert [tuple(r) for r in found] == [(day(10), 5, 4, 3, day(1), 3, 9, 9), (day(11), 1, 0, 0, None, None, None, None)]


def test_fleet_health_has_every_level(spark):
    rows = [("a", "X", day(1), 1), ("a", None, day(1), 0), ("b", "X", day(1), 0), (None, "X", day(1), 0)]
    found = fleet_health(spark.createDataFrame(rows, "sensor_id string, location string, ts_month date, any_bad int")).collect()
    by_key = {(r.level, r.location, r.ts_month): tuple(r)[3:] for r in found}
    assert len(found) == len(by_key) == 6
    assert by_key["location", "X", None] == (2, 3, 1, 100 / 3)
    assert by_key["location", None, None] == (1, 1, 0, 0.0)
    assert by_key["total", None, None] == (2, 4, 1, 25.0)


def test_a_day_with_a_line_end_is_no_day(spark):
    days = spark.createDataFrame([("2024-01-05\n",), ("2024-01-05",)], "d string")
    assert [r[0] for r in days.select(parse_day(F.col("d"))).collect()] == [None, dt.date(2024, 1, 5)]
