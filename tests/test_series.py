"""Daily series, anomalies, drift and failures on small hand-worked inputs."""

import datetime as dt
import statistics

from sensorlake.operators.series import anomalies, calendar_series, location_drift
from sensorlake.plans.reports import monthly_restatements, parameter_ranges, sensor_reliability
from sensorlake.spec import FeatureSpec

NOISE = FeatureSpec(metrics=("Noise", "Offset"), served_metrics=())
DAILY = "sensor_id string, ts_date date, ts_month date, location string, any_bad int, noise double, offset double"
NAN, INF = float("nan"), float("inf")


def day(n):
    return dt.date(2024, 3, 1) + dt.timedelta(n - 1)


def daily(spark, rows):
    return spark.createDataFrame([(s, d, d.replace(day=1), place, bad, noise, offset) for s, d, place, bad, noise, offset in rows], DAILY)


def test_each_metric_carries_its_own_last_value(spark):
    rows = [("a", day(1), None, 0, None, 5.0), ("a", day(2), None, 0, NAN, None), ("a", day(5), None, 0, 7.0, None), (None, day(1), None, 0, 1.0, 1.0)]
    found = calendar_series(daily(spark, rows), NOISE).orderBy("ts_date").collect()
    assert [(r.ts_date, r.has_readings, r.days_since_reading, str(r.noise), r.offset) for r in found] == [
        (day(1), 1, 0, "None", 5.0),
        (day(2), 1, 0, "nan", 5.0),
        (day(3), 0, 1, "nan", 5.0),
        (day(4), 0, 2, "nan", 5.0),
        (day(5), 1, 0, "7.0", 5.0),
    ]


def test_anomalies_equal_a_plain_loop(spark):
    values = [10.0 + i % 3 for i in range(40)]
    values[5:8], values[20], values[30], values[33] = [None, NAN, INF], 90.0, -40.0, 1e12
    rows = [("a", day(i + 1), None, 0, v, 4.0 if i < 39 else 9.0) for i, v in enumerate(values)]  # offset has a constant baseline
    want = []
    usable = [v if v is not None and abs(v) < INF else None for v in values]
    for i, v in enumerate(usable):
        before = [b for b in usable[max(0, i - 30) : i] if b is not None]
        if v is not None and len(before) >= 10 and abs(v - statistics.mean(before)) > 3 * statistics.stdev(before):
            want.append((day(i + 1), "noise", v))
    assert len(want) >= 2
    assert [(r.ts_date, r.metric, r.value) for r in anomalies(daily(spark, rows), spec=NOISE).orderBy("ts_date").collect()] == want


def test_drift_is_measured_against_the_other_sensors(spark):
    rows = [(s, day(1), "X", 0, v, None) for s, v in zip("abcd", (10.0, 20.0, 30.0, 70.0))]
    rows += [(s, day(2), "X", 0, 5.0, None) for s in "abc"] + [("a", day(3), "Y", 0, 1.0, None), ("b", day(3), "Y", 0, 9.0, None), (None, day(3), "Y", 0, 9.0, None)]
    found = {r.sensor_id: (r.compared_days, r.mean_deviation, r.days_above) for r in location_drift(daily(spark, rows), NOISE).collect()}
    assert found == {"a": (2, -10.0, 0), "b": (2, -5.0, 0), "c": (2, 5.0, 1), "d": (1, 50.0, 1)}


def test_failures_end_on_the_next_good_row(spark):
    rows = [("a", day(d), None, bad, None, None) for d, bad in ((1, 1), (2, 1), (3, 0), (4, 0), (5, 1), (6, 0))]
    rows += [("b", day(1), None, 0, None, None), ("c", day(3), None, 0, None, None), ("c", day(9), None, 1, None, None)]
    found = {r.sensor_id: tuple(r)[1:] for r in sensor_reliability(daily(spark, rows)).collect()}
    assert found == {"a": (2, 3, 1.5, 2.0, None), "b": (0, 0, None, None, None), "c": (1, 1, None, None, day(9))}


def test_closed_and_late_readings_make_up_the_month(spark):
    at = lambda month, d, hour: dt.datetime(2024, month, d, hour)
    rows = [("a", "Noise", 1.0, 0, at(2, 1, 23)), ("a", "Noise", 4.0, 1, at(2, 2, 0)), ("b", "Noise", None, 0, at(5, 1, 0)), ("c", "Noise", 1.0, 0, at(1, 9, 0))]
    january = dt.date(2024, 1, 1)
    clean = spark.createDataFrame([(*r[:2], january, *r[2:]) for r in rows], "sensor_id string, parameter string, ts_month date, value double, is_bad int, received_at timestamp")
    found = {r.sensor_id: tuple(r)[3:] for r in monthly_restatements(clean).collect()}
    assert found == {"a": (1, 1, 1.0, 0.0, 2, 2.5, 0.5), "b": (1, 0, None, None, 1, None, 0.0)}


def test_percentiles_are_values_that_occur(spark):
    values = [float(v) for v in range(1, 1001)] + [None, NAN, INF]
    clean = spark.createDataFrame([("Noise", v) for v in values], "parameter string, value double").repartition(5)
    specs = spark.createDataFrame([("Noise", 3.0, None), ("Offset", None, None)], "parameter string, valid_min double, valid_max double")
    found = {r.parameter: tuple(r)[1:] for r in parameter_ranges(clean, specs).collect()}
    assert found == {"Noise": (1003, 1000, 2, 1.0, 10.0, 500.0, 990.0, 999.0), "Offset": (0, 0, 0, None, None, None, None, None)}
