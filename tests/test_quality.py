"""Quality checks: passing, failing, empty and ERROR cases."""

import pytest

from sensorlake.operators import quality


def frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "sensor_id string, ts_date date, location string, temperature double, humidity double, "
        "pressure double, vibration double",
    )


def test_empty_table_counts_zero_and_fails(spark):
    res = {n: (s, m) for n, s, m in quality.run_checks(frame(spark, []))}
    assert res["completeness"] == ("FAIL", {"total_rows": 0, "unique_sensors": 0, "unique_locations": 0})
    assert res["critical_nulls"][0] == "FAIL" and set(res["critical_nulls"][1].values()) == {0}
    assert res["value_ranges"][0] == "FAIL"
    assert res["key_contract"] == ("PASS", {"duplicate_keys": 0, "null_keys": 0, "long_sensor_ids": 0, "long_locations": 0})
    row = quality.check_completeness(frame(spark, [])).first()
    assert tuple(row) == (0, 0, 0, "FAIL")


def test_bounds_nan_and_null(spark):
    import datetime as dt

    d = dt.date(2024, 1, 1)
    rows = [
        ("a", d, "X", -50.0, 100.0, 2000.0, 0.0),  # bounds are valid
        ("b", d, "X", float("nan"), None, None, float("nan")),  # NaN above every bound
        ("c", d, "X", None, None, None, -0.1),
        ("d", d, "X", None, None, None, None),  # out of scope
    ]
    r = quality.check_value_ranges(frame(spark, rows)).first()
    assert (r.total_rows_with_values, r.invalid_temperature, r.invalid_humidity, r.invalid_pressure, r.invalid_vibration) == (3, 1, 0, 0, 1)
    assert r.range_validation_status == "FAIL"


def test_key_contract(spark):
    import datetime as dt

    d = dt.date(2024, 1, 1)
    rows = [("a", d, "X", None, None, None, None)] * 3 + [
        (None, d, "X", None, None, None, None),
        ("x" * 51, d, "é" * 101, None, None, None, None),
    ]
    r = quality.check_key_contract(frame(spark, rows)).first()
    assert tuple(r) == (1, 1, 1, 1, "FAIL")


def test_missing_column_is_error_and_others_still_run(spark):
    df = frame(spark, [("a", None, "X", 1.0, 1.0, 1.0, 1.0)]).drop("vibration")
    res = {n: (s, m) for n, s, m in quality.run_checks(df)}
    assert res["value_ranges"] == ("ERROR", {})
    assert res["completeness"][0] == "PASS"
    with pytest.raises(quality.DataQualityError):
        quality.raise_on_failure(quality.check_suite(df))


def test_suite_order_and_schema(spark):
    out = quality.check_suite(frame(spark, []))
    assert [r.check_name for r in out.collect()] == ["completeness", "critical_nulls", "value_ranges", "key_contract"]
    assert out.schema["measures"].dataType.simpleString() == "map<string,bigint>"


def test_approx_completeness_exact_when_small(spark):
    import datetime as dt

    rows = [(f"s{i % 57}", dt.date(2024, 1, 1), f"L{i % 9}", None, None, None, None) for i in range(500)]
    r = quality.approx_completeness_check(frame(spark, rows)).first()
    assert tuple(r) == (500, 57, 9, "PASS")
    assert tuple(quality.approx_completeness_check(frame(spark, [])).first()) == (0, 0, 0, "FAIL")


def test_approx_completeness_within_five_percent(spark):
    df = spark.range(200_000).selectExpr("cast(id % 20000 as string) as sensor_id", "cast(id % 150 as string) as location")
    r = quality.approx_completeness_check(df).first()
    assert abs(r.unique_sensors - 20000) <= 0.05 * 20000
    assert r.unique_locations == 150 or abs(r.unique_locations - 150) <= 7
