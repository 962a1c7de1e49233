"""The fused feature table against the operator composition, invariants
and plan shape."""

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import cleaning, daily, rollups, windows
from sensorlake.operators.features import attach_monthly, attach_profile, feature_layout, feature_table
from sensorlake.sources.tables import read_readings
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec
from tests.conftest import table_dir
from tests.helpers import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def odd_clean(spark):
    return cleaning.clean_readings(read_readings(spark, table_dir("odd")))


def composed(clean, spec=DEFAULT_SPEC):
    wf = windows.window_features(daily.daily_wide(clean, spec), spec)
    mo = rollups.monthly_pivot(rollups.monthly_stats(clean), spec)
    return feature_layout(attach_profile(attach_monthly(wf, mo), rollups.sensor_profile(clean)), spec)


def test_fused_plan_equals_composition(odd_clean):
    ft = feature_table(odd_clean)
    comp = composed(odd_clean).select(*ft.columns)
    # The composition joins profile and monthly rows even for NULL sensor ids
    # only through NULL-unsafe keys, so NULL ids get NULL there as well.
    assert_same_rows(rows_of_spark(ft), rows_of_spark(comp), ft.columns, rel=1e-9, abs_tol=1e-9)


def test_invariants(odd_clean):
    ft = feature_table(odd_clean)
    assert ft.groupBy("sensor_id", "ts_date").count().where("count > 1").count() == 0
    # monthly counts of all metrics add up to the readings of those metrics
    mo = ft.groupBy("sensor_id", "ts_month").agg(
        *[F.max(f"mo_count_{c}").alias(c) for c in DEFAULT_SPEC.metric_columns]
    )
    per_sensor = mo.groupBy("sensor_id").agg(F.sum(sum(F.coalesce(F.col(c), F.lit(0)) for c in DEFAULT_SPEC.metric_columns)).alias("n"))
    direct = odd_clean.where(F.col("parameter").isin(*DEFAULT_SPEC.metrics)).groupBy("sensor_id").count()
    j = per_sensor.join(direct, "sensor_id").where(F.col("n") != F.col("count"))
    assert j.count() == 0
    # the last bad_cum equals the number of bad days
    last = ft.groupBy("sensor_id").agg(F.max("bad_cum").alias("b"), F.sum("any_bad").alias("bad_days"))
    assert last.where(F.col("b") != F.col("bad_days")).count() == 0


def test_results_ignore_partitioning(spark, odd_clean):
    a = rows_of_spark(feature_table(odd_clean))
    b = rows_of_spark(feature_table(odd_clean.repartition(3)))
    assert_same_rows(a, b, rel=1e-12, abs_tol=1e-12)


def test_rolling_rows_is_a_parameter(odd_clean):
    spec = FeatureSpec(rolling_rows=2)
    d = daily.daily_wide(odd_clean, spec)
    r = windows.rolling_mean(d, spec).where(F.col("sensor_id").isNotNull())
    manual = d.select(
        "sensor_id", "ts_date",
        F.avg("temperature").over(windows.sensor_window().rowsBetween(-1, 0)).alias("m"),
    )
    j = r.join(manual, ["sensor_id", "ts_date"]).where(~F.col("mean_7r_temperature").eqNullSafe(F.col("m")))
    assert j.count() == 0


def test_metric_names_are_checked():
    with pytest.raises(ValueError):
        FeatureSpec(metrics=("Temp", "TEMP"))
    with pytest.raises(ValueError):
        FeatureSpec(metrics=("Any_Bad",))


def test_plan_one_scan_two_exchanges_no_join_no_python(odd_clean):
    plan = feature_table(odd_clean)._jdf.queryExecution().executedPlan().toString()
    # Key shuffles: partials by their keys, then partials by sensor.  A
    # spread of an under-split scan (by scan position) may come first.
    spread = plan.count("Exchange hashpartitioning(pmod(_nondeterministic")
    assert spread <= 1
    assert plan.count("Exchange") - spread == 2
    assert "Join" not in plan
    assert "SinglePartition" not in plan  # no unpartitioned window or global sort
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan") == 1


def test_sensor_filter_reaches_the_scan(odd_clean):
    from sensorlake.operators.serving import sensor_lookup

    plan = sensor_lookup(feature_table(odd_clean), "sensor_x")._jdf.queryExecution().optimizedPlan().toString()
    lowest_filter = [line for line in plan.split("\n") if "Filter" in line][-1]
    assert "sensor_x" in lowest_filter and "reading_date" in lowest_filter
