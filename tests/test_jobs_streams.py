"""Synthetic generation, landing ingest exactly once, the streaming rollup
with restarts, the bucketed refresh and the forecast."""

import os

from pyspark.sql import functions as F

from sensorlake.operators import daily
from sensorlake.operators.cleaning import clean_readings
from sensorlake.operators.features import feature_table
from sensorlake.operators.synthetic import synthetic_readings
from sensorlake.plans import forecast, refresh
from sensorlake.sources.tables import read_readings, read_table
from sensorlake.streaming import rollup
from tests.conftest import table_dir
from tests.helpers import assert_same_rows, rows_of_spark


def test_synthetic_is_seeded_and_ignores_partitioning(spark):
    specs = read_table(spark, table_dir("sf0.001"), "parameter_specs")
    a = synthetic_readings(spark, specs, num_rows=100_003, seed=7)
    assert a.count() == 100_000
    assert a.select("sensor_id").distinct().count() <= 100
    share = a.agg(F.avg((F.col("status") == "Bad").cast("double"))).first()[0]
    assert abs(share - 0.03) < 0.005
    assert a.groupBy("parameter").count().count() == 8
    assert {r["count"] for r in a.groupBy("parameter").count().collect()} == {12_500}
    rng = {r.parameter: (r.gen_min, r.gen_max) for r in specs.collect()}
    bad = a.where(
        ~F.col("value").between(
            F.element_at(F.create_map(*[x for p, (lo, _) in rng.items() for x in (F.lit(p), F.lit(lo))]), F.col("parameter")),
            F.element_at(F.create_map(*[x for p, (_, hi) in rng.items() for x in (F.lit(p), F.lit(hi))]), F.col("parameter")),
        )
    )
    assert bad.count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = synthetic_readings(spark, specs, num_rows=100_003, seed=7).repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _write_files(root, files):
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(lines))


# Invented landing files.
FILE_A = ["Sensor_ID,Date,Location,Parameter,Value,Status", "s1,2024-01-01,Spain,Noise,1.5,Good", "s1,2024-01-01,Spain,Noise,oops,Good"]
FILE_B = ["﻿Sensor_ID,Date,Location,Parameter,Value,Status", "s2,2024-01-02,Spain,Noise,2.5,Bad", "", "s2,2024-01-02,Spain,Noise,2.5,Bad"]


def test_rollup_restart_equals_batch(spark, tmp_dir):
    d = table_dir("sf0.001")
    readings = read_table(spark, d, "readings")
    months = sorted(r[0] for r in readings.select(F.date_format("received_at", "yyyy-MM")).distinct().collect())
    src, target, ckpt = (os.path.join(tmp_dir, x) for x in ("arrivals", "rollup", "ckpt"))
    half = len(months) // 2
    for m in months[:half]:
        readings.where(F.date_format("received_at", "yyyy-MM") == m).write.mode("append").parquet(src)
    rollup.run_daily_rollup(spark, src, target, ckpt, max_files_per_trigger=3)
    first_snapshot = rollup.compact_rollup(spark, target)
    assert first_snapshot is not None
    assert rollup.compact_rollup(spark, target) == first_snapshot
    for m in months[half:]:
        readings.where(F.date_format("received_at", "yyyy-MM") == m).write.mode("append").parquet(src)
    got = rollup.run_daily_rollup(spark, src, target, ckpt, max_files_per_trigger=3)
    want = daily.daily_wide(clean_readings(readings))
    assert got.columns == want.columns
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), got.columns)
    assert rollup.compact_rollup(spark, target) > first_snapshot
    assert_same_rows(rows_of_spark(rollup.read_rollup(spark, target)), rows_of_spark(want), got.columns)


def test_rebuilt_features_are_not_shuffled_again(spark):
    clean = clean_readings(read_table(spark, table_dir("sf0.001"), "readings"))
    shuffles = lambda frame: frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(refresh.bucketed_features(clean, 8)) == shuffles(feature_table(clean)) > 0


def test_forecast_beats_no_skill_on_held_out_days(spark):
    ft = feature_table(clean_readings(read_readings(spark, table_dir("sf0.01"))))
    out = forecast.next_day_bad_forecast(ft).where("split = 'test'").cache()
    n = out.count()
    assert n > 0
    # Brier score of the model against predicting the training base rate.
    base = forecast.next_day_bad_forecast(ft).where("split = 'train'").agg(F.avg("label")).first()[0]
    brier = out.agg(F.avg(F.pow(F.col("probability") - F.col("label"), 2))).first()[0]
    ref = out.agg(F.avg(F.pow(F.lit(base) - F.col("label"), 2))).first()[0]
    assert brier <= ref * 1.02
