"""Batch jobs and the serving store."""

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import quality
from sensorlake.operators.cleaning import clean_readings
from sensorlake.operators.features import feature_table
from sensorlake.plans import jobs
from sensorlake.sources.serving_store import CatalogTable, JdbcOptions, jdbc_sink, publish, read_published, table_replace
from sensorlake.sources.tables import read_table, table_path
from tests.conftest import table_dir


def test_generate_then_process_csv(spark, tmp_dir):
    specs = read_table(spark, table_dir("sf0.001"), "parameter_specs")
    raw = os.path.join(tmp_dir, "raw")
    back = jobs.generate_readings_job(spark, raw, specs, num_rows=4_000, seed=3)
    assert back.count() == 4_000
    assert back.columns == ["sensor_id", "reading_date", "location", "parameter", "value", "status"]
    out = jobs.process_readings_job(spark, raw, os.path.join(tmp_dir, "ft"), fmt="csv")
    want = feature_table(clean_readings(back))
    assert out.count() == want.count()
    assert out.columns == want.columns


def test_load_publishes_then_fails_after_checks(spark, tmp_dir):
    d = table_dir("sf0.001")
    ft_path = os.path.join(tmp_dir, "ft")
    jobs.process_readings_job(spark, table_path(d, "readings"), ft_path)
    target = CatalogTable("serving_test", os.path.join(tmp_dir, "serving"))
    with pytest.raises(quality.DataQualityError) as err:
        jobs.load_serving_table_job(spark, ft_path, target)
    assert [r[0] for r in err.value.results] == ["completeness", "critical_nulls", "value_ranges"]
    # The data stays published when a check fails.
    assert read_published(spark, target).count() == spark.read.parquet(ft_path).count()
    one = read_published(spark, target, "no-such-sensor")
    assert one.count() == 0


def test_end_to_end_reports_every_check(spark, tmp_dir):
    d = table_dir("sf0.001")
    res = jobs.end_to_end(spark, table_path(d, "readings"), os.path.join(tmp_dir, "ft"), fail_on_error=False)
    rows = res.collect()
    assert [r.check_name for r in rows] == ["completeness", "critical_nulls", "value_ranges", "key_contract"]
    assert os.path.isdir(os.path.join(tmp_dir, "ft"))


def test_table_replace_recreates_empty_with_declared_schema(spark, tmp_dir):
    df = spark.createDataFrame([("s", 1.0)], "sensor_id string, temperature double")
    target = CatalogTable("replace_test", os.path.join(tmp_dir, "t"))
    table_replace(spark, target, df.schema)
    publish(df, target)
    assert read_published(spark, target).count() == 1
    table_replace(spark, target, df.schema)
    t = read_published(spark, target)
    assert t.count() == 0 and t.schema == df.schema
    publish(df.select(F.lit(2.5).alias("temperature"), "sensor_id"), target, "append")
    assert [tuple(r) for r in read_published(spark, target).collect()] == [("s", 2.5)]


def test_jdbc_sink_skipped_without_full_options(spark):
    df = spark.createDataFrame([("s",)], "sensor_id string")
    assert jdbc_sink(df, JdbcOptions(url="jdbc:none", table="t")) is False
    assert jdbc_sink(df, JdbcOptions()) is False
    with pytest.raises(ValueError):
        jdbc_sink(df, JdbcOptions(url="u", table="t", driver="d"), mode="upsert")


def test_jdbc_options_from_session(spark):
    spark.conf.set("spark.sensorlake.jdbc.url", "jdbc:example://host/db")
    try:
        o = jobs.jdbc_options_from_conf(spark)
        assert o.url == "jdbc:example://host/db" and not o.complete
    finally:
        spark.conf.unset("spark.sensorlake.jdbc.url")


def test_month_predicates_cover_each_month_once():
    from sensorlake.sources.serving_store import month_predicates

    p = month_predicates("2024-11", "2025-02")
    assert p == [
        "ts_date >= DATE '2024-11-01' AND ts_date < DATE '2024-12-01'",
        "ts_date >= DATE '2024-12-01' AND ts_date < DATE '2025-01-01'",
        "ts_date >= DATE '2025-01-01' AND ts_date < DATE '2025-02-01'",
        "ts_date >= DATE '2025-02-01' AND ts_date < DATE '2025-03-01'",
    ]


def test_parquet_readings_are_processed_on_all_cores(spark, tmp_dir):
    path = os.path.join(tmp_dir, "one-file")
    spark.range(1000).coalesce(1).write.parquet(path)
    readings = jobs.read_raw_readings(spark, path)
    assert readings.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in readings.collect()) == list(range(1000))
