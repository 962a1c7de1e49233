"""The serving table's declared schema, its comparison with the dataset, and publishing behind an audit."""

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import quality, serving
from sensorlake.operators.cleaning import clean_readings
from sensorlake.operators.features import feature_table
from sensorlake.plans.jobs import audited_publish_job
from sensorlake.sources.serving_store import CatalogTable, compare_published, publish_features, read_published, read_sensor_list, serving_schema
from sensorlake.sources.tables import read_table
from tests.conftest import table_dir


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features") / "table")
    feature_table(clean_readings(read_table(spark, table_dir("odd"), "readings"))).write.parquet(path)
    return spark.read.parquet(path)


def table(tmp_dir, name):
    return CatalogTable(name, os.path.join(tmp_dir, name))


def test_drifted_types_are_loaded_as_declared(spark, features, tmp_dir):
    drifted = features.withColumns({"good_streak_days": F.col("good_streak_days").cast("string"), "noise": F.col("noise").cast("decimal(20,4)")})
    published = publish_features(drifted, table(tmp_dir, "drifted"))
    assert len(published.columns) == 85 and published.columns[11:13] == ["any_bad", "good_streak_days"]
    assert [(f.name, f.dataType) for f in published.schema] == [(f.name, f.dataType) for f in serving_schema()]
    rows = compare_published(drifted, published).collect()
    assert [r.position for r in rows] == list(range(1, 86))
    assert all(r.differing_rows == 0 for r in rows)
    assert {r.column_name: r.data_type for r in rows}["good_streak_days"] == "bigint"
    assert {r.column_name: r.filled_rows for r in rows}["ts_date"] == features.count()


def test_planted_differences_are_counted(spark, features, tmp_dir):
    published = publish_features(features, table(tmp_dir, "planted"))
    hot = F.col("bad_cum") == features.agg(F.max("bad_cum")).first()[0]
    changed = features.where(hot).count()
    other = features.withColumn("bad_cum", F.when(hot, -1).otherwise(F.col("bad_cum")))
    lost = features.where("sensor_id IS NULL").count()
    assert changed and lost
    found = {r.column_name: r.differing_rows for r in compare_published(other, published).collect()}
    assert {c for c, n in found.items() if n} == {"bad_cum"} and found["bad_cum"] == changed
    found = {r.differing_rows for r in compare_published(features.where("sensor_id IS NOT NULL"), published).collect()}
    assert found == {lost}


def test_sensors_are_listed_from_published_tables_only(spark, features, tmp_dir):
    target = table(tmp_dir, "listed")
    publish_features(features, target)
    listed = read_sensor_list(spark, target)
    assert listed.collect() == serving.sensor_catalog(features).collect()
    assert all("listed_sensors" in f for f in listed.inputFiles())


def test_only_rows_that_break_no_rule_go_live(spark, features, tmp_dir):
    target = table(tmp_dir, "audited")
    held_back = audited_publish_job(features, target, os.path.join(tmp_dir, "quarantine"))
    counts = {r.rule: r["count"] for r in held_back.groupBy("rule").count().collect()}
    whole = {k: v for _, _, measures in quality.run_checks(features) for k, v in measures.items()}
    assert counts == {rule: whole[rule] for rule in quality.row_rules() if whole[rule]}
    published = read_published(spark, target)
    assert published.count() + held_back.select("sensor_id", "ts_date").distinct().count() == features.count()
    assert {status for _, status, _ in quality.run_checks(published)} == {"PASS"}


def test_a_failing_check_keeps_the_earlier_table(spark, features, tmp_dir):
    target = table(tmp_dir, "kept")
    good = features.where("sensor_id IS NOT NULL AND location IS NOT NULL").limit(5)
    publish_features(good, target)
    repeated = features.unionByName(features)  # breaks the key rule, which no single row does
    with pytest.raises(quality.DataQualityError):
        audited_publish_job(repeated, target, os.path.join(tmp_dir, "quarantine2"))
    assert read_published(spark, target).count() == 5
