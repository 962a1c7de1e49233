"""Serving and dashboard operators: coverage fold, limits, pages, sorting,
report text, and batch views against single-view operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import explore, serving
from sensorlake.operators.features import feature_table
from sensorlake.operators.cleaning import clean_readings
from sensorlake.plans import dashboard
from sensorlake.sources.tables import read_readings, read_table
from tests.conftest import table_dir


@pytest.fixture(scope="module")
def features(spark):
    return feature_table(clean_readings(read_readings(spark, table_dir("sf0.001")))).cache()


def test_partial_metric_coverage(spark):
    cols = serving.summary_columns()
    ms = ["temperature", "humidity", "pressure", "vibration", "noise", "current", "offset"]
    row = {c: None for c in cols}
    row.update(sensor_id="S1", **{f"has_{m}": 0 for m in ms})
    row.update(has_temperature=20, has_humidity=20, avg_temperature=22.5, avg_humidity=55.0)
    schema = ", ".join(
        f"{c} {'bigint' if c.startswith('has_') else 'double' if c.startswith('avg_') else 'string'}"
        for c in ["sensor_id"] + [c for c in cols if c.startswith(("has_", "avg_"))]
    )
    df = spark.createDataFrame([tuple(row[c] for c in schema_names(schema))], schema)
    r = serving.metric_coverage(df).first()
    assert r.parameters == ["Temperature", "Humidity"]
    assert r.avg_values == {"temperature": 22.5, "humidity": 55.0}


def schema_names(schema):
    return [part.strip().split(" ")[0] for part in schema.split(",")]


def test_history_limits(features):
    sid = features.where(F.col("sensor_id").isNotNull()).first().sensor_id
    with pytest.raises(ValueError):
        serving.sensor_history(features, sid, 50_000)
    with pytest.raises(ValueError):
        serving.sensor_history(features, sid, 0)
    rows = serving.sensor_history(features, sid, 3).collect()
    days = [r.ts_date for r in features.where(F.col("sensor_id") == sid).orderBy("ts_date").limit(3).collect()]
    assert [r.ts_date for r in rows] == days
    assert len(serving.sensor_lookup(features, sid).columns) == 82
    assert serving.sensor_lookup(features, sid.upper() + " ").count() == 0


def test_sensor_lookup_pushes_filter_to_scan(spark, tmp_dir, features):
    features.write.mode("overwrite").parquet(tmp_dir + "/ft")
    df = serving.sensor_lookup(spark.read.parquet(tmp_dir + "/ft"), "sensor_x")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,sensor_x)]" in plan


def test_pages_concatenate_to_sorted_view(features):
    sid = serving.sensor_catalog(features).where(F.col("sensor_id").isNotNull()).orderBy(F.desc("total_readings")).first().sensor_id
    rows = serving.sensor_lookup(features, sid)
    for col, direction in [(None, "asc"), ("Location", "desc"), ("temperature", "desc"), ("any_bad", "asc")]:
        s = explore.sort_rows(rows, col, direction)
        full = [r.ts_date for r in s.orderBy("row_pos").collect()]
        n = len(full)
        pages = []
        k = 1
        while True:
            p = explore.paginate(s, k, page_size=7).orderBy("row_pos").collect()
            if not p:
                break
            assert p[0].record_count == n and p[0].page_count == -(-n // 7)
            pages += [r.ts_date for r in p]
            k += 1
        assert pages == full
    with pytest.raises(ValueError):
        explore.paginate(explore.sort_rows(rows), 0)


def test_sort_nulls_last_both_ways(spark):
    df = spark.createDataFrame(
        [("s", dt.date(2024, 1, d), v) for d, v in [(1, 2.0), (2, None), (3, 1.0), (4, 2.0)]],
        "sensor_id string, ts_date date, temperature double",
    )
    asc = [r.ts_date.day for r in explore.sort_rows(df, "Temperature").orderBy("row_pos").collect()]
    desc = [r.ts_date.day for r in explore.sort_rows(df, "temperature", "desc").orderBy("row_pos").collect()]
    assert asc == [3, 1, 4, 2] and desc == [1, 4, 3, 2]
    with pytest.raises(ValueError):
        explore.sort_rows(df, "bogus")


def test_report_text(spark):
    df = spark.createDataFrame(
        [("s", dt.date(2024, 1, 5), None, 1, None, 2.675, 0.004, -0.001, float("nan"))],
        "sensor_id string, ts_date date, location string, any_bad int, good_streak_days int, "
        "temperature double, delta_temperature double, delta_pressure double, humidity double",
    )
    for c in ["pressure", "mean_7r_humidity", "vibration", "mean_7r_vibration", "noise", "prev_noise", "current", "mean_7r_current"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    r = explore.report_view(df).first()
    assert (r.date_text, r.location, r.status, r.good_streak_days) == ("Jan 5, 2024", "N/A", "Bad", "0")
    assert (r.temperature, r.delta_temperature, r.delta_pressure, r.humidity, r.pressure) == ("2.68", "+0.00", "-0.00", "NaN", "N/A")


def test_batch_views_match_single_view_operators(spark, features):
    views = read_table(spark, table_dir("sf0.001"), "dashboard_views")
    batch = dashboard.view_sorted_rows(features, views)
    counts = {r.view_id: r for r in dashboard.view_counts(features, views).collect()}
    for v in dashboard.normalize_views(views).where("valid").orderBy("view_id").limit(8).collect():
        rows = serving.sensor_lookup(features, v.sensor_id)
        rows = explore.column_filter(rows, v.f_location, v.f_bad)
        rows = explore.row_search(rows, v.f_term)
        single = [(r.ts_date, r.row_pos) for r in explore.sort_rows(rows, v.sort_key, "desc" if v.descending else "asc").collect()]
        got = [(r.ts_date, r.row_pos) for r in batch.where(F.col("view_id") == v.view_id).collect()]
        assert sorted(got) == sorted(single)
        assert counts[v.view_id].record_count == len(single)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_view_counts_equal_row_by_row_counts(spark, folder):
    d = table_dir(folder)
    ft = feature_table(clean_readings(read_readings(spark, d)))
    v = dashboard.normalize_views(read_table(spark, d, "dashboard_views"))
    states = v.where("valid").select(*dashboard.FILTER_STATE).distinct()
    fast = {tuple(r[:4]): r.n for r in dashboard.state_counts(ft, states).collect()}
    brute = {
        tuple(r[:4]): r["count"]
        for r in dashboard.state_rows(ft, states).groupBy(*dashboard.FILTER_STATE).count().collect()
    }
    assert fast == brute


def test_batch_pages_match_single_view_pages(spark, features):
    views = read_table(spark, table_dir("sf0.001"), "dashboard_views")
    batch = dashboard.view_page_rows(features, views).cache()
    assert batch.columns[:4] == ["view_id", "row_pos", "sensor_id", "ts_date"]
    checked = 0
    for v in dashboard.normalize_views(views).where("valid").orderBy("view_id").collect():
        rows = serving.sensor_lookup(features, v.sensor_id)
        rows = explore.column_filter(rows, v.f_location, v.f_bad)
        rows = explore.row_search(rows, v.f_term)
        ranked = explore.sort_rows(rows, v.sort_key, "desc" if v.descending else "asc")
        page = explore.paginate(ranked, int(v.page))
        want = sorted(
            (r.row_pos, r.date_text, r.temperature, r.delta_pressure)
            for r in page.select("row_pos", *explore.report_view_cols()).collect()
        )
        got = sorted(
            (r.row_pos, r.date_text, r.temperature, r.delta_pressure)
            for r in batch.where(F.col("view_id") == v.view_id).collect()
        )
        assert got == want
        checked += bool(want)
        if checked >= 4:
            break
    assert checked > 0


def test_global_positions_number_whole_input(spark, features):
    s = explore.sort_rows(features.select("sensor_id", "ts_date", "temperature").repartition(5), "temperature", "desc", within=())
    got = [(r.sensor_id, r.ts_date, r.row_pos) for r in s.collect()]
    assert sorted(p for _, _, p in got) == list(range(1, len(got) + 1))
    ordered = features.orderBy(
        F.col("temperature").desc_nulls_last(), F.col("sensor_id").asc_nulls_last(), F.col("ts_date").asc_nulls_last()
    ).select("sensor_id", "ts_date").collect()
    by_pos = [(a, b) for a, b, _ in sorted(got, key=lambda x: x[2])]
    assert by_pos == [(r.sensor_id, r.ts_date) for r in ordered]


def test_global_pages_concatenate(spark, features):
    rows = features.select("sensor_id", "ts_date", "humidity")
    s = explore.sort_rows(rows, "humidity", "asc", within=())
    n = rows.count()
    pages = []
    for k in range(1, -(-n // 250) + 2):
        p = explore.paginate(s, k, page_size=250, within=()).orderBy("row_pos").collect()
        assert all(r.record_count == n and r.page_count == -(-n // 250) for r in p)
        pages += [r.row_pos for r in p]
    assert pages == list(range(1, n + 1))
