"""Requests and views of a sensor that is asked for very often."""

import datetime as dt

import pytest

from sensorlake.operators.explore import REPORT_COLUMNS
from sensorlake.operators.serving import served_columns
from sensorlake.plans import dashboard, requests, sensor_join
from sensorlake.plans.sensor_join import asked_for, join_shares, shares_of

REQUESTS = "request_id long, endpoint string, sensor_id string, row_limit int"


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def features(spark):
    """Invented feature rows: ten days each of two sensors, other columns NULL."""
    rows = [(s, dt.date(2024, 3, d), "Spain" if d % 2 else None, d % 3 == 0) for s in ("hot", "cold") for d in range(1, 11)]
    known = spark.createDataFrame(rows, "sensor_id string, ts_date date, location string, bad boolean").selectExpr("*", "CAST(bad AS int) AS any_bad")
    absent = [c for c in dict.fromkeys([*served_columns(), *REPORT_COLUMNS]) if c not in known.columns]
    return known.selectExpr("*", *(f"CAST(NULL AS double) AS {c}" for c in absent))


def test_each_request_meets_all_rows_of_its_sensor(spark):
    asked = spark.createDataFrame([(i, "hot" if i % 10 else "cold") for i in range(500)] + [(500, "unknown"), (501, None)], "request_id long, sensor_id string")
    shares = shares_of(asked)
    assert {r.sensor_id: r.shares for r in shares.collect()} == {"hot": 8, "cold": 1, "unknown": 1}
    found = join_shares(asked, shares, asked_for(features(spark), shares))
    assert found.count() == 5000 and found.select("request_id", "ts_date").distinct().count() == 5000
    assert found.where("sensor_id = 'hot'").select("share").distinct().count() == 8


def test_histories_are_joined_by_a_key_finer_than_the_sensor(spark, no_broadcast):
    asked = spark.createDataFrame([(i, "data", "hot", 1 + i % 12) for i in range(300)] + [(300, "data", "cold", None), (301, "data", "cold", 0)], REQUESTS)
    found = requests.history_rows(features(spark), asked)
    assert found.count() == sum(min(1 + i % 12, 10) for i in range(300)) + 10
    assert "hashpartitioning(sensor_id" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert [line for line in plan.splitlines() if "SortMergeJoin" in line and "share" in line]


def test_views_are_ranked_without_another_shuffle(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(sensor_join, "SHARE", 2)
    views = [(i, "hot", place, bad, None, "location", direction, 1) for i, (place, bad, direction) in enumerate((p, b, d) for p in (None, "Spain") for b in ("0", "1", "") for d in ("asc", "desc"))]
    views = spark.createDataFrame(views, "view_id long, sensor_id string, location_filter string, any_bad_filter string, search_term string, sort_column string, sort_direction string, page int")
    found = dashboard.view_sorted_rows(features(spark), views)
    counts = {r.view_id: r["count"] for r in found.groupBy("view_id").count().collect()}
    assert counts == {r.view_id: r.record_count for r in dashboard.view_counts(features(spark), views).collect()}
    assert [counts[i] for i in range(0, 12, 2)] == [7, 3, 10, 3, 2, 5]
    ranked = dashboard.ranked_state_rows(features(spark), dashboard.normalize_views(views).select(*dashboard.SORT_STATE).distinct())
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    window, join = plan.index("Window"), plan.index("SortMergeJoin")
    assert window < join and "Exchange" not in plan[window:join]
    assert dashboard.first_view_with(features(spark), views, "record_count")["view_id"] == 0
    assert dashboard.first_view_with(features(spark), views.where("view_id < 0"), "record_count") is None
