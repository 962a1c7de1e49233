"""Named queries over a directory of the workload's Parquet tables.

Each function takes (spark, data_dir), reads the tables it needs from
`<data_dir>/<table>.parquet` and returns a lazy DataFrame (jobs that must
write first do so, under the session's checkpoint directory).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import cleaning, daily, explore, quality, rollups, series, serving, windows
from sensorlake.operators.features import attach_monthly as _attach_monthly
from sensorlake.operators.features import attach_profile as _attach_profile
from sensorlake.operators.features import feature_layout as _feature_layout
from sensorlake.operators.features import feature_table as _feature_table
from sensorlake.operators.synthetic import synthetic_readings as _synthetic
from sensorlake.plans import dashboard, reports, requests
from sensorlake.plans import forecast as _forecast
from sensorlake.plans import jobs as _jobs
from sensorlake.plans import refresh as _refresh
from sensorlake.sources import serving_store as _store
from sensorlake.sources.tables import read_readings, read_table, table_path
from sensorlake.spec import DEFAULT_SPEC
from sensorlake.workdir import fresh_path


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_readings(read_readings(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_table(_clean(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_wide(_clean(spark, data_dir))


def _bounds(spark: SparkSession, data_dir: str):
    return quality.bounds_from_specs(read_table(spark, data_dir, "parameter_specs"))


# ---- cleaning -------------------------------------------------------------


def normalize_strings(spark, data_dir):
    return cleaning.normalize_strings(read_readings(spark, data_dir))


def parse_dates(spark, data_dir):
    return cleaning.parse_dates(read_readings(spark, data_dir))


def drop_undated(spark, data_dir):
    return cleaning.drop_undated(cleaning.parse_dates(read_readings(spark, data_dir)))


def calendar_parts(spark, data_dir):
    return cleaning.calendar_parts(drop_undated(spark, data_dir))


def canonical_status(spark, data_dir):
    return cleaning.canonical_status(read_readings(spark, data_dir))


def bad_flag(spark, data_dir):
    return cleaning.bad_flag(cleaning.canonical_status(read_readings(spark, data_dir)))


def clean_readings(spark, data_dir):
    return _clean(spark, data_dir)


# ---- daily reduction and windows -----------------------------------------


def daily_any_bad(spark, data_dir):
    return daily.daily_any_bad(_clean(spark, data_dir))


def daily_location(spark, data_dir):
    return daily.daily_location(_clean(spark, data_dir))


def daily_pivot(spark, data_dir):
    return daily.daily_pivot(_clean(spark, data_dir))


def day_month_keys(spark, data_dir):
    return daily.day_month_keys(_clean(spark, data_dir))


def daily_wide(spark, data_dir):
    return _daily(spark, data_dir)


def previous_value(spark, data_dir):
    return windows.previous_value(_daily(spark, data_dir))


def value_delta(spark, data_dir):
    return windows.value_delta(_daily(spark, data_dir))


def rolling_mean(spark, data_dir):
    return windows.rolling_mean(_daily(spark, data_dir))


def cumulative_bad(spark, data_dir):
    return windows.cumulative_bad(_daily(spark, data_dir))


def good_streak(spark, data_dir):
    return windows.good_streak(_daily(spark, data_dir))


# ---- monthly, profile, feature table -------------------------------------


def monthly_stats(spark, data_dir):
    return rollups.monthly_stats(_clean(spark, data_dir))


def monthly_pivot(spark, data_dir):
    return rollups.monthly_pivot(rollups.monthly_stats(_clean(spark, data_dir)))


def sensor_profile(spark, data_dir):
    return rollups.sensor_profile(_clean(spark, data_dir))


def attach_monthly(spark, data_dir):
    clean = _clean(spark, data_dir)
    out = _attach_monthly(daily.daily_wide(clean), rollups.monthly_pivot(rollups.monthly_stats(clean)))
    return out.select("sensor_id", "ts_date", "ts_month", *rollups.monthly_columns())


def attach_profile(spark, data_dir):
    clean = _clean(spark, data_dir)
    out = _attach_profile(daily.daily_wide(clean), rollups.sensor_profile(clean))
    return out.select("sensor_id", "ts_date", *[c for c in rollups.sensor_profile(clean).columns if c != "sensor_id"])


def feature_table(spark, data_dir):
    return _features(spark, data_dir)


def feature_layout(spark, data_dir):
    """The feature table built for the parameters listed in parameter_specs,
    with its columns scrambled and one column of no family added, then put
    back in family order by feature_layout."""
    names = [r["parameter"] for r in read_table(spark, data_dir, "parameter_specs").select("parameter").collect()]
    spec = DEFAULT_SPEC.with_metrics([n for n in names if n])
    ft = _feature_table(_clean(spark, data_dir), spec)
    scrambled = ft.select(F.lit(None).cast("string").alias("note"), *reversed(ft.columns))
    return _feature_layout(scrambled, spec)


# ---- serving --------------------------------------------------------------


def _busiest_sensor(features: DataFrame) -> str | None:
    """The sensor with the most daily rows (smallest id on ties)."""
    r = (
        features.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .count()
        .orderBy(F.desc("count"), "sensor_id")
        .first()
    )
    return None if r is None else r["sensor_id"]


def _most_requested(spark, data_dir, endpoint: str) -> str | None:
    r = (
        read_table(spark, data_dir, "api_requests")
        .where((F.col("endpoint") == endpoint) & F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .count()
        .orderBy(F.desc("count"), "sensor_id")
        .first()
    )
    return None if r is None else r["sensor_id"]


def sensor_lookup(spark, data_dir):
    ft = _features(spark, data_dir)
    return serving.sensor_lookup(ft, _busiest_sensor(ft))


def sensor_history(spark, data_dir):
    ft = _features(spark, data_dir)
    return serving.sensor_history(ft, _most_requested(spark, data_dir, "data"))


def sensor_catalog(spark, data_dir):
    """The list of sensors as published beside the serving table."""
    target = _serving_target(spark)
    _store.publish_features(_features(spark, data_dir), target)
    return _store.read_sensor_list(spark, target)


def modal_location(spark, data_dir):
    return serving.modal_location(_features(spark, data_dir))


def sensor_summary(spark, data_dir):
    return serving.sensor_summary(_features(spark, data_dir))


def attach_modal_location(spark, data_dir):
    ft = _features(spark, data_dir)
    base = serving.sensor_summary(ft, with_location=False)
    return serving.attach_modal_location(base, serving.modal_location(ft)).select("sensor_id", "location")


def metric_coverage(spark, data_dir):
    return serving.metric_coverage(serving.sensor_summary(_features(spark, data_dir)))


def sensor_summary_response(spark, data_dir):
    return serving.sensor_summary_response(_features(spark, data_dir))


def api_request_outcomes(spark, data_dir):
    return requests.request_outcomes(_features(spark, data_dir), read_table(spark, data_dir, "api_requests"))


def history_request_rows(spark, data_dir):
    return requests.history_rows(_features(spark, data_dir), read_table(spark, data_dir, "api_requests"))


def summary_request_rows(spark, data_dir):
    return requests.summary_rows(_features(spark, data_dir), read_table(spark, data_dir, "api_requests"))


# ---- dashboard --------------------------------------------------------------


def _views(spark, data_dir):
    return read_table(spark, data_dir, "dashboard_views")


def column_filter(spark, data_dir):
    return dashboard.view_filtered_rows(_features(spark, data_dir), _views(spark, data_dir), search=False)


def row_search(spark, data_dir):
    return dashboard.view_filtered_rows(_features(spark, data_dir), _views(spark, data_dir), search=True)


def sort_rows(spark, data_dir):
    return dashboard.view_sorted_rows(_features(spark, data_dir), _views(spark, data_dir))


def _view_rows(ft, v):
    rows = serving.sensor_lookup(ft, v["sensor_id"])
    rows = explore.column_filter(rows, v["f_location"], v["f_bad"])
    rows = explore.row_search(rows, v["f_term"])
    return explore.sort_rows(rows, v["sort_key"], "desc" if v["descending"] else "asc")


def paginate(spark, data_dir):
    """The requested page of the first logged view (smallest view_id) whose
    page shows rows: sensor_id, ts_date, row_pos, record_count, page_count."""
    ft = process_readings_job(spark, data_dir)
    v = dashboard.first_view_with(ft, _views(spark, data_dir), "rows_on_page")
    cols = ["sensor_id", "ts_date", "row_pos", "record_count", "page_count"]
    if v is None:
        return explore.paginate(explore.sort_rows(ft.limit(0)), 1).select(*cols)
    return explore.paginate(_view_rows(ft, v), int(v["page"])).select(*cols)


def report_view(spark, data_dir):
    return explore.report_view(_features(spark, data_dir))


def facet_values(spark, data_dir):
    return explore.facet_values(_features(spark, data_dir))


def dashboard_view_counts(spark, data_dir):
    return dashboard.view_counts(_features(spark, data_dir), _views(spark, data_dir))


def dashboard_table_page(spark, data_dir):
    return dashboard.view_page_rows(_features(spark, data_dir), _views(spark, data_dir))


# ---- quality --------------------------------------------------------------


def check_completeness(spark, data_dir):
    return quality.check_completeness(_features(spark, data_dir))


def approx_completeness_check(spark, data_dir):
    return quality.approx_completeness_check(_features(spark, data_dir))


def check_critical_nulls(spark, data_dir):
    return quality.check_critical_nulls(_features(spark, data_dir))


def check_value_ranges(spark, data_dir):
    return quality.check_value_ranges(_features(spark, data_dir), _bounds(spark, data_dir))


def check_key_contract(spark, data_dir):
    return quality.check_key_contract(_features(spark, data_dir))


def check_suite(spark, data_dir):
    return quality.check_suite(_features(spark, data_dir), _bounds(spark, data_dir))




# ---- sources, sinks and jobs ----------------------------------------------


def _landing(spark, data_dir):
    return read_table(spark, data_dir, "landing_lines")


def _serving_target(spark):
    """JDBC when spark.sensorlake.jdbc.* is complete, else a catalog table of
    this run (its own name and folder, so runs never replace each other's)."""
    jdbc = _jobs.jdbc_options_from_conf(spark)
    if jdbc.complete:
        return jdbc
    path = fresh_path(spark, "serving")
    return _store.CatalogTable("sensorlake_serving_" + path.rsplit("-", 1)[-1], path)


def table_replace(spark, data_dir):
    """The serving table of the features dropped and recreated, empty, with
    its declared columns; returns the (empty) table."""
    target = _serving_target(spark)
    _store.publish_features(_features(spark, data_dir), target)
    _store.table_replace(spark, target, _store.serving_schema())
    return _store.read_published(spark, target)


def jdbc_sink(spark, data_dir):
    """The feature table published to the serving table (over JDBC when
    spark.sensorlake.jdbc.* is complete, else to a catalog table), read back."""
    return _store.publish_features(_features(spark, data_dir), _serving_target(spark))


def jdbc_scan(spark, data_dir):
    """The published serving table read with a bound predicate on the most
    requested sensor id."""
    target = _serving_target(spark)
    _store.publish_features(_features(spark, data_dir), target)
    return _store.read_published(spark, target, _most_requested(spark, data_dir, "data"))


def serving_load_reconciliation(spark, data_dir):
    """The serving table compared with the feature dataset it was loaded from, column by column."""
    features, target = process_readings_job(spark, data_dir), _serving_target(spark)
    return _store.compare_published(features, _store.publish_features(features, target))


def audited_publish_job(spark, data_dir):
    """Feature rows held back from publishing, with the rules they break."""
    features = process_readings_job(spark, data_dir)
    return _jobs.audited_publish_job(features, _serving_target(spark), fresh_path(spark, "quarantine"), _bounds(spark, data_dir))


def synthetic_readings(spark, data_dir):
    return _synthetic(spark, read_table(spark, data_dir, "parameter_specs"), num_rows=100_000, seed=42)


def generate_readings_job(spark, data_dir):
    specs = read_table(spark, data_dir, "parameter_specs")
    return _jobs.generate_readings_job(spark, fresh_path(spark, "generated"), specs, num_rows=100_000, seed=42)


def process_readings_job(spark, data_dir):
    return _jobs.process_readings_job(spark, table_path(data_dir, "readings"), fresh_path(spark, "features"))


def load_serving_table_job(spark, data_dir):
    features_path = fresh_path(spark, "features")
    _jobs.process_readings_job(spark, table_path(data_dir, "readings"), features_path)
    return _jobs.load_serving_table_job(
        spark, features_path, _serving_target(spark), _bounds(spark, data_dir), fail_on_error=False
    )


def end_to_end(spark, data_dir):
    """The whole batch; returns the check rows instead of raising (the
    command-line job exits non-zero on FAIL or ERROR)."""
    return _jobs.end_to_end(
        spark,
        table_path(data_dir, "readings"),
        fresh_path(spark, "features"),
        jdbc=_jobs.jdbc_options_from_conf(spark),
        bounds=_bounds(spark, data_dir),
        fail_on_error=False,
    )


def next_day_bad_forecast(spark, data_dir):
    return _forecast.next_day_bad_forecast(_features(spark, data_dir))


# ---- reports ---------------------------------------------------------------


def sensor_gap_report(spark, data_dir):
    return reports.sensor_gaps(_clean(spark, data_dir))


def duplicate_delivery_report(spark, data_dir):
    return reports.duplicate_deliveries(read_readings(spark, data_dir))


def late_arrival_report(spark, data_dir):
    readings = cleaning.parse_dates(cleaning.normalize_strings(read_readings(spark, data_dir)))
    return reports.late_arrivals(cleaning.drop_undated(readings))


def fleet_health_report(spark, data_dir):
    return reports.fleet_health(_daily(spark, data_dir))


def monthly_restatement_report(spark, data_dir):
    return reports.monthly_restatements(cleaning.clean_readings(read_readings(spark, data_dir), keep=("received_at",)))


def sensor_reliability_report(spark, data_dir):
    return reports.sensor_reliability(_daily(spark, data_dir))


def parameter_range_review(spark, data_dir):
    return reports.parameter_ranges(_clean(spark, data_dir), read_table(spark, data_dir, "parameter_specs"))


def calendar_series(spark, data_dir):
    return series.calendar_series(_daily(spark, data_dir))


def reading_anomaly_report(spark, data_dir):
    return series.anomalies(_daily(spark, data_dir))


def sensor_drift_report(spark, data_dir):
    return series.location_drift(_daily(spark, data_dir))
