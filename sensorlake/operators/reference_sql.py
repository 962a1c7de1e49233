"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a complete query over the raw tables registered as views
under their own names (readings, landing_lines, parameter_specs,
api_requests, dashboard_views).  The test suite runs them in DuckDB and
compares the Spark results with them; they are written independently of
the Spark plans (for instance the good streak here uses the classic
gaps-and-islands partitioning by running bad count).
"""

from __future__ import annotations

from sensorlake.spec import DEFAULT_METRICS, SERVED_METRICS


def _title(x: str) -> str:
    # Lower-case, then upper-case the first letter of each space-separated word.
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(lower(trim({x}, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END"
    )


_DAY = (
    "CASE WHEN regexp_full_match(reading_date, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}[.][0-9]{2}[.][0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}') "
    "THEN try_strptime(replace(replace(reading_date, '.', '-'), '/', '-'), '%Y-%m-%d')::DATE END"
)
_STATUS = (
    "CASE WHEN upper(trim(status, ' ')) IN ('GOOD', 'BAD') THEN upper(trim(status, ' ')) ELSE 'UNKNOWN' END"
)

CLEAN_CTE = f"""
clean AS (
  SELECT sensor_id, location, parameter, value, status, ts_date,
         CAST(year(ts_date) AS INTEGER) AS year, CAST(month(ts_date) AS INTEGER) AS month,
         CAST(day(ts_date) AS INTEGER) AS day, CAST(date_trunc('month', ts_date) AS DATE) AS ts_month,
         CASE WHEN status = 'BAD' THEN 1 ELSE 0 END AS is_bad
  FROM (
    SELECT trim(sensor_id, ' ') AS sensor_id, {_title('location')} AS location,
           {_title('parameter')} AS parameter, value, {_STATUS} AS status, {_DAY} AS ts_date
    FROM readings) t
  WHERE ts_date IS NOT NULL)"""

_METRIC_MAX = ",\n         ".join(
    f'max(value) FILTER (WHERE parameter = \'{m}\') AS "{m.lower()}"' for m in DEFAULT_METRICS
)
_METRICS = ", ".join(f'"{m.lower()}"' for m in DEFAULT_METRICS)

DAILY_CTE = f"""
daily AS (
  SELECT sensor_id, ts_date, CAST(date_trunc('month', ts_date) AS DATE) AS ts_month,
         min(location) AS location, CAST(max(is_bad) AS INTEGER) AS any_bad,
         {_METRIC_MAX}
  FROM clean GROUP BY sensor_id, ts_date)"""

PROFILE_CTE = """
profile AS (
  SELECT sensor_id, count(*) AS total_readings, CAST(sum(is_bad) AS BIGINT) AS total_bad,
         sum(is_bad) / count(*) AS total_pct_bad, min(ts_date) AS first_seen_date,
         max(ts_date) AS last_seen_date, count(DISTINCT location) AS distinct_locations,
         count(DISTINCT parameter) AS distinct_parameters,
         CAST(datediff('day', min(ts_date), max(ts_date)) + 1 AS INTEGER) AS days_active
  FROM clean GROUP BY sensor_id)"""

# Daily rows with the lifetime profile (enough of the feature table for the
# checks, catalog, summary and serving queries).
FEATURES_CTE = f"""
features AS (
  SELECT d.*, p.total_readings, p.total_bad, p.total_pct_bad, p.first_seen_date,
         p.last_seen_date, p.days_active
  FROM daily d LEFT JOIN profile p ON d.sensor_id = p.sensor_id)"""

_WITH_FEATURES = f"WITH {CLEAN_CTE},{DAILY_CTE},{PROFILE_CTE},{FEATURES_CTE}"

CLEAN_READINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

DAILY_WIDE_SQL = f"WITH {CLEAN_CTE},{DAILY_CTE} SELECT sensor_id, ts_date, ts_month, location, any_bad, {_METRICS} FROM daily"

_W = "WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_date)"

PREVIOUS_VALUE_SQL = f"""WITH {CLEAN_CTE},{DAILY_CTE}
SELECT sensor_id, ts_date, {", ".join(f'lag("{m.lower()}") OVER w AS prev_{m.lower()}' for m in DEFAULT_METRICS)}
FROM daily {_W}"""

VALUE_DELTA_SQL = f"""WITH {CLEAN_CTE},{DAILY_CTE}
SELECT sensor_id, ts_date, {", ".join(f'"{m.lower()}" - lag("{m.lower()}") OVER w AS delta_{m.lower()}' for m in DEFAULT_METRICS)}
FROM daily {_W}"""

ROLLING_MEAN_SQL = f"""WITH {CLEAN_CTE},{DAILY_CTE}
SELECT sensor_id, ts_date, {", ".join(f'avg("{m.lower()}") OVER r AS mean_7r_{m.lower()}' for m in DEFAULT_METRICS)}
FROM daily WINDOW r AS (PARTITION BY sensor_id ORDER BY ts_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

CUMULATIVE_BAD_SQL = f"""WITH {CLEAN_CTE},{DAILY_CTE}
SELECT sensor_id, ts_date,
       CAST(sum(coalesce(any_bad, 0)) OVER (PARTITION BY sensor_id ORDER BY ts_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS bad_cum
FROM daily"""

GOOD_STREAK_SQL = f"""WITH {CLEAN_CTE},{DAILY_CTE},
g AS (SELECT *, sum(coalesce(any_bad, 0)) OVER (PARTITION BY sensor_id ORDER BY ts_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bad_cum FROM daily)
SELECT sensor_id, ts_date,
       CAST(CASE WHEN any_bad = 1 THEN 0
            ELSE row_number() OVER (PARTITION BY sensor_id, bad_cum ORDER BY ts_date) - 1 END AS INTEGER)
         AS good_streak_days
FROM g"""

MONTHLY_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT sensor_id, parameter, ts_month, count(*) AS readings_count, avg(value) AS avg_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
       avg(is_bad) AS pct_bad
FROM clean GROUP BY sensor_id, parameter, ts_month"""

_PIVOT = ",\n       ".join(
    f'max({src}) FILTER (WHERE parameter = \'{m}\') AS mo_{stat}_{m.lower()}'
    for m in DEFAULT_METRICS
    for stat, src in (
        ("avg", "avg_value"),
        ("std", "std_value"),
        ("min", "min_value"),
        ("max", "max_value"),
        ("pct_bad", "pct_bad"),
        ("count", "readings_count"),
    )
)
MONTHLY_PIVOT_SQL = f"""WITH {CLEAN_CTE},
stats AS ({MONTHLY_STATS_SQL.split(CLEAN_CTE, 1)[1].strip()})
SELECT sensor_id, ts_month,
       {_PIVOT}
FROM stats GROUP BY sensor_id, ts_month"""

SENSOR_PROFILE_SQL = f"WITH {CLEAN_CTE},{PROFILE_CTE} SELECT * FROM profile"

ATTACH_PROFILE_SQL = f"""WITH {CLEAN_CTE},{DAILY_CTE},{PROFILE_CTE}
SELECT d.sensor_id, d.ts_date, p.total_readings, p.total_bad, p.total_pct_bad, p.first_seen_date,
       p.last_seen_date, p.distinct_locations, p.distinct_parameters, p.days_active
FROM daily d LEFT JOIN profile p ON d.sensor_id = p.sensor_id"""

SENSOR_CATALOG_SQL = f"""{_WITH_FEATURES}
SELECT sensor_id, min(location) AS location, count(*) AS total_readings
FROM features GROUP BY sensor_id ORDER BY sensor_id NULLS LAST"""

MODAL_LOCATION_SQL = f"""{_WITH_FEATURES},
counts AS (SELECT sensor_id, location, count(*) AS n FROM features
           WHERE sensor_id IS NOT NULL AND location IS NOT NULL GROUP BY sensor_id, location),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY n DESC, location) AS k FROM counts)
SELECT s.sensor_id, r.location
FROM (SELECT DISTINCT sensor_id FROM features WHERE sensor_id IS NOT NULL) s
LEFT JOIN ranked r ON r.sensor_id = s.sensor_id AND r.k = 1"""


def _r2(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN {x} ELSE CAST(round(CAST({x} AS DECIMAL(38, 10)), 2) AS DOUBLE) END"


_SERVED = [m.lower() for m in SERVED_METRICS]
SENSOR_SUMMARY_SQL = f"""{_WITH_FEATURES},
counts AS (SELECT sensor_id, location, count(*) AS n FROM features
           WHERE sensor_id IS NOT NULL AND location IS NOT NULL GROUP BY sensor_id, location),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY n DESC, location) AS k FROM counts),
agg AS (
  SELECT sensor_id, count(*) AS days_of_data, min(ts_date) AS first_reading, max(ts_date) AS last_reading,
         max(total_readings) AS total_readings, max(total_bad) AS total_bad,
         max(total_pct_bad) AS frac, max(days_active) AS days_active,
         CAST(sum(any_bad) AS BIGINT) AS bad_days_count, avg(any_bad) AS bad_day_frac,
         {", ".join(f'count("{m}") AS has_{m}' for m in _SERVED)},
         {", ".join(f'avg("{m}") AS a_{m}' for m in _SERVED)}
  FROM features WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
SELECT a.sensor_id, r.location, days_of_data, first_reading, last_reading, total_readings, total_bad,
       coalesce({_r2("frac * 100")}, 0.0) AS total_pct_bad, days_active, bad_days_count,
       coalesce({_r2("bad_day_frac * 100")}, 0.0) AS pct_bad_days,
       {", ".join(f"has_{m}" for m in _SERVED)},
       {", ".join(_r2(f"a_{m}") + f" AS avg_{m}" for m in _SERVED)}
FROM agg a LEFT JOIN ranked r ON r.sensor_id = a.sensor_id AND r.k = 1"""

_RANGE = {"temperature": (-50, 150), "humidity": (0, 100), "pressure": (0, 2000), "vibration": (0, None)}


def _bad(m: str) -> str:
    lo, hi = _RANGE[m]
    parts = [f'"{m}" < {lo}'] + ([f'("{m}" > {hi} OR isnan("{m}"))'] if hi is not None else [])
    return " OR ".join(parts)


_SCOPE = " OR ".join(f'"{m}" IS NOT NULL' for m in _RANGE)

CHECK_COMPLETENESS_SQL = f"""{_WITH_FEATURES}
SELECT count(*) AS total_rows, count(DISTINCT sensor_id) AS unique_sensors,
       count(DISTINCT location) AS unique_locations,
       CASE WHEN count(*) > 0 AND count(DISTINCT sensor_id) > 0 THEN 'PASS' ELSE 'FAIL' END AS completeness_status
FROM features"""

CHECK_CRITICAL_NULLS_SQL = f"""{_WITH_FEATURES}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE sensor_id IS NULL) AS null_sensor_id,
       count(*) FILTER (WHERE ts_date IS NULL) AS null_date,
       count(*) FILTER (WHERE location IS NULL) AS null_location,
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE sensor_id IS NULL OR ts_date IS NULL OR location IS NULL) = 0
            THEN 'PASS' ELSE 'FAIL' END AS integrity_status
FROM features"""

CHECK_VALUE_RANGES_SQL = f"""{_WITH_FEATURES},
s AS (SELECT count(*) AS total_rows_with_values,
             {", ".join(f"count(*) FILTER (WHERE {_bad(m)}) AS invalid_{m}" for m in _RANGE)}
      FROM features WHERE {_SCOPE})
SELECT *, CASE WHEN total_rows_with_values > 0 AND {" AND ".join(f"invalid_{m} = 0" for m in _RANGE)}
               THEN 'PASS' ELSE 'FAIL' END AS range_validation_status FROM s"""

CHECK_KEY_CONTRACT_SQL = f"""{_WITH_FEATURES},
k AS (SELECT
        (SELECT count(*) FROM (SELECT sensor_id, ts_date FROM features
           WHERE sensor_id IS NOT NULL AND ts_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)) AS duplicate_keys,
        count(*) FILTER (WHERE sensor_id IS NULL OR ts_date IS NULL) AS null_keys,
        count(*) FILTER (WHERE length(sensor_id) > 50) AS long_sensor_ids,
        count(*) FILTER (WHERE length(location) > 100) AS long_locations
      FROM features)
SELECT *, CASE WHEN duplicate_keys = 0 AND null_keys = 0 AND long_sensor_ids = 0 AND long_locations = 0
               THEN 'PASS' ELSE 'FAIL' END AS key_status FROM k"""

API_REQUEST_OUTCOMES_SQL = f"""{_WITH_FEATURES},
per AS (SELECT sensor_id, count(*) AS days FROM features WHERE sensor_id IS NOT NULL GROUP BY sensor_id),
cat AS (SELECT count(*) AS n FROM (SELECT DISTINCT sensor_id FROM features))
SELECT r.request_id, r.endpoint,
  CASE WHEN r.endpoint = 'list' THEN CASE WHEN (SELECT n FROM cat) > 0 THEN 'ok' ELSE 'not_found' END
       WHEN r.endpoint = 'data' AND NOT (coalesce(r.row_limit, 1000) BETWEEN 1 AND 10000) THEN 'invalid'
       WHEN p.days IS NOT NULL AND r.sensor_id <> '' THEN 'ok' ELSE 'not_found' END AS outcome,
  CAST(CASE WHEN r.endpoint = 'list' THEN (SELECT n FROM cat)
       WHEN r.endpoint = 'data' AND NOT (coalesce(r.row_limit, 1000) BETWEEN 1 AND 10000) THEN 0
       WHEN r.endpoint = 'data' AND p.days IS NOT NULL AND r.sensor_id <> '' THEN least(coalesce(r.row_limit, 1000), p.days)
       WHEN r.endpoint = 'summary' AND p.days IS NOT NULL AND r.sensor_id <> '' THEN 1
       ELSE 0 END AS BIGINT) AS result_rows
FROM api_requests r LEFT JOIN per p ON p.sensor_id = r.sensor_id"""

HISTORY_REQUEST_ROWS_SQL = f"""{_WITH_FEATURES},
pos AS (SELECT sensor_id, ts_date, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_date) AS row_pos
        FROM features WHERE sensor_id IS NOT NULL)
SELECT r.request_id, r.sensor_id, p.ts_date, CAST(p.row_pos AS BIGINT) AS row_pos
FROM api_requests r JOIN pos p ON p.sensor_id = r.sensor_id
WHERE r.endpoint = 'data' AND coalesce(r.row_limit, 1000) BETWEEN 1 AND 10000 AND r.sensor_id <> ''
  AND p.row_pos <= coalesce(r.row_limit, 1000)"""

FACET_VALUES_SQL = f"""{_WITH_FEATURES}
SELECT DISTINCT sensor_id, location FROM features WHERE sensor_id IS NOT NULL AND location IS NOT NULL"""

DAILY_ANY_BAD_SQL = f"""WITH {CLEAN_CTE}
SELECT sensor_id, ts_date, CAST(max(is_bad) AS INTEGER) AS any_bad FROM clean GROUP BY sensor_id, ts_date"""

DAILY_LOCATION_SQL = f"""WITH {CLEAN_CTE}
SELECT sensor_id, ts_date, min(location) AS location FROM clean GROUP BY sensor_id, ts_date"""

DAILY_PIVOT_SQL = f"""WITH {CLEAN_CTE},{DAILY_CTE} SELECT sensor_id, ts_date, {_METRICS} FROM daily"""

DAY_MONTH_KEYS_SQL = f"""WITH {CLEAN_CTE} SELECT DISTINCT sensor_id, ts_date, ts_month FROM clean"""

ATTACH_MONTHLY_SQL = f"""WITH {CLEAN_CTE},{DAILY_CTE},
stats AS ({MONTHLY_STATS_SQL.split(CLEAN_CTE, 1)[1].strip()}),
monthly AS (SELECT sensor_id, ts_month,
       {_PIVOT}
       FROM stats GROUP BY sensor_id, ts_month)
SELECT d.sensor_id, d.ts_date, d.ts_month, {", ".join(f"p.mo_{st}_{m.lower()}" for m in DEFAULT_METRICS for st in ("avg", "std", "min", "max", "pct_bad", "count"))}
FROM daily d LEFT JOIN monthly p ON d.sensor_id = p.sensor_id AND d.ts_month = p.ts_month"""

_PARAMS = "list_filter([" + ", ".join(f"CASE WHEN has_{m} > 0 THEN '{m.capitalize()}' END" for m in _SERVED) + "], lambda x: x IS NOT NULL)"
_AVGS = (
    "map_from_entries(list_filter(["
    + ", ".join(f"{{'k': '{m}', 'v': avg_{m}}}" for m in _SERVED)
    + "], lambda e: e.v IS NOT NULL))"
)

METRIC_COVERAGE_SQL = f"""WITH s AS ({SENSOR_SUMMARY_SQL})
SELECT sensor_id, {_PARAMS} AS parameters, {_AVGS} AS avg_values FROM s"""

_HEAD = "sensor_id, location, days_of_data, first_reading, last_reading, total_readings, total_bad, total_pct_bad, days_active, bad_days_count, pct_bad_days"

SENSOR_SUMMARY_RESPONSE_SQL = f"""WITH s AS ({SENSOR_SUMMARY_SQL})
SELECT {_HEAD}, {_PARAMS} AS parameters, {_AVGS} AS avg_values FROM s"""

SUMMARY_REQUEST_ROWS_SQL = f"""WITH s AS ({SENSOR_SUMMARY_SQL}),
resp AS (SELECT {_HEAD}, {_PARAMS} AS parameters, {_AVGS} AS avg_values FROM s)
SELECT r.request_id, {", ".join("p." + c.strip() for c in _HEAD.split(","))}, p.parameters, p.avg_values
FROM api_requests r JOIN resp p ON p.sensor_id = r.sensor_id
WHERE r.endpoint = 'summary' AND r.sensor_id <> ''"""


# Row-level cleaning steps over the raw readings; received_at as naive UTC.
_RAW_TAIL = "CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at, source_file"

NORMALIZE_STRINGS_SQL = f"""SELECT trim(sensor_id, ' ') AS sensor_id, reading_date, {_title('location')} AS location,
       {_title('parameter')} AS parameter, value, upper(trim(status, ' ')) AS status, {_RAW_TAIL}
FROM readings"""

PARSE_DATES_SQL = f"""SELECT sensor_id, location, parameter, value, status, {_RAW_TAIL}, {_DAY} AS ts_date
FROM readings"""

DROP_UNDATED_SQL = f"""SELECT * FROM ({PARSE_DATES_SQL}) t WHERE ts_date IS NOT NULL"""

CALENDAR_PARTS_SQL = f"""SELECT *, CAST(year(ts_date) AS INTEGER) AS year, CAST(month(ts_date) AS INTEGER) AS month,
       CAST(day(ts_date) AS INTEGER) AS day, CAST(date_trunc('month', ts_date) AS DATE) AS ts_month
FROM ({DROP_UNDATED_SQL}) d"""

CANONICAL_STATUS_SQL = f"""SELECT sensor_id, reading_date, location, parameter, value, {_STATUS} AS status, {_RAW_TAIL}
FROM readings"""

BAD_FLAG_SQL = f"""SELECT *, CASE WHEN status = 'BAD' THEN 1 ELSE 0 END AS is_bad FROM ({CANONICAL_STATUS_SQL}) c"""

_DATED = CLEAN_CTE.replace("is_bad\n", "is_bad, received_at\n", 1).replace("AS ts_date\n    FROM", "AS ts_date, received_at\n    FROM", 1)

MONTHLY_RESTATEMENT_SQL = f"""
WITH {_DATED},
marked AS (SELECT *, received_at AT TIME ZONE 'UTC' >= CAST(ts_month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP) AS late FROM clean)
SELECT sensor_id, parameter, ts_month, count(*) FILTER (WHERE late) AS late_readings,
       count(*) FILTER (WHERE NOT late) AS closed_count, avg(value) FILTER (WHERE NOT late) AS closed_avg,
       avg(is_bad) FILTER (WHERE NOT late) AS closed_pct_bad,
       count(*) AS final_count, avg(value) AS final_avg, avg(is_bad) AS final_pct_bad
FROM marked GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0"""

SENSOR_RELIABILITY_SQL = f"""
WITH {CLEAN_CTE}, {DAILY_CTE},
known AS (SELECT sensor_id, ts_date, any_bad,
                 (SELECT min(n.ts_date) FROM daily n WHERE n.sensor_id = d.sensor_id AND n.ts_date > d.ts_date AND n.any_bad = 0) AS next_good
          FROM daily d WHERE sensor_id IS NOT NULL),
failure AS (SELECT sensor_id, min(ts_date) AS starts, next_good AS ends FROM known WHERE any_bad = 1 GROUP BY sensor_id, next_good),
spaced AS (SELECT *, lag(ends) OVER (PARTITION BY sensor_id ORDER BY starts) AS last_end FROM failure),
summed AS (SELECT sensor_id, count(*) AS failures, avg(ends - starts) AS mean_failure_days, avg(starts - last_end) AS mean_days_between,
                  max(starts) FILTER (WHERE ends IS NULL) AS open_since FROM spaced GROUP BY sensor_id)
SELECT s.sensor_id, coalesce(failures, 0) AS failures, bad_days, mean_failure_days, mean_days_between, open_since
FROM (SELECT sensor_id, CAST(sum(any_bad) AS BIGINT) AS bad_days FROM known GROUP BY sensor_id) s LEFT JOIN summed USING (sensor_id)"""

PARAMETER_RANGE_REVIEW_SQL = f"""
WITH {CLEAN_CTE},
measured AS (SELECT parameter, value FROM clean WHERE isfinite(value))
SELECT s.parameter, (SELECT count(*) FROM clean c WHERE c.parameter = s.parameter) AS readings, count(value) AS measured,
       count(*) FILTER (WHERE value < valid_min OR value > valid_max) AS rejected,
       quantile_disc(value, 0.001) AS p0_1, quantile_disc(value, 0.01) AS p1, quantile_disc(value, 0.5) AS p50,
       quantile_disc(value, 0.99) AS p99, quantile_disc(value, 0.999) AS p99_9
FROM parameter_specs s LEFT JOIN measured m ON m.parameter = s.parameter GROUP BY s.parameter"""

_CARRIED = ", ".join(
    f'last_value("{m.lower()}" IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY ts_date) AS "{m.lower()}"' for m in DEFAULT_METRICS
)
CALENDAR_SERIES_SQL = f"""
WITH {CLEAN_CTE}, {DAILY_CTE},
span AS (SELECT sensor_id, min(ts_date) AS lo, max(ts_date) AS hi FROM daily WHERE sensor_id IS NOT NULL GROUP BY sensor_id),
calendar AS (SELECT sensor_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ts_date FROM span),
joined AS (SELECT c.sensor_id, c.ts_date, d.ts_date AS seen, {_METRICS} FROM calendar c LEFT JOIN daily d USING (sensor_id, ts_date))
SELECT sensor_id, ts_date, CAST(seen IS NOT NULL AS INTEGER) AS has_readings,
       CAST(ts_date - max(seen) OVER (PARTITION BY sensor_id ORDER BY ts_date) AS INTEGER) AS days_since_reading, {_CARRIED}
FROM joined"""

READING_ANOMALY_SQL = f"""
WITH {CLEAN_CTE}, {DAILY_CTE},
placed AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_date) AS place FROM daily),
long AS (SELECT sensor_id, ts_date, place, metric, value
         FROM (UNPIVOT placed ON {_METRICS} INTO NAME metric VALUE value) WHERE isfinite(value)),
judged AS (SELECT a.sensor_id, a.ts_date, a.metric, a.value, avg(b.value) AS baseline_mean, stddev_samp(b.value) AS baseline_std
           FROM long a JOIN long b ON a.sensor_id IS NOT DISTINCT FROM b.sensor_id AND a.metric = b.metric AND b.place BETWEEN a.place - 30 AND a.place - 1
           GROUP BY ALL HAVING count(*) >= 10 AND min(b.value) < max(b.value))
SELECT *, (value - baseline_mean) / baseline_std AS score FROM judged WHERE abs(value - baseline_mean) > 3 * baseline_std"""

SENSOR_DRIFT_SQL = f"""
WITH {CLEAN_CTE}, {DAILY_CTE},
long AS (SELECT sensor_id, ts_date, ts_month, location, metric, value
         FROM (UNPIVOT daily ON {_METRICS} INTO NAME metric VALUE value)
         WHERE isfinite(value) AND sensor_id IS NOT NULL AND location IS NOT NULL),
compared AS (SELECT a.sensor_id, a.ts_month, a.metric, a.ts_date, a.value - median(b.value) AS deviation
             FROM long a JOIN long b USING (ts_date, location, metric) WHERE a.sensor_id <> b.sensor_id
             GROUP BY a.sensor_id, a.ts_month, a.metric, a.ts_date, a.value HAVING count(*) >= 2)
SELECT sensor_id, ts_month, metric, count(*) AS compared_days, avg(deviation) AS mean_deviation,
       count(*) FILTER (WHERE deviation > 1e-9) AS days_above
FROM compared GROUP BY ALL"""

# Query name -> reference SQL.
BY_QUERY = {
    "monthly_restatement_report": MONTHLY_RESTATEMENT_SQL,
    "sensor_reliability_report": SENSOR_RELIABILITY_SQL,
    "parameter_range_review": PARAMETER_RANGE_REVIEW_SQL,
    "calendar_series": CALENDAR_SERIES_SQL,
    "reading_anomaly_report": READING_ANOMALY_SQL,
    "sensor_drift_report": SENSOR_DRIFT_SQL,
    "clean_readings": CLEAN_READINGS_SQL,
    "daily_wide": DAILY_WIDE_SQL,
    "previous_value": PREVIOUS_VALUE_SQL,
    "value_delta": VALUE_DELTA_SQL,
    "rolling_mean": ROLLING_MEAN_SQL,
    "cumulative_bad": CUMULATIVE_BAD_SQL,
    "good_streak": GOOD_STREAK_SQL,
    "monthly_stats": MONTHLY_STATS_SQL,
    "monthly_pivot": MONTHLY_PIVOT_SQL,
    "sensor_profile": SENSOR_PROFILE_SQL,
    "attach_profile": ATTACH_PROFILE_SQL,
    "sensor_catalog": SENSOR_CATALOG_SQL,
    "modal_location": MODAL_LOCATION_SQL,
    "sensor_summary": SENSOR_SUMMARY_SQL,
    "check_completeness": CHECK_COMPLETENESS_SQL,
    "check_critical_nulls": CHECK_CRITICAL_NULLS_SQL,
    "check_value_ranges": CHECK_VALUE_RANGES_SQL,
    "check_key_contract": CHECK_KEY_CONTRACT_SQL,
    "api_request_outcomes": API_REQUEST_OUTCOMES_SQL,
    "history_request_rows": HISTORY_REQUEST_ROWS_SQL,
    "facet_values": FACET_VALUES_SQL,
    "daily_any_bad": DAILY_ANY_BAD_SQL,
    "daily_location": DAILY_LOCATION_SQL,
    "daily_pivot": DAILY_PIVOT_SQL,
    "day_month_keys": DAY_MONTH_KEYS_SQL,
    "attach_monthly": ATTACH_MONTHLY_SQL,
    "attach_modal_location": MODAL_LOCATION_SQL,
    "metric_coverage": METRIC_COVERAGE_SQL,
    "sensor_summary_response": SENSOR_SUMMARY_RESPONSE_SQL,
    "summary_request_rows": SUMMARY_REQUEST_ROWS_SQL,
    "normalize_strings": NORMALIZE_STRINGS_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "drop_undated": DROP_UNDATED_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "canonical_status": CANONICAL_STATUS_SQL,
    "bad_flag": BAD_FLAG_SQL,
}
