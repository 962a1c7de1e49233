"""Data-quality checks of a feature table (or its published copy).

Each check is one global aggregation and returns one row.  Counts are 0,
never NULL, over zero rows.  `check_suite` fuses the checks whose columns
resolve into as few aggregations as possible, labels each check PASS, FAIL
or ERROR, and `raise_on_failure` fails the job afterwards.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

PASS, FAIL, INFO, ERROR = "PASS", "FAIL", "INFO", "ERROR"

# Validity bounds of the range check (lower, upper; None = unchecked), as
# declared for the serving table.  parameter_specs carries the same values.
DEFAULT_BOUNDS = {
    "temperature": (-50.0, 150.0),
    "humidity": (0.0, 100.0),
    "pressure": (0.0, 2000.0),
    "vibration": (0.0, None),
}
RANGE_METRICS = ("temperature", "humidity", "pressure", "vibration")
MAX_SENSOR_ID_CHARS = 50
MAX_LOCATION_CHARS = 100

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("measures", T.MapType(T.StringType(), T.LongType()), False),
    ]
)


class DataQualityError(RuntimeError):
    """Raised after all checks ran when any check is FAIL or ERROR."""

    def __init__(self, results: list[tuple[str, str, dict]]):
        self.results = results
        bad = [f"{name}={status}" for name, status, _ in results if status in (FAIL, ERROR)]
        super().__init__("data-quality checks failed: " + ", ".join(bad))


def bounds_from_specs(specs: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Read (valid_min, valid_max) per lower-case metric from parameter_specs.
    The table is small by construction (one row per parameter); more than
    10,000 rows is rejected rather than pulled to the driver."""
    rows = specs.select("parameter", "valid_min", "valid_max").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("parameter_specs has more than 10,000 rows")
    out = {}
    for r in rows:
        if r["parameter"] is None:
            continue
        out[r["parameter"].lower()] = (r["valid_min"], r["valid_max"])
    return {m: out.get(m, (None, None)) for m in RANGE_METRICS}


def _status(cond: Column) -> Column:
    return F.when(cond, F.lit(PASS)).otherwise(F.lit(FAIL))


def completeness_measures() -> dict[str, Column]:
    return {
        "total_rows": F.count(F.lit(1)),
        "unique_sensors": F.count_distinct("sensor_id"),
        "unique_locations": F.count_distinct("location"),
    }


def approx_completeness_measures(lg_config_k: int = 12) -> dict[str, Column]:
    """Distinct counts from HLL sketches (relative error about 1.6% at
    lg_config_k=12; exact for small counts, where the sketch keeps a list)."""

    def est(c: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_config_k)), F.lit(0))

    return {"total_rows": F.count(F.lit(1)), "unique_sensors": est("sensor_id"), "unique_locations": est("location")}


def critical_null_measures() -> dict[str, Column]:
    return {
        "total_rows": F.count(F.lit(1)),
        "null_sensor_id": F.count_if(F.col("sensor_id").isNull()),
        "null_date": F.count_if(F.col("ts_date").isNull()),
        "null_location": F.count_if(F.col("location").isNull()),
    }


def _outside(c: str, lo, hi) -> Column:
    x = F.col(c)
    conds = []
    if lo is not None:
        conds.append(x < F.lit(float(lo)))
    if hi is not None:
        conds.append(x > F.lit(float(hi)))  # NaN is above every bound
    if not conds:
        return F.lit(False)
    out = conds[0]
    for cnd in conds[1:]:
        out = out | cnd
    return F.coalesce(out, F.lit(False))


def value_range_measures(bounds: dict | None = None) -> dict[str, Column]:
    b = bounds or DEFAULT_BOUNDS
    in_scope = F.lit(False)
    for m in RANGE_METRICS:
        in_scope = in_scope | F.col(m).isNotNull()
    out = {"total_rows_with_values": F.count_if(in_scope)}
    for m in RANGE_METRICS:
        lo, hi = b.get(m, (None, None))
        out[f"invalid_{m}"] = F.count_if(in_scope & _outside(m, lo, hi))
    return out


def key_row_measures() -> dict[str, Column]:
    """Row-level parts of the key contract (per key group, summed later)."""
    return {
        "null_keys": F.count_if(F.col("sensor_id").isNull() | F.col("ts_date").isNull()),
        "long_sensor_ids": F.count_if(F.char_length("sensor_id") > MAX_SENSOR_ID_CHARS),
        "long_locations": F.count_if(F.char_length("location") > MAX_LOCATION_CHARS),
    }


def row_rules(bounds: dict | None = None) -> dict[str, Column]:
    """Integrity rules of a single feature row: whether it adds to the check count of that name."""
    b = bounds or DEFAULT_BOUNDS
    return {
        "null_sensor_id": F.col("sensor_id").isNull(),
        "null_location": F.col("location").isNull(),
        "long_sensor_ids": F.char_length("sensor_id") > MAX_SENSOR_ID_CHARS,
        "long_locations": F.char_length("location") > MAX_LOCATION_CHARS,
        **{f"invalid_{m}": _outside(m, *b.get(m, (None, None))) for m in RANGE_METRICS},
    }


def _one_row(df: DataFrame, measures: dict[str, Column], status: Column, status_name: str) -> DataFrame:
    agg = df.agg(*[c.cast("bigint").alias(n) for n, c in measures.items()])
    return agg.select(*measures.keys(), status.alias(status_name))


def check_completeness(features: DataFrame) -> DataFrame:
    """total_rows, exact unique_sensors / unique_locations (non-NULL text),
    PASS when rows and sensors are both above zero."""
    return _one_row(
        features,
        completeness_measures(),
        _status((F.col("total_rows") > 0) & (F.col("unique_sensors") > 0)),
        "completeness_status",
    )


def approx_completeness_check(features: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """check_completeness with sketch-based distinct counts, for tables too
    large for exact distinct counting: one pass, fixed memory per task."""
    return _one_row(
        features,
        approx_completeness_measures(lg_config_k),
        _status((F.col("total_rows") > 0) & (F.col("unique_sensors") > 0)),
        "completeness_status",
    )


def check_critical_nulls(features: DataFrame) -> DataFrame:
    """NULL sensor ids, dates and locations; PASS when all are 0 and the table
    has rows.  Does not test key uniqueness (see check_key_contract)."""
    status = _status(
        (F.col("total_rows") > 0)
        & (F.col("null_sensor_id") == 0)
        & (F.col("null_date") == 0)
        & (F.col("null_location") == 0)
    )
    return _one_row(features, critical_null_measures(), status, "integrity_status")


def check_value_ranges(features: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Among rows with any of the four range metrics, values outside their
    validity bounds (bounds are valid, NULL is no violation, NaN is above
    every bound); PASS when none and the scope has a row."""
    status = _status(
        (F.col("total_rows_with_values") > 0)
        & (F.col("invalid_temperature") == 0)
        & (F.col("invalid_humidity") == 0)
        & (F.col("invalid_pressure") == 0)
        & (F.col("invalid_vibration") == 0)
    )
    return _one_row(features, value_range_measures(bounds), status, "range_validation_status")


def check_key_contract(features: DataFrame) -> DataFrame:
    """duplicate_keys (non-NULL (sensor, day) pairs held by several rows),
    null_keys, long_sensor_ids (> 50 characters), long_locations (> 100);
    PASS when all are 0.  Two aggregations: per key, then global."""
    per_key = features.groupBy("sensor_id", "ts_date").agg(
        F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in key_row_measures().items()]
    )
    dup = F.count_if((F.col("rows") > 1) & F.col("sensor_id").isNotNull() & F.col("ts_date").isNotNull())
    agg = per_key.agg(
        dup.cast("bigint").alias("duplicate_keys"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in key_row_measures()],
    )
    names = ["duplicate_keys", *key_row_measures().keys()]
    ok = reduce_and([F.col(n) == 0 for n in names])
    return agg.select(*names, _status(ok).alias("key_status"))


def reduce_and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


@dataclass(frozen=True)
class Check:
    name: str
    needs: tuple[str, ...]
    measures: object  # callable(bounds) -> dict[str, Column]
    rule: object  # callable(dict) -> bool | None (None: no pass rule, INFO)


def _completeness_rule(m):
    return m["total_rows"] > 0 and m["unique_sensors"] > 0


def _nulls_rule(m):
    return m["total_rows"] > 0 and m["null_sensor_id"] == 0 and m["null_date"] == 0 and m["null_location"] == 0


def _ranges_rule(m):
    return m["total_rows_with_values"] > 0 and all(m[f"invalid_{x}"] == 0 for x in RANGE_METRICS)


def _keys_rule(m):
    return all(v == 0 for v in m.values())


CHECKS = (
    Check("completeness", ("sensor_id", "location"), lambda b: completeness_measures(), _completeness_rule),
    Check("critical_nulls", ("sensor_id", "ts_date", "location"), lambda b: critical_null_measures(), _nulls_rule),
    Check("value_ranges", RANGE_METRICS, value_range_measures, _ranges_rule),
    Check("key_contract", ("sensor_id", "ts_date", "location"), None, _keys_rule),
)


#: Measures that count distinct values of a column; all others are sums over rows.
DISTINCT = {"unique_sensors": "sensor_id", "unique_locations": "location"}


def _row_level(features: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Measures of all checks as one row.  Rows are first counted by sensor and
    location, so the distinct counts see only those pairs, not every row."""
    groups = features.groupBy(*[c for c in DISTINCT.values() if c in features.columns])
    sums = {n: c for n, c in measures.items() if n.split("__")[1] not in DISTINCT}
    counted = groups.agg(F.count("*").alias("_rows"), *[c.alias(n) for n, c in sums.items()])
    return counted.agg(*[F.sum(n).alias(n) if n in sums else F.count_distinct(DISTINCT[n.split("__")[1]]).alias(n) for n in measures])


def _evaluate(features: DataFrame, checks, bounds) -> dict[str, dict[str, int]]:
    """Evaluate the row-level checks in one two-level aggregation and the key
    contract in another; returns measures per check name."""
    out: dict[str, dict[str, int]] = {}
    flat = [(c, n, col) for c in checks if c.measures is not None for n, col in c.measures(bounds).items()]
    if flat:
        row = _row_level(features, {f"{c.name}__{n}": col for c, n, col in flat}).first()
        for c, n, _ in flat:
            out.setdefault(c.name, {})[n] = int(row[f"{c.name}__{n}"] or 0)
    if any(c.name == "key_contract" for c in checks):
        r = check_key_contract(features).first()
        out["key_contract"] = {
            n: int(r[n]) for n in ("duplicate_keys", "null_keys", "long_sensor_ids", "long_locations")
        }
    return out


def run_checks(
    features: DataFrame, names: tuple[str, ...] | None = None, bounds: dict | None = None
) -> list[tuple[str, str, dict]]:
    """Evaluate every check before deciding.  A check whose columns are
    missing, or whose evaluation fails, is ERROR with no measures; the other
    checks still run.  Returns (check_name, status, measures) in check order."""
    selected = [c for c in CHECKS if names is None or c.name in names]
    cols = set(features.columns)
    runnable = [c for c in selected if set(c.needs) <= cols]
    measures: dict[str, dict[str, int]] = {}
    # The row-level and key-level aggregations read the same input: keep just
    # the columns the checks read (so Catalyst prunes everything else from the
    # plan) in memory, spilling to disk, for the duration of the checks only.
    needed = sorted({n for c in runnable for n in c.needs} | ({"ts_date"} & cols))
    features = features.select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        try:
            measures = _evaluate(features, runnable, bounds)
        except Exception as error:  # isolate the failing check: evaluate one by one
            log.warning("checks are evaluated one by one after an error: %s", error)
            for c in runnable:
                try:
                    measures.update(_evaluate(features, [c], bounds))
                except Exception:
                    log.exception("check %s can't be evaluated", c.name)
    finally:
        features.unpersist()
    results = []
    for c in selected:
        m = measures.get(c.name)
        if m is None:
            results.append((c.name, ERROR, {}))
            continue
        verdict = c.rule(m)
        status = INFO if verdict is None else (PASS if verdict else FAIL)
        results.append((c.name, status, m))
    for name, status, m in results:
        if status in (FAIL, ERROR):
            log.error("check %s: %s %s", name, status, m)
    return results


def results_frame(spark: SparkSession, results: list[tuple[str, str, dict]]) -> DataFrame:
    return spark.createDataFrame(results, CHECK_RESULT_SCHEMA)


def check_suite(
    features: DataFrame, bounds: dict | None = None, names: tuple[str, ...] | None = None
) -> DataFrame:
    """One row per check (completeness, critical_nulls, value_ranges,
    key_contract): check_name, status, measures.  Does not raise; call
    raise_on_failure on the results to fail a job."""
    return results_frame(features.sparkSession, run_checks(features, names, bounds))


def raise_on_failure(results) -> None:
    """Raise DataQualityError when any check is FAIL or ERROR."""
    rows = [(r[0], r[1], dict(r[2])) for r in (results.collect() if isinstance(results, DataFrame) else results)]
    if any(status in (FAIL, ERROR) for _, status, _ in rows):
        raise DataQualityError(rows)
