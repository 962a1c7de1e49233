"""Batch jobs: generate, process, load, and the whole run end to end.

Each job is one Spark application step that writes its output and returns
what it wrote, read back.  Run them from the command line with
`python -m sensorlake.plans.jobs <job> ...` (see --help).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import quality
from sensorlake.operators.cleaning import clean_readings
from sensorlake.operators.features import feature_table
from sensorlake.operators.synthetic import synthetic_readings
from sensorlake.sources.csv import FIELDS, parse_records, read_readings_csv, read_records, write_readings_csv
from sensorlake.sources.parquet import read_parquet, write_parquet
from sensorlake.sources.serving_store import CatalogTable, JdbcOptions, publish, publish_features
from sensorlake.sources.tables import spread
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec

log = logging.getLogger("sensorlake.jobs")

LOAD_CHECKS = ("completeness", "critical_nulls", "value_ranges")


def jdbc_options_from_conf(spark: SparkSession) -> JdbcOptions:
    """Serving-table connection from session settings spark.sensorlake.jdbc.*
    (url, table, driver, user, password); incomplete means not set."""

    def get(k):
        return spark.conf.get(f"spark.sensorlake.jdbc.{k}", None)

    props = {k: get(k) for k in ("user", "password") if get(k)}
    return JdbcOptions(url=get("url"), table=get("table"), driver=get("driver"), properties=props)


def read_raw_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw readings from Parquet, spread over all cores when the files give
    fewer splits, or from headed CSV files validated record by record
    (malformed ones dropped, the same rows whatever is read later)."""
    if fmt == "parquet":
        return spread(read_parquet(spark, path))
    if fmt == "csv":
        return parse_records(read_records(spark, path))
    raise ValueError(f"unknown format {fmt!r}")


def generate_readings_job(
    spark: SparkSession, output_path: str, specs: DataFrame | None = None, num_rows: int = 100_000, seed: int = 42
) -> DataFrame:
    """Build seeded synthetic readings and write them as headed CSV at
    `output_path`, replacing earlier output; returns the files read back."""
    write_readings_csv(synthetic_readings(spark, specs, num_rows=num_rows, seed=seed), output_path)
    return read_readings_csv(spark, output_path)


def process_readings_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fmt: str = "parquet",
    spec: FeatureSpec = DEFAULT_SPEC,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Read raw readings, clean them, build the feature table and overwrite
    it as Parquet at `output_path` (unpartitioned by default; partition by
    ts_month to let readers prune months); returns the dataset read back.
    Files come out sorted by sensor and day, so Parquet statistics let a
    one-sensor read skip most row groups."""
    features = feature_table(clean_readings(read_raw_readings(spark, input_path, fmt)), spec)
    write_parquet(features, output_path, partition_by)
    return read_parquet(spark, output_path)


def archive_rebuild_job(spark: SparkSession, archive_root: str, store_path: str) -> DataFrame:
    """Rebuild the reading store at `store_path` from archived CSV files, each reading once.

    Rows that are equal in all six raw fields are one reading, whichever files
    hold them: text is compared exactly, NULL equals NULL and NaN equals NaN.
    source_file is the smallest path among the reading's files and deliveries the
    number of its rows.  Nothing is cleaned.  Replaces the earlier store.
    """
    delivered = parse_records(read_records(spark, archive_root))
    readings = delivered.groupBy(*FIELDS).agg(F.min("file_name").alias("source_file"), F.count("*").alias("deliveries"))
    write_parquet(readings, store_path)
    return read_parquet(spark, store_path)


def load_serving_table_job(
    spark: SparkSession,
    parquet_path: str,
    target,
    bounds: dict | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Recreate the serving table with its declared schema, whatever types the dataset has,
    copy every row into it, then run the completeness, critical-null and
    range checks on the published table.  The data stays published when a
    check fails; the job then raises DataQualityError (fail_on_error)."""
    features = read_parquet(spark, parquet_path)
    rows_read = features.count()
    published = publish_features(features, target)
    rows_written = published.count()
    log.info("serving table load: %d rows read, %d rows written", rows_read, rows_written)
    results = quality.run_checks(published, names=LOAD_CHECKS, bounds=bounds)
    if fail_on_error:
        quality.raise_on_failure(results)
    return quality.results_frame(spark, results)


def audited_publish_job(features: DataFrame, target, quarantine_path: str, bounds: dict | None = None) -> DataFrame:
    """Publish the feature rows that break no integrity rule; write the others to a quarantine.

    All rows are judged before any is published.  The checks then run on the
    passing rows.  If one still fails on rows it could judge, the earlier serving
    table stays and DataQualityError is raised.  Rules bear the names of the
    counts of the checks that they belong to.  `features` should be a written
    dataset, as it is read several times.

    Returns the quarantine: sensor_id, ts_date and rule, one row per broken rule.
    """
    spark = features.sparkSession
    rules = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in quality.row_rules(bounds).items())))
    judged = features.withColumn("broken_rules", rules)
    held_back = judged.where(F.size("broken_rules") > 0).select("sensor_id", "ts_date", F.explode("broken_rules").alias("rule"))
    write_parquet(held_back, quarantine_path)
    passing = judged.where(F.size("broken_rules") == 0).drop("broken_rules")
    results = quality.run_checks(passing, bounds=bounds)
    nothing_to_judge = lambda measures: any(measures.get(n) == 0 for n in ("total_rows", "total_rows_with_values"))
    quality.raise_on_failure([r for r in results if not nothing_to_judge(r[2])])
    publish_features(passing, target)
    return read_parquet(spark, quarantine_path)


def end_to_end(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    fmt: str = "parquet",
    jdbc: JdbcOptions | None = None,
    bounds: dict | None = None,
    fail_on_error: bool = True,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Scan, clean, build features, write Parquet, publish over JDBC when the
    options are complete (skipped otherwise), then run every check on the
    written table.  Raises DataQualityError after the checks on any FAIL or
    ERROR (fail_on_error); returns the check rows."""
    written = process_readings_job(spark, readings_path, output_path, fmt, spec)
    if jdbc is not None and jdbc.complete:
        publish(written, jdbc, "overwrite")
    else:
        log.info("publishing skipped: JDBC url, table and driver are not all set")
    results = quality.run_checks(written, bounds=bounds)
    if fail_on_error:
        quality.raise_on_failure(results)
    return quality.results_frame(spark, results)


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="python -m sensorlake.plans.jobs")
    sub = p.add_subparsers(dest="job", required=True)
    g = sub.add_parser("generate", help="write seeded synthetic readings as CSV")
    g.add_argument("output")
    g.add_argument("--rows", type=int, default=100_000)
    g.add_argument("--seed", type=int, default=42)
    g.add_argument("--specs", help="parameter_specs Parquet path")
    pr = sub.add_parser("process", help="raw readings -> feature table Parquet")
    pr.add_argument("input")
    pr.add_argument("output")
    pr.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    pr.add_argument("--partition-by", default="", help="comma-separated columns, e.g. ts_month")
    ar = sub.add_parser("rebuild", help="archived raw CSV files -> reading store Parquet, each reading once")
    ar.add_argument("input")
    ar.add_argument("output")
    ld = sub.add_parser("load", help="feature table Parquet -> serving table, then checks")
    ld.add_argument("input")
    ld.add_argument("--table", default="sensor_features")
    ld.add_argument("--table-path", help="storage path of a catalog serving table")
    ee = sub.add_parser("end-to-end", help="process, publish when configured, check")
    ee.add_argument("input")
    ee.add_argument("output")
    ee.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorlake-{a.job}").getOrCreate()
    try:
        if a.job == "generate":
            specs = read_parquet(spark, a.specs) if a.specs else None
            print(generate_readings_job(spark, a.output, specs, a.rows, a.seed).count(), "rows written")
        elif a.job == "process":
            parts = tuple(c for c in a.partition_by.split(",") if c)
            written = process_readings_job(spark, a.input, a.output, a.format, partition_by=parts)
            print(written.count(), "feature rows written")
        elif a.job == "rebuild":
            print(archive_rebuild_job(spark, a.input, a.output).count(), "readings stored")
        elif a.job == "load":
            jdbc = jdbc_options_from_conf(spark)
            target = jdbc if jdbc.complete else CatalogTable(a.table, a.table_path or f"{a.input.rstrip('/')}_serving")
            load_serving_table_job(spark, a.input, target).show(truncate=False)
        else:
            end_to_end(spark, a.input, a.output, a.format, jdbc_options_from_conf(spark)).show(truncate=False)
    except quality.DataQualityError as e:
        for row in e.results:
            print(row)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
