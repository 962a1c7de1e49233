"""Reading the workload's Parquet tables from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_FIELDS = ("sensor_id", "reading_date", "location", "parameter", "value", "status")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the
    session's default parallelism (for instance one large Parquet row group,
    which cannot be split).  Rows are dealt by their position in the scan,
    which is balanced even when one sensor holds many rows, reads no column
    (so later projections still prune the scan) and, unlike round-robin
    repartitioning, needs no sort.  Scans of many files or row groups, the
    normal case on a cluster, are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.pmod(F.monotonically_increasing_id(), F.lit(cores)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw long-format readings: sensor_id, reading_date, location,
    parameter, value, status, received_at, source_file (spread over all
    cores when the files give fewer splits)."""
    return spread(read_table(spark, data_dir, "readings"))
