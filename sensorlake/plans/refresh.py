"""A stored feature table that new readings are merged into.

The store is a folder with two tables, both partitioned by a hash bucket of the
sensor id: all cleaned readings ever merged, and their features.  New readings
are first added to the stored readings.  Then the features of their buckets are
rebuilt from the stored readings alone (window, monthly and lifetime columns
need each sensor's whole history), and only those partitions are overwritten.

A delivery is known by its content: merging the same rows again replaces them,
so a refresh that failed half-way can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.cleaning import clean_readings
from sensorlake.operators.features import feature_table
from sensorlake.sources.tables import RAW_FIELDS
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec

BUCKET = "sensor_bucket"


def bucket_of(sensor_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(sensor_id), F.lit(buckets)).cast("int")


def bucketed_features(clean: DataFrame, buckets: int, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Features with their bucket.  They come dealt by sensor, so the wide rows aren't shuffled once more."""
    return feature_table(clean, spec).withColumn(BUCKET, bucket_of(F.col("sensor_id"), buckets))


def create_feature_store(readings: DataFrame, path: str, buckets: int, spec: FeatureSpec = DEFAULT_SPEC) -> None:
    """Start a store at `path` with raw readings; it keeps its number of buckets."""
    spark = readings.sparkSession
    spark.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{path}/settings")
    refresh_features(readings, path, spec)


def refresh_features(new_readings: DataFrame, path: str, spec: FeatureSpec = DEFAULT_SPEC) -> list[int]:
    """Merge raw readings into the store at `path`.

    Returns the buckets whose features were rebuilt, none if no row is valid.
    """
    spark = new_readings.sparkSession
    buckets = spark.read.parquet(f"{path}/settings").first()["buckets"]
    clean = clean_readings(new_readings.select(*RAW_FIELDS))
    clean = clean.withColumn(BUCKET, bucket_of(F.col("sensor_id"), buckets))
    content = F.sum(F.xxhash64(*clean.columns).cast("decimal(38,0)"))
    found = clean.groupBy(BUCKET).agg(F.count("*").alias("n"), content.alias("content")).orderBy(BUCKET).collect()
    if not found:
        return []
    affected = [r[BUCKET] for r in found]
    delivery = f"d{sum(r['n'] for r in found)}_{sum(int(r['content']) for r in found) % (1 << 64):016x}"
    clean.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/readings/delivery={delivery}")
    stored = spark.read.parquet(f"{path}/readings").where(F.col(BUCKET).isin(affected)).drop("delivery", BUCKET)
    (
        bucketed_features(stored, buckets, spec)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(f"{path}/features")
    )
    return affected


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table without its bucket column."""
    return spark.read.parquet(f"{path}/features").drop(BUCKET)
