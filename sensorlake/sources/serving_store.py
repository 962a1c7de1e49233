"""The published serving table: over JDBC when connection options are
complete, else as a Spark catalog table over Parquet files.

Both keep one lower-case schema.  JDBC overwrites use `truncate` so the
declared table (types, widths) survives a reload.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.spec import DEFAULT_SPEC, MONTHLY_STATS, FeatureSpec

# Declared widths of the text columns of the serving table.
COLUMN_WIDTHS = {"sensor_id": 50, "location": 100}


def serving_schema(spec: FeatureSpec = DEFAULT_SPEC) -> T.StructType:
    """The declared columns of the serving table, whatever types a feature dataset comes with.

    It holds the served metrics only, each family in the metrics' alphabetical order.
    """
    metrics = sorted(m.lower() for m in spec.served_metrics)
    windows = [f"{kind}_{m} double" for m in metrics for kind in ("prev", "delta", "mean_7r")]
    months = [f"mo_{stat}_{m} {'bigint' if stat == 'count' else 'double'}" for m in metrics for stat in MONTHLY_STATS]
    columns = [
        "sensor_id string, ts_date date, ts_month date, location string",
        *(f"{m} double" for m in metrics),
        "any_bad int, good_streak_days bigint",
        *windows,
        *months,
        "total_readings bigint, total_bad bigint, total_pct_bad double, first_seen_date date, last_seen_date date",
        "distinct_locations bigint, distinct_parameters bigint, days_active int, bad_cum bigint",
    ]
    return T.StructType.fromDDL(", ".join(columns))


@dataclass(frozen=True)
class JdbcOptions:
    """Connection of a relational serving table; all of url, table and
    driver must be set for it to be used."""

    url: str | None = None
    table: str | None = None
    driver: str | None = None
    properties: dict = field(default_factory=dict)

    @property
    def complete(self) -> bool:
        return bool(self.url and self.table and self.driver)

    def props(self) -> dict:
        return {**self.properties, "driver": self.driver}


@dataclass(frozen=True)
class CatalogTable:
    """A Spark catalog table stored as Parquet at `path`."""

    name: str
    path: str


def _ddl_types(schema: T.StructType) -> str:
    return ", ".join(f"{c} VARCHAR({w})" for c, w in COLUMN_WIDTHS.items() if c in schema.fieldNames())


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to the declared schema; absent columns are NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def jdbc_sink(df: DataFrame, options: JdbcOptions, mode: str = "overwrite") -> bool:
    """Write `df` over JDBC (overwrite or append).  Skipped, returning False,
    unless url, table and driver are all set."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    if not options.complete:
        return False
    w = df.write.mode(mode).option("truncate", "true")
    ddl = _ddl_types(df.schema)
    if ddl:
        w = w.option("createTableColumnTypes", ddl)
    w.jdbc(options.url, options.table, properties=options.props())
    return True


def month_predicates(first_month: str, last_month: str) -> list[str]:
    """One WHERE clause per calendar month from first_month to last_month
    ('yyyy-MM'), for reading a large serving table over JDBC with one task
    per month."""
    y, m = map(int, first_month.split("-"))
    y_end, m_end = map(int, last_month.split("-"))
    out = []
    while (y, m) <= (y_end, m_end):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(f"ts_date >= DATE '{y:04d}-{m:02d}-01' AND ts_date < DATE '{ny:04d}-{nm:02d}-01'")
        y, m = ny, nm
    return out


def jdbc_scan(
    spark: SparkSession, options: JdbcOptions, sensor_id: str | None = None, predicates: list[str] | None = None
) -> DataFrame:
    """Read the serving table over JDBC; an exact sensor-id predicate is
    pushed down to the database as a bound parameter.  `predicates` (for
    example month_predicates) split a full read into one query per
    partition instead of a single connection reading everything."""
    if predicates:
        df = spark.read.jdbc(options.url, options.table, predicates=predicates, properties=options.props())
    else:
        df = spark.read.jdbc(options.url, options.table, properties=options.props())
    return df if sensor_id is None else df.where(F.col("sensor_id") == F.lit(sensor_id))


def table_replace(spark: SparkSession, target, schema: T.StructType) -> None:
    """Drop the serving table if present and recreate it, empty, with the
    declared lower-case names and types."""
    empty = spark.createDataFrame([], schema)
    if isinstance(target, JdbcOptions):
        if not target.complete:
            raise ValueError("JDBC url, table and driver must all be set")
        w = empty.write.mode("overwrite").option("truncate", "false")
        ddl = _ddl_types(schema)
        if ddl:
            w = w.option("createTableColumnTypes", ddl)
        w.jdbc(target.url, target.table, properties=target.props())
        return
    spark.sql(f"DROP TABLE IF EXISTS {target.name}")
    empty.write.format("parquet").option("path", target.path).mode("overwrite").saveAsTable(target.name)


def publish(df: DataFrame, target, mode: str = "overwrite") -> bool:
    """Copy rows into the serving table, keeping its declared schema."""
    if isinstance(target, JdbcOptions):
        return jdbc_sink(df, target, mode)
    schema = df.sparkSession.table(target.name).schema
    conform(df, schema).write.insertInto(target.name, overwrite=(mode == "overwrite"))
    return True


def read_published(spark: SparkSession, target, sensor_id: str | None = None) -> DataFrame:
    """Read the serving table, optionally only one exact sensor id (pushed
    into the Parquet scan or the JDBC query)."""
    if isinstance(target, JdbcOptions):
        return jdbc_scan(spark, target, sensor_id)
    spark.catalog.refreshTable(target.name)
    df = spark.table(target.name)
    return df if sensor_id is None else df.where(F.col("sensor_id") == F.lit(sensor_id))


def sensor_list_of(target):
    """The small table beside a serving table that lists its sensors."""
    if isinstance(target, JdbcOptions):
        return replace(target, table=f"{target.table}_sensors")
    return CatalogTable(f"{target.name}_sensors", f"{target.path.rstrip('/')}_sensors")


def publish_features(features: DataFrame, target, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Replace the serving table by the features, under the declared schema, and the list of its sensors.

    The list has a row for each sensor, made from the published rows, so the
    catalog is served without reading the features.  Returns the table read back.
    """
    from sensorlake.operators.serving import sensor_catalog

    spark = features.sparkSession
    table_replace(spark, target, serving_schema(spec))
    publish(conform(features, serving_schema(spec)), target, "overwrite")
    published = read_published(spark, target)
    sensors = sensor_catalog(published)
    table_replace(spark, sensor_list_of(target), sensors.schema)
    publish(sensors, sensor_list_of(target), "overwrite")
    return published


def read_sensor_list(spark: SparkSession, target) -> DataFrame:
    """The published sensors with location and number of days, ordered by id, NULL last."""
    return read_published(spark, sensor_list_of(target)).orderBy(F.col("sensor_id").asc_nulls_last())


def compare_published(features: DataFrame, published: DataFrame) -> DataFrame:
    """Per serving column: its type, filled rows, and the keys whose value isn't that of the feature dataset.

    Rows are matched by sensor_id and ts_date, which are unique on both sides;
    NULL equals NULL and NaN equals NaN.  A key that one side lacks differs in
    every column.  Dataset values count in the serving table's type.  All columns
    are compared in one pass over one join.
    """
    schema = published.schema
    sides = [df.select(F.struct("*").alias(name), F.struct("sensor_id", "ts_date").alias(f"{name}_key")) for df, name in ((conform(features, schema), "ours"), (published, "theirs"))]
    matched = sides[0].join(sides[1], F.col("ours_key").eqNullSafe(F.col("theirs_key")), "full_outer")
    one_side = F.col("ours").isNull() | F.col("theirs").isNull()
    counts = matched.agg(
        *(F.count(f"theirs.{c}").alias(f"filled{i}") for i, c in enumerate(schema.names)),
        *(F.count_if(one_side | ~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}"))).alias(f"differing{i}") for i, c in enumerate(schema.names)),
    )
    row = lambda i, f: F.struct(
        F.lit(i + 1).alias("position"),
        F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col(f"filled{i}").alias("filled_rows"),
        F.col(f"differing{i}").alias("differing_rows"),
    )
    return counts.select(F.inline(F.array(*(row(i, f) for i, f in enumerate(schema.fields)))))
