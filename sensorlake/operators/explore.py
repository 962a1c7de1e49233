"""Dashboard exploration over served feature rows: filter, search, sort,
page, render and facet.

A dashboard view shows one sensor's rows.  The single-view operators take
plain Python arguments; `views_*` in sensorlake.plans.dashboard apply many
logged views at once with the same expressions, parameterised by columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.formatting import NOT_AVAILABLE, fixed2, long_date, signed_fixed2
from sensorlake.spec import DEFAULT_SPEC

# The sixteen columns of the dashboard report and export, in display order.
REPORT_COLUMNS = (
    "ts_date",
    "location",
    "any_bad",
    "good_streak_days",
    "temperature",
    "delta_temperature",
    "pressure",
    "delta_pressure",
    "humidity",
    "mean_7r_humidity",
    "vibration",
    "mean_7r_vibration",
    "noise",
    "prev_noise",
    "current",
    "mean_7r_current",
)
TEXT_SORT_COLUMNS = ("location",)
SIGNED_COLUMNS = ("delta_temperature", "delta_pressure")


def _blank_to_none(v):
    return None if v is None or v == "" else v


def column_filter(rows: DataFrame, location: str | None = None, any_bad: str | None = None) -> DataFrame:
    """Keep rows whose text equals each given filter value exactly.  An
    empty or missing value means no filter; '0' is a real filter.  A value
    that no row's text can equal (such as 'true' for any_bad) keeps none."""
    conds = []
    loc, bad = _blank_to_none(location), _blank_to_none(any_bad)
    if loc is not None:
        conds.append(F.col("location") == F.lit(loc))
    if bad is not None:
        conds.append(F.col("any_bad").cast("string") == F.lit(str(bad)))
    return rows.where(reduce(lambda a, b: a & b, conds)) if conds else rows


_SEP = "\u0000"


def _field_texts(fields: list[str]) -> list[Column]:
    # Spark's string form of each value (60.0 reads '60.0', days read
    # 'yyyy-MM-dd'), lower-cased; NULL stays NULL.
    return [F.lower(F.col(c).cast("string")) for c in fields]


def search_text(fields: list[str]) -> Column:
    """All field texts of a row joined by NUL characters (NULL fields left
    out), rendered once per row for repeated searches."""
    return F.concat_ws(_SEP, *_field_texts(fields))


def _per_field_match(fields: list[str], term: Column) -> Column:
    if not fields:
        return F.lit(False)
    return F.coalesce(F.exists(F.array(*_field_texts(fields)), lambda x: x.contains(term)), F.lit(False))


def text_match(text: Column, term: Column, text_fields: list[str]) -> Column:
    """True when any field's text contains the (lower-cased) term.  A term
    without NUL cannot span two fields of the joined text, so one substring
    test decides.  Only text columns can hold a NUL, so a term holding one
    is checked against `text_fields` one by one."""
    return (
        F.when(F.instr(term, _SEP) > 0, _per_field_match(text_fields, term))
        .otherwise(F.coalesce(F.instr(text, term) > 0, F.lit(False)))
    )


def search_match(rows: DataFrame, term: Column) -> Column:
    """True when the text of any column of `rows` contains the lower-cased
    term; NULL never matches."""
    text_fields = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    return text_match(search_text(rows.columns), term, text_fields)


def row_search(rows: DataFrame, term: str | None) -> DataFrame:
    """Keep rows where any field's text contains `term`, ignoring case.  A
    missing or empty term keeps every row; spaces are part of the term."""
    if term is None or term == "":
        return rows
    return rows.where(search_match(rows, F.lower(F.lit(term))))


def resolve_sort_column(column: str | None) -> str:
    """Case-insensitive report column name; None means ts_date."""
    if column is None:
        return "ts_date"
    key = column.lower()
    if key not in REPORT_COLUMNS:
        raise ValueError(f"unknown sort column {column!r}")
    return key


def sort_keys(key: str, descending: bool) -> list[Column]:
    """Sort on one column (strings ignoring case), NULLs last either way,
    ties by sensor and day ascending."""
    c = F.lower(F.col(key)) if key in TEXT_SORT_COLUMNS else F.col(key)
    primary = c.desc_nulls_last() if descending else c.asc_nulls_last()
    return [primary, F.col("sensor_id").asc_nulls_last(), F.col("ts_date").asc_nulls_last()]


def sort_rows(
    rows: DataFrame, column: str | None = None, direction: str = "asc", within: tuple[str, ...] = ("sensor_id",)
) -> DataFrame:
    """Sort rows and number them 1.. in that order as row_pos.  Positions
    count within each group of `within` (a dashboard view is one sensor),
    so no single task ever holds more than one group.  With `within=()`
    the whole input is numbered (see global_positions)."""
    key = resolve_sort_column(column)
    descending = str(direction).lower() == "desc"
    if not within:
        return global_positions(rows, sort_keys(key, descending))
    w = Window.partitionBy(*within).orderBy(*sort_keys(key, descending))
    return rows.select("*", F.row_number().over(w).cast("bigint").alias("row_pos"))


def global_positions(rows: DataFrame, order: list[Column], name: str = "row_pos") -> DataFrame:
    """Number all rows 1.. in `order` without gathering them in one task.

    The rows are range-partitioned and sorted, then checkpointed (a reliable
    copy in the session's checkpoint directory) so that counting and
    numbering see the same partitions.  Each partition's offset comes from
    the row counts of the partitions before it: a table with one row per
    partition, small by construction."""
    from sensorlake.workdir import checkpoint_root

    checkpoint_root(rows.sparkSession)
    sorted_rows = rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    pos = (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias(name)
    return numbered.select(*rows.columns, pos)


def paginate(
    sorted_rows: DataFrame, page: int, page_size: int | None = None, within: tuple[str, ...] = ("sensor_id",)
) -> DataFrame:
    """Rows of one 1-based page, with record_count and page_count
    (ceil(record_count / page_size)).  Pages past the end are empty; page
    below 1 raises ValueError."""
    size = page_size or DEFAULT_SPEC.page_size
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if within:
        record_count = F.count(F.lit(1)).over(Window.partitionBy(*within))
    else:  # globally numbered rows: one count for the whole input
        record_count = F.lit(sorted_rows.count()).cast("bigint")
    counted = sorted_rows.select("*", record_count.alias("record_count")).withColumn(
        "page_count", F.ceil(F.col("record_count") / F.lit(size)).cast("bigint")
    )
    lo, hi = (page - 1) * size + 1, page * size
    return counted.where(F.col("row_pos").between(lo, hi))


def report_view_cols() -> list[Column]:
    """The 16 report columns rendered as display text."""
    cols = [
        long_date(F.col("ts_date")).alias("date_text"),
        F.coalesce(F.col("location"), F.lit(NOT_AVAILABLE)).alias("location"),
        F.when(F.col("any_bad") == 1, F.lit("Bad")).otherwise(F.lit("Good")).alias("status"),
        F.coalesce(F.col("good_streak_days"), F.lit(0)).cast("string").alias("good_streak_days"),
    ]
    for c in REPORT_COLUMNS[4:]:
        fmt = signed_fixed2 if c in SIGNED_COLUMNS else fixed2
        cols.append(fmt(F.col(c)).alias(c))
    return cols


def report_view(features: DataFrame) -> DataFrame:
    """sensor_id, ts_date and the 16-column report as display text."""
    return features.select("sensor_id", "ts_date", *report_view_cols())


def facet_values(features: DataFrame) -> DataFrame:
    """Distinct non-NULL (sensor_id, location) pairs, sorted, for the
    location drop-down (taken before any filter or search)."""
    return (
        features.where(F.col("sensor_id").isNotNull() & F.col("location").isNotNull())
        .select("sensor_id", "location")
        .distinct()
        .orderBy("sensor_id", "location")
    )

