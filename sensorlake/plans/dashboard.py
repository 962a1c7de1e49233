"""Apply many logged dashboard views to the feature table at once.

A view is (sensor, location filter, bad-day filter, search term, sort
column, direction, page).  Views that share a state are evaluated once:
distinct filter states are joined to their sensor's served rows, filtered
and searched; distinct sort states are ranked with one window partitioned
by state.  Results are joined back to every view of the state, so a hot
sensor viewed many times costs one evaluation per distinct state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.explore import REPORT_COLUMNS, TEXT_SORT_COLUMNS, report_view_cols, search_text, text_match
from sensorlake.operators.serving import served_columns
from sensorlake.plans.sensor_join import asked_for, join_shares, shares_of
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec

FILTER_STATE = ("sensor_id", "f_location", "f_bad", "f_term")
SORT_STATE = FILTER_STATE + ("sort_key", "descending")


def normalize_views(views: DataFrame) -> DataFrame:
    """view_id, sensor_id, the effective filters (empty means none), the
    lower-cased sort column (NULL means ts_date), direction, page and
    validity (known sort column and page >= 1)."""
    sk = F.lower(F.col("sort_column"))
    valid = (F.col("sort_column").isNull() | sk.isin(*REPORT_COLUMNS)) & (F.col("page") >= 1)
    return views.select(
        "view_id",
        "sensor_id",
        F.when(F.col("location_filter") != "", F.col("location_filter")).alias("f_location"),
        F.when(F.col("any_bad_filter") != "", F.col("any_bad_filter")).alias("f_bad"),
        F.when(F.col("search_term") != "", F.lower(F.col("search_term"))).alias("f_term"),
        F.coalesce(sk, F.lit("ts_date")).alias("sort_key"),
        F.coalesce(F.lower(F.trim(F.col("sort_direction"))) == "desc", F.lit(False)).alias("descending"),
        F.col("page").cast("bigint").alias("page"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def state_rows(
    features: DataFrame,
    states: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    search: bool = True,
) -> DataFrame:
    """Served rows of each state's sensor (exact id) that pass its filters
    (and search).  Output: the state columns, the served columns and share,
    a part of the join's key that each state has one of.

    Search text is rendered once for each row of a viewed sensor, before the
    join, so a sensor with many distinct view states is not re-rendered per
    state."""
    cols = served_columns(spec)
    shares = shares_of(states)
    served = asked_for(features.select(*cols), shares)
    served = served.select("*", search_text(cols).alias("_text")) if search else served
    joined = join_shares(states, shares, served)
    cond = _filters_pass()
    if search:
        cond = cond & (F.col("f_term").isNull() | text_match(F.col("_text"), F.col("f_term"), TEXT_FIELDS))
    out = joined.where(cond)
    return out.drop("_text") if search else out


# The served columns that hold text (all others are numbers or days).
TEXT_FIELDS = ["sensor_id", "location"]


def _filters_pass() -> Column:
    return (F.col("f_location").isNull() | (F.col("location") == F.col("f_location"))) & (
        F.col("f_bad").isNull() | (F.col("any_bad").cast("string") == F.col("f_bad"))
    )


def state_counts(features: DataFrame, states: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows left after filter and search for each filter state.

    States without a search term only need the number of rows per
    (sensor, location, any_bad) group, so they are paired with one row per
    group carrying the group's size; states with a term are paired with
    every row of their sensor.  One join does both, so the feature rows are
    produced once."""
    cols = served_columns(spec)
    shares = shares_of(states)
    group = Window.partitionBy("sensor_id", "location", "any_bad")
    rows = asked_for(features.select(*cols), shares).select(
        "sensor_id",
        "shares",
        "location",
        "any_bad",
        search_text(cols).alias("_text"),
        F.count(F.lit(1)).over(group).alias("_group_rows"),
        (F.row_number().over(group.orderBy("ts_date")) == 1).alias("_group_first"),
    )
    kinds = F.when(F.col("_group_first"), F.array(F.lit("row"), F.lit("group"))).otherwise(F.array(F.lit("row")))
    right = rows.select("*", F.explode(kinds).alias("_kind"))
    wanted = F.when(F.col("f_term").isNull(), F.lit("group")).otherwise(F.lit("row"))
    j = join_shares(states, shares, right).where(F.col("_kind") == wanted)
    cond = _filters_pass() & (F.col("f_term").isNull() | text_match(F.col("_text"), F.col("f_term"), TEXT_FIELDS))
    n = F.when(F.col("_kind") == "group", F.col("_group_rows")).otherwise(F.lit(1))
    return j.where(cond).groupBy(*FILTER_STATE).agg(F.sum(n).alias("n"))


def view_counts(features: DataFrame, views: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per view: outcome ('ok' / 'invalid'), record_count after filter and
    search, page_count, and rows_on_page for its page (0 past the end).
    Counting needs no sort: the page size bounds the rows on a page."""
    v = normalize_views(views)
    states = v.where("valid").select(*FILTER_STATE).distinct()
    counts = state_counts(features, states, spec)
    j = v.alias("v").join(counts.alias("c"), _same_alias(FILTER_STATE), "left")
    size = spec.page_size
    n = F.when(F.col("v.valid"), F.coalesce(F.col("c.n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    on_page = F.greatest(F.lit(0), F.least(F.lit(size), n - (F.col("v.page") - 1) * size))
    return j.select(
        F.col("v.view_id").alias("view_id"),
        F.when(F.col("v.valid"), F.lit("ok")).otherwise(F.lit("invalid")).alias("outcome"),
        n.alias("record_count"),
        F.ceil(n / F.lit(size)).cast("bigint").alias("page_count"),
        F.when(F.col("v.valid"), on_page).otherwise(F.lit(0)).cast("bigint").alias("rows_on_page"),
    )


def _same_alias(cols, left: str = "v", right: str = "c") -> Column:
    cond = None
    for c in cols:
        e = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = e if cond is None else cond & e
    return cond


def dynamic_sort_keys() -> list[Column]:
    """Order by the state's own sort column and direction: text columns
    lower-cased, NULLs last either way, ties by sensor and day ascending.
    Text and numeric keys are separate so one window serves every state."""
    sk, desc = F.col("sort_key"), F.col("descending")
    text = None
    for c in TEXT_SORT_COLUMNS:
        e = F.when(sk == c, F.lower(F.col(c)))
        text = e if text is None else F.coalesce(text, e)
    num = F.when(sk == "ts_date", F.unix_date(F.col("ts_date")).cast("double"))
    for c in REPORT_COLUMNS:
        if c in ("ts_date",) or c in TEXT_SORT_COLUMNS:
            continue
        num = num.when(sk == c, F.col(c).cast("double"))
    return [
        F.when(~desc, text).asc_nulls_last(),
        F.when(desc, text).desc_nulls_last(),
        F.when(~desc, num).asc_nulls_last(),
        F.when(desc, num).desc_nulls_last(),
        F.col("sensor_id").asc_nulls_last(),
        F.col("ts_date").asc_nulls_last(),
    ]


def ranked_state_rows(features: DataFrame, states: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Matched rows of each sort state numbered 1.. in its order (row_pos)."""
    rows = state_rows(features, states, spec)
    w = Window.partitionBy(*SORT_STATE, "share").orderBy(*dynamic_sort_keys())
    return rows.select("*", F.row_number().over(w).cast("bigint").alias("row_pos"))


def view_sorted_rows(features: DataFrame, views: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Every valid view's filtered, searched rows with their row_pos."""
    v = normalize_views(views).where("valid")
    ranked = ranked_state_rows(features, v.select(*SORT_STATE).distinct(), spec)
    j = v.alias("v").join(ranked.alias("c"), _same_alias(SORT_STATE))
    return j.select("v.view_id", "c.sensor_id", "c.ts_date", "c.row_pos", *[f"c.{c}" for c in REPORT_COLUMNS[1:]])


def view_page_rows(features: DataFrame, views: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """The report rows shown on each valid view's page: view_id, row_pos,
    sensor_id, ts_date and the rendered report columns.  Pages past the
    end give no rows.  Only rows that land on a requested page are
    rendered as text."""
    size = spec.page_size
    v = normalize_views(views).where("valid")
    ranked = ranked_state_rows(features, v.select(*SORT_STATE).distinct(), spec)
    paged = ranked.select(
        *SORT_STATE,
        "row_pos",
        F.ceil(F.col("row_pos") / F.lit(size)).cast("bigint").alias("page"),
        *[c for c in REPORT_COLUMNS if c not in SORT_STATE],
    )
    j = v.alias("v").join(paged.alias("c"), _same_alias(SORT_STATE) & (F.col("v.page") == F.col("c.page")))
    shown = j.select(
        F.col("v.view_id").alias("view_id"),
        F.col("c.row_pos").alias("row_pos"),
        F.col("c.sensor_id").alias("sensor_id"),
        *[F.col(f"c.{c}").alias(c) for c in REPORT_COLUMNS],
    )
    return shown.select("view_id", "row_pos", "sensor_id", "ts_date", *report_view_cols())


def first_view_with(features: DataFrame, views: DataFrame, column: str, spec: FeatureSpec = DEFAULT_SPEC):
    """The view with the smallest view_id whose count `column` (see view_counts) is above zero, or None.

    Views are tried in blocks of growing size, so that only the sensors of the
    first few views are read if one of those will do."""
    total, block = views.count(), 100
    while True:
        first = views.orderBy("view_id").limit(block)
        shown = view_counts(features, first, spec).where(F.col(column) > 0).select("view_id")
        found = normalize_views(first).join(shown, "view_id").orderBy("view_id").first()
        if found or block >= total:
            return found
        block *= 10


def view_filtered_rows(
    features: DataFrame, views: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, search: bool = False
) -> DataFrame:
    """(view_id, sensor_id, ts_date) of the rows each valid view keeps after
    its column filters (and, with search=True, its search term)."""
    v = normalize_views(views).where("valid")
    states = v.select(*FILTER_STATE).distinct()
    rows = state_rows(features, states, spec, search=search).select(*FILTER_STATE, "ts_date")
    j = v.alias("v").join(rows.alias("c"), _same_alias(FILTER_STATE))
    return j.select("v.view_id", F.col("c.sensor_id").alias("sensor_id"), "c.ts_date")
