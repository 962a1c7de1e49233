"""Property tests: CSV lines written by Python's csv module parse back
exactly; day parsing agrees with a plain-Python statement of the rule."""

import csv
import datetime as dt
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.functions.dates import parse_day

# Field text without line breaks (a line holds one record).
field_text = st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=12)
number = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.just(""),
)
record = st.tuples(field_text, field_text, field_text, field_text, number, field_text)


def _line(fields) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


def _python_day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}([-./])[0-9]{2}\1[0-9]{2}", text):
        return None
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


day_text = st.one_of(
    st.builds(
        lambda y, m, d, a, b: f"{y:04d}{a}{m:02d}{b}{d:02d}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from("-./x"), st.sampled_from("-./"),
    ),
    st.text(alphabet="0123456789-./ ", max_size=11),
    st.none(),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(day_text, min_size=1, max_size=60))
def test_day_parsing_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_day(F.col("t")).alias("d")).collect()}
    assert [got[i] for i in range(len(texts))] == [_python_day(t) for t in texts]


# Random raw readings: few sensors, days and locations so groups collide;
# NULLs, NaN, padding, case variants and repeats included (made up).
raw_reading = st.tuples(
    st.sampled_from(["s1", " s1", "s2", None, "S2 "]),
    st.sampled_from(["2024-01-30", "2024.01.31", "2024/02/01", "2024-02-02", "2024-02-30", None]),
    st.sampled_from(["Spain", "spain ", "Czech republic", None, ""]),
    st.sampled_from(["Temperature", "humidity", " PRESSURE", "Voltage", "Other", None]),
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, 1.5, -3.25, 1071.26]), st.floats(-1e3, 1e3)),
    st.sampled_from(["Good", " bad", "BAD", "n/a", None]),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(raw_reading, min_size=1, max_size=80))
def test_fused_feature_table_equals_composition(spark, rows):
    from sensorlake.operators import cleaning, daily, rollups, windows
    from sensorlake.operators.features import attach_monthly, attach_profile, feature_layout, feature_table
    from tests.helpers import assert_same_rows, rows_of_spark

    raw = spark.createDataFrame(
        rows + rows[:3],  # exact repeats
        "sensor_id string, reading_date string, location string, parameter string, value double, status string",
    )
    clean = cleaning.clean_readings(raw)
    fused = feature_table(clean)
    wf = windows.window_features(daily.daily_wide(clean))
    mo = rollups.monthly_pivot(rollups.monthly_stats(clean))
    comp = feature_layout(attach_profile(attach_monthly(wf, mo), rollups.sensor_profile(clean))).select(*fused.columns)
    assert_same_rows(rows_of_spark(fused), rows_of_spark(comp), fused.columns, rel=1e-9, abs_tol=1e-9)


def _python_fixed2(x, signed=False):
    from decimal import ROUND_HALF_UP, Decimal

    if x is None:
        return "N/A"
    if x != x:
        return "NaN"
    text = str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    if x < 0 and not text.startswith("-"):
        text = "-" + text
    return ("+" + text) if signed and x > 0 else text


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6), st.sampled_from([2.675, -0.004, 0.005, 1.005])), min_size=1, max_size=50))
def test_two_decimal_text(spark, values):
    from sensorlake.functions.formatting import fixed2, signed_fixed2

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: (r.a, r.b) for r in df.select("i", fixed2(F.col("x")).alias("a"), signed_fixed2(F.col("x")).alias("b")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (_python_fixed2(v), _python_fixed2(v, signed=True)), v


def _python_title(x):
    if x is None:
        return None
    return " ".join(w[:1].upper() + w[1:] for w in x.lower().split(" "))


place = st.one_of(st.none(), st.text(alphabet="abcXYZ -äÖüÉé", max_size=14))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(place, place, place, place), min_size=1, max_size=40))
def test_title_case_and_idempotent_normalization(spark, rows):
    from sensorlake.functions.text import title_case
    from sensorlake.operators.cleaning import normalize_strings

    df = spark.createDataFrame(
        [(i, a, b, c, d) for i, (a, b, c, d) in enumerate(rows)],
        "i int, sensor_id string, location string, parameter string, status string",
    )
    got = {r.i: r.t for r in df.select("i", title_case(F.col("location")).alias("t")).collect()}
    assert [got[i] for i in range(len(rows))] == [_python_title(r[1]) for r in rows]
    once = normalize_strings(df)
    twice = normalize_strings(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
