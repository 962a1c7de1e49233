"""Every query with reference SQL returns exactly the SQL's rows."""

import pytest

from sensorlake.operators.reference_sql import BY_QUERY
from sensorlake.plans import queries as q
from tests.conftest import table_dir
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

ROUNDED = {"sensor_summary", "metric_coverage", "sensor_summary_response", "summary_request_rows"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, name, folder):
    d = table_dir(folder)
    df = getattr(q, name)(spark, d)
    con = duck(d)
    want = rows_of_duck(con, BY_QUERY[name])
    got = rows_of_spark(df)
    cols = [c[0] for c in con.execute(BY_QUERY[name]).description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    tol = dict(rel=0, abs_tol=1e-6) if name in ROUNDED else {}
    assert_same_rows(got, want, df.columns, **tol, ordered=(name == "sensor_catalog"))
