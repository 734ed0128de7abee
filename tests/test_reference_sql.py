"""Each query with reference SQL matches DuckDB over the same tables, on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from helpers import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from meterflow import jobs, reference_sql
from meterflow.tables import TABLES

NAMES = sorted(reference_sql.QUERIES)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, d)
    cols = df.columns
    con = duckdb_over(d, TABLES)
    want = rows_of_duckdb(con, reference_sql.QUERIES[name], cols)
    got = rows_of_spark(df, cols)
    assert got == want, diff(got, want)
