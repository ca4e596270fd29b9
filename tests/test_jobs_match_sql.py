"""Tests that each job with a reference SQL query returns the same result as that query."""

import pyarrow as pa
import pytest

from payscope.operators.skew import MAX_GROUP_ROWS_SETTING
from payscope.plans.sql import list_sql_jobs, render_sql
from payscope.session import session_setting
from tests.helpers import GROUP_LIMITS, query_duckdb, assert_same_rows, running_jobs


@pytest.fixture(scope="module", params=GROUP_LIMITS)
def run(request, spark):
    """Yield a data directory and the results of running the jobs on it."""
    data_dir = request.getfixturevalue(request.param)
    with (
        session_setting(spark, MAX_GROUP_ROWS_SETTING, GROUP_LIMITS[request.param]),
        running_jobs(spark, list_sql_jobs(), data_dir) as results,
    ):
        yield data_dir, results


def get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql(run, name):
    data_dir, results = run
    expected = query_duckdb(render_sql(name), data_dir)
    actual = results[name].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
