"""Test that each query with reference SQL returns the same columns and rows as that SQL.

Each query runs on dealer data, on empty tables, and on edge-case data with large-table settings.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from forecourt.plain_sql import load_query_sql
from forecourt.queries import PACKAGES, discover_queries
from tests.result_types import RESULT_TYPES
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows, run_sql, settings

QUERIES_WITH_SQL = {
    name: (query, load_query_sql(package, name))
    for package in PACKAGES
    for name, query in discover_queries(package).items()
    if (files(f"forecourt.{package}") / "sql" / f"{name}.sql").is_file()
}


def compare(spark, data_dir, query, statement):
    columns, expected = run_sql(data_dir, statement)
    result = query(spark, data_dir)
    assert result.columns == columns
    assert [dtype for _, dtype in result.dtypes] == RESULT_TYPES[query.__name__].split()
    assert_same_rows(result, expected)


@pytest.fixture(scope="module", params=["dealer_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since serial runs leave cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]
    spark_conf = LARGE_TABLE_SETTINGS if request.param == "odd_dir" else {}
    with settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, spark, data_dir, *QUERIES_WITH_SQL[name])
            for name in names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
