"""Tests that queries exactly match their reference SQL, where one exists, and are idempotent."""

import inspect

import pytest

from rowtide.plans.catalog import load_expected_sql, discover_queries
from tests.support import to_multiset, run_sql

QUERIES = discover_queries()
EXPECTED_SQL = load_expected_sql()
QUERIES_WITH_WORK_DIR = [
    name
    for name, query in QUERIES.items()
    if "work_dir" in inspect.signature(query).parameters
]


def assert_matches_sql(spark, name, data_dir, *work_dir):
    actual = QUERIES[name](spark, data_dir, *work_dir).toArrow()
    expected = run_sql(EXPECTED_SQL[name], data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert to_multiset(actual) == to_multiset(expected)
    return actual


@pytest.mark.parametrize("name", QUERIES_WITH_WORK_DIR)
def test_rerun_in_same_work_dir_is_idempotent(spark, small_tables, tmp_path, name):
    dirs = small_tables, str(tmp_path)
    first_result = (
        assert_matches_sql(spark, name, *dirs)
        if name in EXPECTED_SQL
        else QUERIES[name](spark, *dirs).toArrow()
    )
    assert to_multiset(QUERIES[name](spark, *dirs)) == to_multiset(first_result)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    if name in EXPECTED_SQL:
        assert_matches_sql(spark, name, empty_tables)
    else:
        assert QUERIES[name](spark, empty_tables).isEmpty()
