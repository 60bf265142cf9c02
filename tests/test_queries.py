"""Test each named query against its SQL definition, if it has one, and on empty tables."""

from importlib.resources import files

import pytest

from quotemill.catalog import QUERIES
from quotemill.definitions import load_sql_definition
from tests.support.results import assert_matches_sql

QUERY_PACKAGES = {
    name: query.__module__.rpartition(".")[0] for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if files(QUERY_PACKAGES[name]).joinpath(f"sql/{name}.sql").is_file()
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        load_sql_definition(QUERY_PACKAGES[name], name),
        data_dir,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_definition(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_definition_on_edge_cases_without_broadcasts(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
