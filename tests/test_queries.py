"""Test each query against its reference SQL, if it has any, on edge-case, sample and empty datasets."""

import inspect

import pytest

from tests.compare import RESULT_COLUMNS, assert_matches_sql, assert_result_schema
from tests.samples import write_export
from tillstream.expected import expected_sql
from tillstream.queries import QUERIES

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, awkward_dir, sample_dir, tmp_path, name, data
):
    data_dir = {"awkward": awkward_dir, "sample": sample_dir}.get(data) or write_export(
        tmp_path
    )
    result = QUERIES[name](spark, data_dir)
    assert_result_schema(result, QUERIES[name])
    expected = assert_matches_sql(result, QUERIES[name], data_dir)
    assert data != "awkward" or expected.num_rows > 0


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_expected_schema_and_no_rows_on_empty_input(
    spark, tmp_path, name
):
    result = QUERIES[name](spark, write_export(tmp_path))
    assert_result_schema(result, QUERIES[name])
    assert result.count() == 0


def test_every_query_has_docstring_and_result_columns():
    assert RESULT_COLUMNS.keys() == QUERIES.keys()
    assert all(inspect.getdoc(query) for query in QUERIES.values())
