"""Helpers for comparing results as multisets of rows and inspecting query plans."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

from tillstream.expected import expected_sql

# Expected output schema (column names and types) of each query.
RESULT_COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def assert_result_schema(result_df, query):
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
        == RESULT_COLUMNS[query.__name__]
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples. Timestamps are returned in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    def sort_key(value):
        if isinstance(value, float):
            return float(f"{value:.9g}") if abs(value) > 1e-9 else 0.0
        if isinstance(value, datetime):
            return value.timestamp()
        return repr(value) if isinstance(value, list | dict) else value

    return sorted(
        rows, key=lambda row: [(value is not None, sort_key(value)) for value in row]
    )


def assert_same_rows(actual, expected):
    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, query, data_dir):
    """Assert that a result matches the query's reference SQL, comparing only the columns the SQL returns."""
    expected = connect_duckdb(data_dir).sql(expected_sql(query)).to_arrow_table()
    assert_same_rows(
        collect_sorted_rows(result_df, *expected.column_names),
        [tuple(row.values()) for row in expected.to_pylist()],
    )
    return expected


def get_scanned_days(df):
    """Return the date partition values of the DataFrame's input files."""
    return {Path(path).parent.name.partition("=")[2] for path in df.inputFiles()}


def explain_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df, table_name=""):
    """Count the rows read by the Parquet scans of an already collected DataFrame, optionally for one table."""

    def count_rows(plan):
        node_name = plan.nodeName()
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            return count_rows(
                plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
            )
        if node_name.startswith("Scan parquet") and node_name.strip().endswith(
            table_name
        ):
            return plan.metrics().apply("numOutputRows").value()
        children = plan.children()
        return sum(count_rows(children.apply(i)) for i in range(children.size()))

    return count_rows(df._jdf.queryExecution().executedPlan())
