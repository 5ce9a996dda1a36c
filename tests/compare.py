"""Helpers for comparing Spark and DuckDB results and inspecting query plans."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import TABLES


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return pa.table(connection.sql(query))


def _to_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def records(result):
    """Return the rows as dictionaries, with timestamps in UTC."""
    return _to_arrow(result).to_pylist()


def values(result, *columns):
    """Return the rows as sorted tuples of the given columns (all columns by default)."""
    rows = [tuple(row[column] for column in columns or row) for row in records(result)]
    return sorted(rows, key=_sort_key)


def _sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is None, type(value).__name__, value) for value in floats_last]


def _types(table):
    type_aliases = {
        "timestamp[us, tz=UTC]": "timestamp[us]",
        "large_string": "string",
        "string_view": "string",
    }
    return {
        field.name: type_aliases.get(str(field.type), str(field.type))
        for field in table.schema
    }


def _is_same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    if isinstance(left, datetime) and isinstance(right, datetime):
        return left.replace(tzinfo=None) == right.replace(tzinfo=None)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring order. Doubles are compared with a tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    types = _types(expected)
    assert _types(actual) == types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (name, "ascending")
        for name in sorted(types, key=lambda name: types[name] == "double")
    ]
    for row, expected_row in zip(
        records(actual.sort_by(sort_keys)),
        records(expected.sort_by(sort_keys)),
        strict=True,
    ):
        diffs = {
            name: (row[name], expected_row[name])
            for name in types
            if not _is_same(row[name], expected_row[name])
        }
        assert not diffs, f"{diffs} in {expected_row}"


def physical_plan(df):
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def input_folders(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def count_shuffled_rows(df, column):
    """Run the query and count the shuffle records written by exchanges whose schema includes the column."""

    def count_in_subtree(plan):
        if plan.nodeName().endswith("QueryStage"):
            return count_in_subtree(plan.plan())
        shuffles_column = plan.nodeName() == "Exchange" and column in list(
            plan.schema().fieldNames()
        )
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(plan.children().apply(n))
            for n in range(plan.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
