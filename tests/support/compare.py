"""Compare results regardless of row order, and run DuckDB SQL over the input tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from votegaps.schemas import INPUT_SCHEMAS


def collect_sorted_rows(table, *columns):
    """Collect the rows of a Spark DataFrame or Arrow table as sorted tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    table = table.select(columns) if columns else table
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual, expected, tolerance=1e-9):
    actual = collect_sorted_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(value, float) and expected_value is not None:
                assert math.isclose(
                    value, expected_value, rel_tol=tolerance, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert value == expected_value, (actual_row, expected_row)


def assert_matches_sql(actual, sql, data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_sorted_rows(expected))


def read_input_records(data_dir, name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
