"""Helpers for reading and comparing test results."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from quotemill.sources.tables import SCHEMAS


def collect_sorted_rows(df):
    """Collect a DataFrame into a sorted list of tuples."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_part_files(directory):
    return sorted(Path(directory).glob("part-*"))


def read_output_lines(directory):
    """Read a report's lines in part-file name order, stripping each file's leading BOM."""
    text = "".join(
        file.read_bytes().decode("utf-8-sig") for file in list_part_files(directory)
    )
    return text.split("\n")[:-1]


def corrupt_files_without_value(directory, column, value):
    """Corrupt the Parquet files with no ``value`` in ``column`` and return their count."""
    files = Path(directory).rglob("part-*")
    unmatched_files = [
        file for file in files if value not in pq.read_table(file)[column].to_pylist()
    ]
    for file in unmatched_files:
        file.write_bytes(b"made unreadable for the test")
    return len(unmatched_files)


def make_quotes_df(spark, pairs):
    """Build a quotes DataFrame from ``(author, quote)`` pairs, with a sequential ``line_id``."""
    rows = [(line_id, *pair) for line_id, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "line_id BIGINT, author STRING, quote_text STRING"
    )


def assert_matches_sql(df, sql, data_dir, *, empty=False):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``.

    Floats are compared with a relative tolerance of 1e-9. To avoid a vacuous pass, the result
    must be non-empty unless ``empty`` is set, in which case it must be empty.
    """
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        actual = conn.from_arrow(df.toArrow())
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert list(map(str, actual.types)) == list(map(str, expected.types))
        actual_rows = sort_rows(actual.fetchall())
        expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    assert bool(actual_rows) != empty
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row))


def _with_tolerance(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
