"""Jobs that convert quotes between the line formats and typed Parquet tables.

Unlike the reports, which skip malformed records, these jobs write them to a quarantine alongside
the main output. Both outputs are overwritten on every run, and other input columns pass through.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.filesystem import escape_glob, require_disjoint_paths
from quotemill.functions import layouts
from quotemill.functions.lines import has_min_author_length, format_quote_line
from quotemill.operators.counts import parse_count_lines
from quotemill.operators.quotes import parse_quotes, get_rejected_lines
from quotemill.sinks.text import write_lines
from quotemill.workspace import run_concurrently


class LoadResult(NamedTuple):
    """DataFrames that read back the two tables written by a load."""

    table: DataFrame
    quarantine: DataFrame


def ingest_lines(lines: DataFrame, table_dir: str, quarantine_dir: str) -> LoadResult:
    """Load lines as ``author`` and ``quote_text``, quarantining invalid ones with a ``verdict``."""
    return _write_with_quarantine(
        parse_quotes(lines), table_dir, get_rejected_lines(lines), quarantine_dir
    )


def load_word_lines(
    lines: DataFrame, table_dir: str, quarantine_dir: str
) -> LoadResult:
    """Load saved word occurrences as ``author`` and ``word``, without repairing malformed lines."""
    is_valid = layouts.is_word_line("line_text")
    parsed_df = lines.filter(is_valid).select(
        "*", *layouts.parse_word_line("line_text")
    )
    return _write_with_quarantine(
        parsed_df.drop("line_text"), table_dir, lines.filter(~is_valid), quarantine_dir
    )


def load_count_lines(
    lines: DataFrame, table_dir: str, quarantine_dir: str
) -> LoadResult:
    """Load saved counts as ``author``, ``word`` and ``n``, without repairing or aggregating."""
    malformed_df = lines.filter(~layouts.is_saved_count_line("line_text"))
    return _write_with_quarantine(
        parse_count_lines(lines), table_dir, malformed_df, quarantine_dir
    )


def export_quotes(quotes: DataFrame, output_dir: str, quarantine_dir: str) -> None:
    """Write typed quotes as input lines, one line per quote.

    Quotes whose author is null or too short would not round-trip, so they are quarantined.
    """
    spark = quotes.sparkSession
    require_disjoint_paths(spark, output_dir, quarantine_dir)
    has_valid_author = F.col("author").isNotNull() & has_min_author_length("author")
    line = format_quote_line("author", "quote_text")
    run_concurrently(
        spark,
        lambda: write_lines(quotes.filter(has_valid_author), line, output_dir),
        lambda: _replace(quotes.filter(~has_valid_author), quarantine_dir),
    )


def _write_with_quarantine(
    valid_df: DataFrame, table_dir: str, invalid_df: DataFrame, quarantine_dir: str
) -> LoadResult:
    spark = valid_df.sparkSession
    require_disjoint_paths(spark, table_dir, quarantine_dir)
    outputs = run_concurrently(
        spark,
        lambda: _replace(valid_df, table_dir),
        lambda: _replace(invalid_df, quarantine_dir),
    )
    return LoadResult(*outputs)


def _replace(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
