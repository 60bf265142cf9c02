"""Schemas and readers for a dataset's Parquet tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from quotemill import filesystem
from quotemill.operators.quotes import parse_quotes

SCHEMAS = {
    "quote_lines": (
        "line_id BIGINT, feed STRING, file_name STRING, byte_offset BIGINT, "
        "landed_at TIMESTAMP_NTZ, line_text STRING"
    ),
    "quote_files": "file_path STRING, file_bytes BINARY",
    "quote_records": (
        "quote_id BIGINT, author STRING, quote_text STRING, "
        "posted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "quote_edits": (
        "edit_id BIGINT, quote_id BIGINT, edit_kind STRING, author STRING, quote_text STRING, "
        "edited_at TIMESTAMP_NTZ"
    ),
    "saved_word_lines": "run_id BIGINT, byte_offset BIGINT, line_text STRING",
    "saved_count_lines": "run_id BIGINT, byte_offset BIGINT, line_text STRING",
    "watch_phrases": "phrase_id BIGINT, phrase_text STRING",
    "documents": "doc_id BIGINT, source STRING, text STRING",
}

# By default a file stream silently skips files over a week older than the newest one it has seen.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20

# Parquet writers start a new row group well before this size.
_MAX_ROW_GROUP_BYTES = 1 << 30


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read one table, applying :func:`repartition_for_cores` if ``spread`` is set."""
    path = f"{data_dir}/{name}.parquet"
    table = spark.read.schema(SCHEMAS[name]).parquet(filesystem.escape_glob(path))
    return repartition_for_cores(table, path) if spread else table


def repartition_for_cores(table: DataFrame, path: str) -> DataFrame:
    """Repartition the table stored at ``path`` if it has too few splits to keep the cores busy.

    The shuffle is worthwhile because tokenizing costs far more than scanning. Large tables are
    returned unchanged.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table
        if _has_enough_splits(table, path, cores // 2)
        else table.repartition(cores)
    )


def _has_enough_splits(table: DataFrame, path: str, n_tasks: int) -> bool:
    """Return whether a scan yields at least ``n_tasks`` non-empty tasks. Cheap checks run first."""
    spark = table.sparkSession
    n_bytes = filesystem.disk_usage(spark, path).n_bytes
    if n_bytes >= n_tasks * _MAX_ROW_GROUP_BYTES:
        return True
    files = table.inputFiles()
    if len(files) >= n_tasks:
        return True
    row_group_totals = accumulate(
        filesystem.count_row_groups(spark, file) for file in files
    )
    return n_bytes >= n_tasks * _MIN_SPLIT_BYTES and any(
        n >= n_tasks for n in row_group_totals
    )


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``quote_lines``, parsed into ``author`` and ``quote_text``."""
    return parse_quotes(read_table(spark, data_dir, "quote_lines", spread=True))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, **options: str | int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of table ``name``.

    Files are read regardless of age, since a move or copy often preserves the modification time.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **ANY_FILE_AGE_OPTIONS | options
    )
    return reader.parquet(filesystem.escape_glob(folder))
