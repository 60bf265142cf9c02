"""Queries that run the loading jobs on a collection's tables.

Each writes its outputs to the shared scratch folder and returns the outcome for every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.lines import OK
from quotemill.plans import loading
from quotemill.sources.tables import read_table
from quotemill.sources.text import read_quote_folder
from quotemill.workspace import scratch_path


def ingest_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``quote_lines`` as typed quotes, quarantining rejected lines with the reason.

    Returns ``(line_id, verdict, author, quote_text, rejected_text)`` for every line.
    """
    result = loading.ingest_lines(
        read_table(spark, data_dir, "quote_lines"), *_scratch_output_paths(spark)
    )
    accepted_df = result.table.select(
        "line_id", F.lit(OK).alias("verdict"), "author", "quote_text"
    )
    rejected_df = result.quarantine.select(
        "line_id", "verdict", F.col("line_text").alias("rejected_text")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def load_saved_word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``saved_word_lines`` as typed rows, so that earlier runs can be queried.

    Returns ``(run_id, byte_offset, is_valid, author, word)`` for every line, valid or malformed.
    """
    lines = read_table(spark, data_dir, "saved_word_lines")
    return _union_load_result(
        loading.load_word_lines(lines, *_scratch_output_paths(spark)), "author", "word"
    )


def load_saved_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``saved_count_lines`` as typed rows, so that earlier runs can be queried.

    Returns ``(run_id, byte_offset, is_valid, author, word, n)`` for every line, valid or malformed.
    """
    lines = read_table(spark, data_dir, "saved_count_lines")
    return _union_load_result(
        loading.load_count_lines(lines, *_scratch_output_paths(spark)),
        "author",
        "word",
        "n",
    )


def export_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``quote_records`` as input lines for the text jobs.

    Returns ``(author, quote_text)`` as those jobs would read it from the written files.
    """
    output_dir, quarantine_dir = _scratch_output_paths(spark)
    loading.export_quotes(
        read_table(spark, data_dir, "quote_records"), output_dir, quarantine_dir
    )
    return read_quote_folder(spark, output_dir).select("author", "quote_text")


def _scratch_output_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "accepted"), scratch_path(spark, "quarantine")


def _union_load_result(result: loading.LoadResult, *columns: str) -> DataFrame:
    valid_df = result.table.select(
        "run_id", "byte_offset", F.lit(True).alias("is_valid"), *columns
    )
    malformed_df = result.quarantine.select(
        "run_id", "byte_offset", F.lit(False).alias("is_valid")
    )
    return valid_df.unionByName(malformed_df, allowMissingColumns=True)
