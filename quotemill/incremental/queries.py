"""Queries that run the incremental jobs from an empty state on the dataset in ``data_dir``.

Each builds its table in the shared scratch directory and returns the table's final contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.incremental import daily_counts
from quotemill.incremental.edited_quotes import EditedQuoteStore
from quotemill.sources.tables import read_table
from quotemill.workspace import scratch_path


def daily_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per posting day in ``quote_records``, then backfill late-arriving quotes.

    The backfill overwrites only the affected partitions. Returns ``(posted_day, word, n, n_late)``.
    """
    records = read_table(spark, data_dir, "quote_records")
    table_dir = scratch_path(spark, "daily-counts")
    daily_counts.build_daily_counts(records, table_dir, scratch_path(spark, "undated"))
    daily_counts.backfill_daily_counts(records, table_dir)
    return daily_counts.read_daily_counts(spark, table_dir)


def apply_quote_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts per author and word from ``quote_records``, then apply ``quote_edits``.

    The edits are applied in two batches, and only the edited quotes are recounted. Returns
    ``(author, word, n)``.
    """
    store = EditedQuoteStore(spark, scratch_path(spark, "edited-quotes"))
    store.start_from(read_table(spark, data_dir, "quote_records"))
    store.apply_backlog(read_table(spark, data_dir, "quote_edits"))
    return store.counts()
