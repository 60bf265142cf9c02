"""Counts per author and word, seeded from earlier runs and updated as new files arrive."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.counts import author_word_counts, count_by, parse_count_lines
from quotemill.operators.joins import LookupTable
from quotemill.operators.quotes import parse_quotes
from quotemill.sinks.store import Store, SummedTable, Table
from quotemill.sources.text import list_files, read_lines
from quotemill.workspace import scratch_scope

TABLES = {
    # n_saved_lines keeps an (author, word) pair in the table even if its saved count is zero.
    "counts": SummedTable(
        "author STRING, word STRING, n_saved_lines BIGINT, n_saved BIGINT, n BIGINT",
        ("author", "word"),
    ),
    "files": Table("file_name STRING, n_lines BIGINT"),
}


class MergedCountStore:
    """Counts stored in ``store_dir``, committed together with the list of processed files."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.store = Store(spark, store_dir, TABLES)

    def start_from(self, count_lines: DataFrame) -> None:
        """Initialize the store from saved count lines, skipping invalid ones. No-op if initialized."""
        if self.store.next_version():
            return
        by_author_word = parse_count_lines(count_lines).groupBy("author", "word")
        counts = by_author_word.agg(
            F.count("*").alias("n_saved_lines"),
            F.sum("n").alias("n_saved"),
            F.sum("n").alias("n"),
        )
        self.store.commit(counts=counts, files=self.applied_files())

    def add_files(self, lines: DataFrame) -> int:
        """Merge counts from complete files and return the number of new files.

        ``lines`` has columns ``(file_name, line_text)``. Already processed files are skipped, so
        a failed batch is safe to retry.
        """
        input_files = count_by(lines, "file_name", name="n_lines")
        with scratch_scope(self.store.spark):
            new_files = LookupTable(
                self._not_applied(input_files), "file_name", weight="n_lines"
            )
            if new_files.n_rows:
                counts = author_word_counts(parse_quotes(new_files.join(lines, "semi")))
                saved_defaults = dict.fromkeys(
                    ("n_saved_lines", "n_saved"), F.lit(0).cast("long")
                )
                self.store.commit(
                    counts=counts.withColumns(saved_defaults), files=new_files.table
                )
        return new_files.n_rows

    def add_folder(self, input_dir: str, files_per_batch: int = 10_000) -> int:
        """Merge counts from the new files in ``input_dir`` and return the number of files added.

        Already processed files are not opened. Each batch is committed separately, so progress
        through a large backlog is preserved after a failure.
        """
        pending_files = self._not_applied(list_files(self.store.spark, input_dir))
        file_names = (row.file_name for row in pending_files.toLocalIterator())
        lines = read_lines(self.store.spark, input_dir)
        n_added = 0
        while batch := list(islice(file_names, files_per_batch)):
            n_added += self.add_files(lines.filter(F.col("file_name").isin(batch)))
        return n_added

    def counts(self) -> DataFrame:
        """Return ``(author, word, n_saved, n)``, with the initial and current counts."""
        return self.store.read("counts").drop("n_saved_lines")

    def applied_files(self) -> DataFrame:
        """Return ``(file_name, n_lines)`` for the files already included in the counts."""
        return self.store.read("files")

    def _not_applied(self, files: DataFrame) -> DataFrame:
        return files.join(self.applied_files(), "file_name", "anti")
