"""Streaming jobs that process raw input lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.lines import OK
from quotemill.operators import counts
from quotemill.operators.joins import get_shuffle_partitions
from quotemill.operators.quotes import (
    parse_quotes,
    get_rejected_lines,
    word_occurrences,
)
from quotemill.sinks.store import Table, UpsertedTable
from quotemill.streaming.job import StreamJob

_PROVENANCE_SCHEMA = "line_id BIGINT, feed STRING, file_name STRING, byte_offset BIGINT, landed_at TIMESTAMP_NTZ"

# Finding each word's first line sorts all word occurrences in a task, and these are many times
# larger than the task's input text.
_SORTING_TASKS_PER_CORE = 8


class QuoteCountStream(StreamJob):
    """Count quotes per author. Each micro-batch upserts the authors whose count changed."""

    tables = {"counts": UpsertedTable("author STRING, n BIGINT", ("author",))}

    def transform(self, stream: DataFrame) -> DataFrame:
        return counts.quote_counts(parse_quotes(stream))


class WordCountStream(StreamJob):
    """Count words across all quotes. Each micro-batch upserts the words whose count changed."""

    tables = {"counts": UpsertedTable("word STRING, n BIGINT", ("word",))}

    def transform(self, stream: DataFrame) -> DataFrame:
        return counts.word_counts(parse_quotes(stream))


class NewWordStream(StreamJob):
    """Track the date and author of each word's first occurrence, by ``landed_at``, ``line_id``.

    An out-of-order line with an earlier ``landed_at`` updates the entry. Each micro-batch writes
    only the entries it inserted or updated, identified by the batch timestamp. Lines are
    repartitioned before tokenization so that no task holds the words of an entire file.
    """

    tables = {
        "register": UpsertedTable(
            "word STRING, first_day DATE, first_line_id BIGINT, first_author STRING",
            ("word",),
        )
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        batch_time = F.current_timestamp()
        line = F.struct(
            "landed_at", "line_id", "author", batch_time.alias("read_at")
        ).alias("line")
        n_cores = stream.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            _SORTING_TASKS_PER_CORE * n_cores, get_shuffle_partitions(stream)
        )
        quotes_df = parse_quotes(stream).repartition(
            n_partitions, "line_id", "quote_text"
        )
        occurrences_df = word_occurrences(quotes_df, line)
        first_seen_df = occurrences_df.groupBy("word").agg(F.min("line").alias("line"))
        return first_seen_df.filter(F.col("line.read_at") == batch_time).select(
            "word",
            F.to_date("line.landed_at").alias("first_day"),
            F.col("line.line_id").alias("first_line_id"),
            F.col("line.author").alias("first_author"),
        )


class IngestStream(StreamJob):
    """Append valid lines to ``quotes`` and rejected lines to ``quarantine`` in the same commit.

    For lines from plain text files, all provenance columns except ``file_name`` are null.
    """

    tables = {
        "quotes": Table(f"{_PROVENANCE_SCHEMA}, author STRING, quote_text STRING"),
        "quarantine": Table(f"{_PROVENANCE_SCHEMA}, line_text STRING, verdict STRING"),
    }
    output_mode = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.to(StructType.fromDDL(f"{_PROVENANCE_SCHEMA}, line_text STRING"))

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "quotes": parse_quotes(batch_df),
            "quarantine": get_rejected_lines(batch_df),
        }

    def summary(self) -> DataFrame:
        """Return ``(feed, verdict, n_lines, n_files)`` aggregated over both tables."""
        columns = ("feed", "verdict", "file_name")
        valid_df = (
            self.store.read("quotes").withColumn("verdict", F.lit(OK)).select(*columns)
        )
        file_counts_df = counts.count_by(
            valid_df.union(self.store.read("quarantine").select(*columns)), *columns
        )
        return file_counts_df.groupBy("feed", "verdict").agg(
            F.sum("n").alias("n_lines"), F.count("*").alias("n_files")
        )
