"""Basic count aggregations. Each shuffles partial sums once, so key skew adds no extra cost.

All except :func:`count_lines_range_partitioned` support both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import layouts
from quotemill.functions.words import words
from quotemill.operators.quotes import cluster_by_author, word_occurrences

# Lines are pre-aggregated in chunks of about this size before the shuffle.
_CHUNK_BYTES = 8 << 20


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Count the rows per key, returning ``(*keys, name)``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def sum_by(df: DataFrame, *keys: Column | str, of: str = "n") -> DataFrame:
    """Sum the column ``of`` per key, returning ``(*keys, n)``."""
    return df.groupBy(*keys).agg(F.sum(of).alias("n"))


def quote_counts(quotes: DataFrame) -> DataFrame:
    """Count quotes per author as ``(author, n)``, including duplicates and quotes without words."""
    return count_by(quotes, "author")


def word_counts(quotes: DataFrame, *by: str) -> DataFrame:
    """Count word occurrences, overall or grouped by ``by``, returning ``(*by, word, n)``."""
    return count_by(word_occurrences(quotes, *by), *by, "word")


def author_word_counts(quotes: DataFrame) -> DataFrame:
    """Count word occurrences per author, returning ``(author, word, n)``."""
    return word_counts(cluster_by_author(quotes), "author")


def count_author_words_and_quotes(quotes: DataFrame) -> DataFrame:
    """Count words and quotes in a single pass, returning ``(author, word, n, n_quotes)``.

    Each quote is counted on the row for its first word, or on a row with a null word if it has
    none. Summing ``n_quotes`` by author therefore matches :func:`quote_counts`.
    """
    occurrences = cluster_by_author(quotes).select(
        "author", F.posexplode_outer(words("quote_text")).alias("index", "word")
    )
    return occurrences.groupBy("author", "word").agg(
        F.count("word").alias("n"),
        F.count_if(F.zeroifnull("index") == 0).alias("n_quotes"),
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Count identical lines as ``(line_text, n)``, without parsing or validating them."""
    return count_by(lines, "line_text")


def count_lines_range_partitioned(lines: DataFrame) -> DataFrame:
    """Like :func:`count_lines`, but range-partitioned so that sorting needs no further shuffle.

    Lines are pre-aggregated per chunk, so a heavily repeated line cannot overload a single task.
    The partial counts are emitted in sorted order, since similar lines compress better together.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_arrays(batch["line_text"] for batch in batches):
            chunk_counts = pa.record_batch(
                chunk.value_counts().flatten(), ["line_text", "n"]
            )
            yield chunk_counts.sort_by("line_text")

    partial_df = lines.select("line_text").mapInArrow(
        count_batches, "line_text STRING, n BIGINT"
    )
    return sum_by(partial_df.repartitionByRange("line_text"), "line_text")


def _coalesce_arrays(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate arrays into chunks, flushing each once it reaches ``_CHUNK_BYTES``."""
    pending, n_bytes = [], 0
    for values in arrays:
        pending.append(values)
        n_bytes += values.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield pa.concat_arrays(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_arrays(pending)


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``author``, ``word`` and ``n``, dropping malformed count lines."""
    valid_df = lines.filter(layouts.is_saved_count_line("line_text"))
    return valid_df.select("*", *layouts.parse_count_line("line_text")).drop(
        "line_text"
    )
