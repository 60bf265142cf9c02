"""Parse quotes from lines and tables, and tokenize them into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.lines import (
    extract_author,
    is_quote_line,
    extract_quote,
    classify_line,
)
from quotemill.functions.words import words


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``author`` and ``quote_text``, dropping invalid lines."""
    parsed_cols = {
        "author": extract_author("line_text"),
        "quote_text": extract_quote("line_text"),
    }
    return (
        lines.filter(is_quote_line("line_text"))
        .withColumns(parsed_cols)
        .drop("line_text")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_quotes` drops, with the reason added as ``verdict``."""
    return lines.filter(~is_quote_line("line_text")).withColumn(
        "verdict", classify_line("line_text")
    )


def select_as_quotes(
    df: DataFrame, author_col: str = "author", text_col: str = "quote_text"
) -> DataFrame:
    """Map any table with a key column and a text column to the quote schema.

    Rows with a null author are dropped. The line format's minimum length does not apply.
    """
    quotes = df.withColumns(
        {"author": df[author_col].cast("string"), "quote_text": df[text_col]}
    )
    return quotes.filter(F.col("author").isNotNull())


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``quote_id`` and ``columns`` once per quote from an at-least-once source.

    Redelivered records are identical, so map-side aggregation drops them before the shuffle.
    """
    return records.select("quote_id", *columns).distinct()


def cluster_by_author(quotes: DataFrame) -> DataFrame:
    """Sort quotes by author within each partition. Streaming DataFrames are returned unchanged.

    Partial counts are then written in runs of the same author, which makes their compressed
    shuffle output a third smaller.
    """
    return quotes if quotes.isStreaming else quotes.sortWithinPartitions("author")


def word_occurrences(quotes: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per word occurrence, with ``keep_cols`` and ``word``."""
    return quotes.select(*keep_cols, F.explode(words("quote_text")).alias("word"))


def with_optimizer_barrier(expr: Column) -> Column:
    """Keep an expensive expression from being inlined into later filters and re-evaluated.

    The value is wrapped in a generator, which blocks predicate pushdown.
    """
    return F.explode(F.array(expr))


def tokenize(df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    """Tokenize ``text_col`` into a ``words`` array, selected alongside ``keep_cols``."""
    return df.select(*keep_cols, with_optimizer_barrier(words(text_col)).alias("words"))


def words_in_context(quotes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``(*keep_cols, words, index, word)`` for each word occurrence.

    ``words`` holds all the quote's words and ``index`` is zero-based. Look up neighbours in
    ``words`` and drop it before any shuffle, which would copy the whole quote once per word.
    """
    tokenized = tokenize(quotes, "quote_text", *keep_cols)
    return tokenized.select("*", F.posexplode("words").alias("index", "word"))


def nearby_word_pairs(quotes: DataFrame, distance: int) -> DataFrame:
    """Count co-occurrences of two different words at most ``distance`` positions apart.

    Returns ``(word_a, word_b, n)``, where ``word_a`` sorts before ``word_b``.
    """
    next_words = F.slice("words", F.col("index") + 2, distance)
    pairs = words_in_context(quotes).select(
        "word", F.explode(next_words).alias("other")
    )
    return (
        pairs.filter(F.col("word") != F.col("other"))
        .groupBy(
            F.least("word", "other").alias("word_a"),
            F.greatest("word", "other").alias("word_b"),
        )
        .agg(F.count("*").alias("n"))
    )


def cooccurrence_totals(quotes: DataFrame, distance: int) -> DataFrame:
    """Return ``(word, n, margin)``: word counts and marginal totals of :func:`nearby_word_pairs`.

    Computing the totals directly from the text avoids materializing the much larger pair table.
    """
    offsets = [offset for offset in range(-distance, distance + 1) if offset]
    neighbours = (F.get("words", F.col("index") + offset) for offset in offsets)
    n_pairs = sum(
        F.when(neighbour != F.col("word"), 1).otherwise(0) for neighbour in neighbours
    )
    by_word = words_in_context(quotes).groupBy("word")
    return by_word.agg(F.count("*").alias("n"), F.sum(n_pairs).alias("margin"))
