"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.filesystem import escape_glob
from quotemill.functions.words import words
from quotemill.operators.quotes import cluster_by_author, word_occurrences

# HyperLogLog with 2^14 registers: 16 KiB at most, and a standard error of 0.8%.
HLL_PRECISION = 14

# The error of a frequent-items sketch that tracks m items is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5

# Roughly the square root of a very large job's input split count, to balance the two merge stages.
_MERGE_GROUPS = 1000

SUMMARY_SCHEMA = "landed_day DATE, n_quotes BIGINT, words BINARY, authors BINARY"


def author_vocabulary(quotes: DataFrame) -> DataFrame:
    """Return each author's exact ``n_words`` and approximate distinct word count."""
    distinct_estimate = F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_PRECISION))
    return (
        word_occurrences(cluster_by_author(quotes), "author")
        .groupBy("author")
        .agg(
            F.count("*").alias("n_words"),
            F.least(distinct_estimate, F.count("*")).alias("distinct_estimate"),
        )
    )


def frequent_words(
    quotes: DataFrame, min_share: float = 1e-3, max_error: float = 1e-4
) -> DataFrame:
    """Find all words that make up at least ``min_share`` of the text with a frequent-items sketch.

    Estimates are off by at most ``max_error * n_total``, so no word with a share below
    ``min_share - 2 * max_error`` is reported. Sketches are merged in two stages so that no single
    task merges the sketches of all input splits.
    """
    max_tracked = F.lit(ceil(_FREQUENT_ITEMS_ERROR / max_error))
    max_reported = F.lit(ceil(1 / (min_share - 2 * max_error)))
    partial_sketches = (
        word_occurrences(quotes)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("n_total"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), max_reported)
    estimates = merged.select(F.inline(top_k).alias("word", "n_estimate"), "n_total")
    return estimates.filter(
        F.col("n_estimate") >= (min_share - max_error) * F.col("n_total")
    )


def quote_length_quantiles(
    quotes: DataFrame,
    group_col: str = "feed",
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of words per quote by ``group_col``, to ``1 / accuracy`` rank error."""
    length_estimates = F.percentile_approx(
        F.size(words("quote_text")), [pct / 100 for pct in percentiles], accuracy
    )
    per_group = quotes.groupBy(group_col).agg(
        F.lit([*percentiles]).alias("pct"),
        F.count("*").alias("n_quotes"),
        length_estimates.alias("length_estimate"),
    )
    exploded = per_group.select(
        group_col, "n_quotes", F.inline(F.arrays_zip("pct", "length_estimate"))
    )
    return exploded.select(group_col, "pct", "n_quotes", "length_estimate")


def write_daily_summaries(
    quotes: DataFrame, summary_dir: str, mode: str = "overwrite"
) -> None:
    """Write the quote count and HLL sketches of words and authors for each day of ``landed_at``.

    Use ``mode="append"`` to add new quotes incrementally without rereading old ones.
    """
    occurrences = quotes.select(
        F.to_date("landed_at").alias("landed_day"),
        "author",
        F.posexplode_outer(words("quote_text")).alias("index", "word"),
    )
    is_first = F.zeroifnull("index") == 0
    summaries = occurrences.groupBy("landed_day").agg(
        F.count_if(is_first).alias("n_quotes"),
        F.hll_sketch_agg("word", HLL_PRECISION).alias("words"),
        F.hll_sketch_agg(F.when(is_first, F.col("author")), HLL_PRECISION).alias(
            "authors"
        ),
    )
    summaries.write.parquet(summary_dir, mode=mode)


def rolling_vocabulary(
    spark: SparkSession, summary_dir: str, window_days: int = 30
) -> DataFrame:
    """Count quotes and estimate distinct words and authors in a trailing window per summary day."""
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(escape_glob(summary_dir))
    windowed = summaries.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return (
        windowed.groupBy(F.date_add("landed_day", "age").alias("landed_day"))
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            F.hll_sketch_estimate(F.hll_union_agg("words")).alias("words_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_estimate"),
            F.min("age").alias("age"),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )
