"""Corpus-level vocabulary statistics: top words, cumulative coverage and trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.words import distinct_words
from quotemill.operators.counts import count_by, word_counts
from quotemill.operators.ranking import running_totals, top_per_group, top_rows
from quotemill.workspace import materialize, materialize_with_totals


def top_words(quotes: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words with their quote and author counts.

    A second pass aggregates only those words, which avoids shuffling all author-word pairs.
    """
    top_k = word_counts(quotes).orderBy(F.desc("n"), "word").limit(k)
    quote_words = quotes.select(
        "author", F.explode(distinct_words("quote_text")).alias("word")
    )
    matched = quote_words.join(F.broadcast(top_k), "word")
    totals = (
        count_by(matched, "word", "n", "author", name="n_quotes")
        .groupBy("word", "n")
        .agg(F.sum("n_quotes").alias("n_quotes"), F.count("*").alias("n_authors"))
    )
    ranked = top_rows(totals, "n", "word", k, "word_rank")
    return ranked.select("word", "word_rank", "n", "n_quotes", "n_authors")


def cumulative_word_coverage(frequencies: DataFrame) -> DataFrame:
    """Rank ``(word, n)`` rows by frequency and add their cumulative share of the text."""
    frequencies, totals = materialize_with_totals(frequencies, n=F.sum("n"))
    ranked = running_totals(
        frequencies, [F.desc("n"), "word"], word_rank=F.lit(1), cumulative_n=F.col("n")
    )
    return ranked.withColumn("coverage", F.col("cumulative_n") / totals["n"])


def top_authors_per_word(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` authors for each word, with the word's totals across all authors."""
    top_k = top_per_group(counts, "word", [F.desc("n"), "author"], k, "author_rank")
    totals = counts.groupBy("word").agg(
        F.count("*").alias("n_authors"), F.sum("n").alias("word_total")
    )
    return top_k.select("word", "author", "author_rank", "n").join(totals, "word")


def compare_word_shares(current: DataFrame, saved: DataFrame) -> DataFrame:
    """Compare each word's share in two tables with the columns ``word`` and ``n``.

    Add-one smoothing keeps the ratio finite for words that appear in only one table.
    """
    zero = F.lit(0)
    combined = current.select(
        "word", F.col("n").alias("n_now"), zero.alias("n_saved")
    ).union(saved.select("word", zero, "n"))
    per_word, totals = materialize_with_totals(
        combined.groupBy("word").agg(
            F.sum("n_now").alias("n_now"), F.sum("n_saved").alias("n_saved")
        ),
        n_now=F.sum(F.col("n_now") + 1),
        n_saved=F.sum(F.col("n_saved") + 1),
    )
    current_share, saved_share = (
        (F.col(name) + 1) / totals[name] for name in ("n_now", "n_saved")
    )
    return per_word.withColumn("share_ratio", current_share / saved_share)


def vocabulary_growth(quotes: DataFrame) -> DataFrame:
    """Count word occurrences and new words per day of ``landed_at``, with running totals.

    The trend shows how the reports, profiles and streaming state grow with the input.
    """
    daily_counts = materialize(
        word_counts(
            quotes.withColumn("landed_day", F.to_date("landed_at")), "landed_day"
        )
    )
    first_seen = daily_counts.groupBy("word").agg(
        F.min("landed_day").alias("landed_day")
    )
    daily_totals = (
        daily_counts.groupBy("landed_day")
        .agg(F.sum("n").alias("n_words"))
        .join(count_by(first_seen, "landed_day", name="n_new"), "landed_day", "left")
        .fillna({"n_new": 0})
    )
    return running_totals(
        daily_totals,
        ["landed_day"],
        words_so_far=F.col("n_words"),
        vocabulary_size=F.col("n_new"),
    )


def weekly_rising_words(quotes: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` words by week-over-week growth for each week of ``posted_at``.

    Weeks start on Monday. A week is omitted if the previous week has no words to compare with.
    """
    dated = quotes.filter(F.col("posted_at").isNotNull()).withColumn(
        "week_start", F.trunc(F.to_date("posted_at"), "week")
    )
    word_window = Window.partitionBy("word").orderBy("week_start")
    was_used_last_week = F.lag("week_start").over(word_window) == F.date_sub(
        "week_start", 7
    )
    weekly_growth = (
        word_counts(dated, "week_start")
        .withColumn(
            "n_before",
            F.when(was_used_last_week, F.lag("n").over(word_window)).otherwise(0),
        )
        .withColumn("growth", (F.col("n") + 1) / (F.col("n_before") + 1))
    )
    order = [F.desc("growth"), F.desc("n"), "word"]
    top_k = materialize(
        top_per_group(weekly_growth, "week_start", order, k, "word_rank")
    )
    following_weeks = top_k.select(F.date_add("week_start", 7).alias("week_start"))
    return top_k.join(following_weeks, "week_start", "semi").select(
        "week_start", "word", "word_rank", "n", "n_before", "growth"
    )
