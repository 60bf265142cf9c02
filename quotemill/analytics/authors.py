"""Per-author quote and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.counts import count_author_words_and_quotes, count_by
from quotemill.operators.joins import LookupTable
from quotemill.operators.quotes import tokenize
from quotemill.operators.ranking import by_score, running_totals, top_per_group
from quotemill.operators.vectors import with_word_spread
from quotemill.workspace import materialize


def top_author(count_col: str = "n") -> Column:
    """Aggregate to the author with the highest ``count_col``, breaking ties by ascending name."""
    return F.min(F.struct(-F.col(count_col), "author"))["author"]


def top_words_per_author(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each author's ``k`` most frequent words and their share of the author's word count."""
    top_k = top_per_group(counts, "author", [F.desc("n"), "word"], k, "word_rank")
    totals = counts.groupBy("author").agg(F.sum("n").alias("n_words"))
    return top_k.join(totals, "author").select(
        "author",
        "word",
        "word_rank",
        "n",
        (F.col("n") / F.col("n_words")).alias("word_share"),
    )


def signature_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each author's top ``k`` words by TF-IDF, treating each author as a document."""
    with_doc_freq, total_authors = with_word_spread(counts)
    scored = with_doc_freq.withColumn(
        "score", F.col("n") * F.ln(total_authors / F.col("n_authors"))
    )
    ranked = top_per_group(
        scored, "author", [by_score("score"), "word"], k, "word_rank"
    )
    return ranked.select("author", "word", "word_rank", "n", "n_authors", "score")


def author_summary(quotes: DataFrame) -> DataFrame:
    """Summarize each author's quote count and rank, word count, vocabulary and exclusive words."""
    counts = materialize(count_author_words_and_quotes(quotes))
    n_wordless = F.when(F.col("word").isNull(), F.col("n_quotes")).otherwise(0)
    authors = materialize(
        counts.groupBy("author").agg(
            F.sum("n_quotes").alias("n_quotes"),
            F.sum(n_wordless).alias("n_wordless"),
            F.sum("n").alias("n_words"),
            F.count("word").alias("n_distinct"),
            F.count_if(F.col("n") == 1).alias("n_once"),
            F.sum(F.col("n") * F.length("word")).alias("n_letters"),
        )
    )
    by_word = counts.filter(F.col("word").isNotNull()).groupBy("word")
    word_authors = by_word.agg(
        F.count("*").alias("n_authors"), F.min("author").alias("author")
    )
    exclusive_counts = count_by(
        word_authors.filter(F.col("n_authors") == 1), "author", name="n_exclusive"
    )
    return (
        _quote_ranks(authors)
        .join(authors)
        .join(exclusive_counts, "author", "left")
        .select(
            "author",
            "n_quotes",
            "quote_rank",
            "n_wordless",
            "n_words",
            "n_distinct",
            "n_once",
            F.zeroifnull("n_exclusive").alias("n_exclusive"),
            F.try_divide("n_letters", "n_words").alias("mean_word_length"),
        )
    )


def _quote_ranks(authors: DataFrame) -> LookupTable:
    """Map each quote count to its rank, with ties sharing one. Only distinct counts are sorted."""
    tie_counts = count_by(authors, "n_quotes", name="n_tied")
    ranked = running_totals(tie_counts, [F.desc("n_quotes")], n_so_far=F.col("n_tied"))
    rank = F.col("n_so_far") - F.col("n_tied") + 1
    return LookupTable(
        ranked.withColumn("quote_rank", rank), "n_quotes", weight="n_tied"
    )


def compare_profiles(current: DataFrame, saved: DataFrame) -> DataFrame:
    """Count each author's distinct words in both inputs, only ``current`` and only ``saved``.

    Both inputs need ``author`` and ``word`` columns. ``overlap`` is the Jaccard similarity.
    """
    combined = current.select("author", "word", F.lit(True).alias("is_current")).union(
        saved.select("author", "word", F.lit(False))
    )
    usage_flags = combined.groupBy("author", "word").agg(
        F.bool_or("is_current").alias("is_used"),
        F.bool_or(~F.col("is_current")).alias("was_used"),
    )
    n_shared = F.count_if(F.col("is_used") & F.col("was_used"))
    return usage_flags.groupBy("author").agg(
        n_shared.alias("n_kept"),
        F.count_if(~F.col("was_used")).alias("n_new"),
        F.count_if(~F.col("is_used")).alias("n_gone"),
        (n_shared / F.count("*")).alias("overlap"),
    )


def disputed_quotes(quotes: DataFrame, min_words: int = 3) -> DataFrame:
    """Find quotes attributed to more than one author, matching on their normalized words."""
    tokenized = tokenize(quotes, "quote_text", "author")
    attributions = count_by(
        tokenized.filter(F.size("words") >= min_words),
        F.array_join("words", " ").alias("wording"),
        "author",
    )
    return (
        attributions.groupBy("wording")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count("*").alias("n_authors"),
            top_author().alias("main_author"),
            F.max("n").alias("n_main"),
        )
        .filter(F.col("n_authors") > 1)
    )
