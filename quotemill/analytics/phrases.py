"""N-gram counts, word co-occurrence and centrality in the co-occurrence graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.counts import count_by
from quotemill.operators.graph import pagerank
from quotemill.operators.joins import LookupTable
from quotemill.operators.quotes import (
    cluster_by_author,
    nearby_word_pairs,
    cooccurrence_totals,
    words_in_context,
)
from quotemill.operators.sizing import SizedQuotes


def recurring_phrases(
    quotes: DataFrame, lengths: tuple[int, ...] = (2, 3), min_count: int = 2
) -> DataFrame:
    """Return the n-grams that occur at least ``min_count`` times, with their author counts."""
    sized_quotes = SizedQuotes(quotes)
    partial_counts = (
        _count_phrases_per_author(part, lengths)
        for part in sized_quotes.dealt_by_author()
    )
    return sized_quotes.compute(
        reduce(lambda left, right: left.union(right), partial_counts)
        .groupBy("phrase", "n_words")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_authors"))
        .filter(F.col("n") >= min_count)
    )


def _count_phrases_per_author(quotes: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    occurrences = words_in_context(cluster_by_author(quotes), "author")
    candidates = occurrences.withColumn("n_words", F.explode(F.lit([*lengths])))
    phrase = F.array_join(F.slice("words", F.col("index") + 1, F.col("n_words")), " ")
    return count_by(
        candidates.filter(F.col("index") + F.col("n_words") <= F.size("words")),
        phrase.alias("phrase"),
        "n_words",
        "author",
    )


def word_cooccurrence(
    quotes: DataFrame, distance: int = 4, min_count: int = 5
) -> DataFrame:
    """Return word pairs that co-occur within ``distance`` positions, with their ``lift``."""
    marginals = LookupTable(
        cooccurrence_totals(quotes, distance).drop("n"),
        "word",
        weight="margin",
        both_ways=F.sum("margin").cast("double"),
    )
    sized_quotes = SizedQuotes(quotes)
    pairs = sized_quotes.compute(
        nearby_word_pairs(sized_quotes.dealt(), distance).filter(
            F.col("n") >= min_count
        )
    )
    pairs = marginals.join_stored(
        marginals.join_stored(pairs, suffix="_a"), suffix="_b"
    )
    marginal_product = F.col("margin_a").cast("double") * F.col("margin_b")
    lift = F.col("n") * marginals.totals["both_ways"] / marginal_product
    return pairs.select("word_a", "word_b", "n", lift.alias("lift"))


def word_centrality(
    quotes: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank over the graph of adjacent words (TextRank)."""
    ranked = pagerank(
        nearby_word_pairs(quotes, 1).toDF("a", "b", "weight"), iterations, damping
    )
    return ranked.withColumnRenamed("node", "word")
