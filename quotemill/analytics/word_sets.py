"""Frequent itemset mining over the words in each quote, using level-wise Apriori.

MLlib's FP-growth is not used because it cannot cap the itemset size: a single long, frequently
repeated quote would make it enumerate every subset of its words.

Word IDs are assigned in ascending frequency order, and an itemset is only extended with words
that have a higher ID. A frequent itemset nearly always ends in one of the most frequent words,
so few candidates remain, even for a very long quote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.words import distinct_words
from quotemill.operators.counts import count_by
from quotemill.operators.joins import LookupTable
from quotemill.workspace import materialize, materialize_with_totals


def frequent_word_sets(
    quotes: DataFrame, max_words: int = 4, one_in: int = 500, min_quotes: int = 10
) -> DataFrame:
    """Return the frequent itemsets of 2 to ``max_words`` words.

    An itemset is frequent if it occurs in at least ``min_quotes`` quotes and has a support of at
    least ``1 / one_in``. Quotes without words are ignored, and ``line_id`` must be unique.
    Candidates are generated only by extending a frequent itemset with a frequent word.
    """
    exploded_words = F.posexplode(distinct_words("quote_text")).alias("index", "word")
    quote_words = quotes.select("line_id", exploded_words)
    doc_frequencies, totals = materialize_with_totals(
        quote_words.groupBy("word").agg(
            F.count("*").alias("n_quotes"),
            F.count_if(F.col("index") == 0).alias("n_opened"),
        ),
        n_quotes=F.sum("n_opened"),
    )
    n_quotes = F.col("n_quotes")
    is_frequent = (n_quotes >= min_quotes) & (n_quotes * one_in >= totals["n_quotes"])
    sorted_words = doc_frequencies.filter(is_frequent).orderBy(n_quotes, "word")
    indexed_words = sorted_words.select(
        "word", F.monotonically_increasing_id().alias("id"), n_quotes.alias("n_holding")
    )
    frequent_words = LookupTable(indexed_words, "word", weight="n_holding")

    # One row per itemset and basket; ``basket`` holds the remaining words that can extend it.
    item_cols = ["id_1"]
    itemsets = _extend_itemsets(
        _build_baskets(quote_words, frequent_words), item_cols[-1]
    )
    levels = []
    for n_words in range(2, max_words + 1):
        item_cols.append(f"id_{n_words}")
        candidates = _extend_itemsets(itemsets, item_cols[-1])
        support = candidates.groupBy(*item_cols).agg(F.sum("weight").alias("n_quotes"))
        ids = F.array(*item_cols).alias("ids")
        level = LookupTable(
            support.filter(is_frequent).select(ids, n_quotes), "ids", weight="n_quotes"
        )
        levels.append(level.table)
        if level.n_rows <= n_words:
            break
        itemsets = level.join(candidates.select("*", ids), "semi").drop("ids")

    word_sets = _decode_itemsets(reduce(DataFrame.union, levels), frequent_words)
    return word_sets.withColumn("support", n_quotes / totals["n_quotes"])


def _build_baskets(quote_words: DataFrame, frequent_words: LookupTable) -> DataFrame:
    """Collect each quote's frequent word IDs, merging duplicate baskets into one weighted row."""
    by_quote = frequent_words.join(quote_words).groupBy("line_id")
    baskets = by_quote.agg(F.sort_array(F.collect_list("id")).alias("basket"))
    return materialize(
        count_by(baskets.filter(F.size("basket") > 1), "basket", name="weight")
    )


def _extend_itemsets(itemsets: DataFrame, item_col: str) -> DataFrame:
    """Explode ``basket`` into ``item_col``, keeping only the subsequent items in ``basket``."""
    exploded = itemsets.select("*", F.posexplode("basket").alias("index", item_col))
    remaining_items = F.slice("basket", F.col("index") + 2, F.size("basket"))
    return exploded.withColumn("basket", remaining_items).drop("index")


def _decode_itemsets(itemsets: DataFrame, frequent_words: LookupTable) -> DataFrame:
    """Convert ``(ids, n_quotes)`` rows to ``(word_set, n_words, n_quotes)``."""
    itemset_words = frequent_words.keyed_by("id").join(
        itemsets.withColumn("id", F.explode("ids"))
    )
    word_set = F.array_join(F.sort_array(F.collect_list("word")), " ")
    return (
        itemset_words.groupBy("ids", "n_quotes")
        .agg(word_set.alias("word_set"))
        .select("word_set", F.size("ids").alias("n_words"), "n_quotes")
    )
