"""Authorship attribution for quotes using multinomial naive Bayes."""

from __future__ import annotations

import json
import logging
from math import log

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotemill import filesystem
from quotemill.functions.words import has_word
from quotemill.operators.counts import count_by, quote_counts
from quotemill.operators.joins import LookupTable, get_shuffle_partitions
from quotemill.operators.quotes import word_occurrences
from quotemill.workspace import materialize, materialize_with_totals

logger = logging.getLogger(__name__)

# Sentinel candidate index, appended to a word's posting list to count it as in-vocabulary.
_KNOWN = -1

# Number of posting lists to broadcast: at most 32 MiB, with 500 candidates in each.
_N_COMMON_WORDS = 2048

SUMMARY_FILE = "_SUMMARY.json"


class AuthorModel:
    """Naive Bayes classifier over the authors with at least ``1 / one_in`` of the given quotes.

    Quotes without words are ignored. There are at most ``one_in`` candidates, so per-candidate
    statistics are kept on the driver; per-word statistics stay distributed. With add-one smoothing,

        score = ln(prior) - known words * ln(candidate's words + vocabulary) + sum of ln(n + 1),

    where the sum only has terms for words that the candidate has used.
    """

    def __init__(self, quotes: DataFrame, one_in: int = 500):
        quotes = quotes.select("author", "quote_text")
        author_counts, totals = materialize_with_totals(
            quote_counts(quotes.filter(has_word("quote_text"))), n=F.sum("n")
        )
        candidate_rows = sorted(
            author_counts.filter(F.col("n") * one_in >= totals["n"]).collect()
        )
        self.candidates = [row.author for row in candidate_rows]
        n_quotes = sum(row.n for row in candidate_rows)
        self._log_priors = [log(row.n / n_quotes) for row in candidate_rows]

        label = (F.array_position(self._names(), F.col("author")) - 1).cast("int")
        training = quotes.filter(F.col("author").isin(self.candidates)).withColumn(
            "number", label
        )
        counts = count_by(word_occurrences(training, "number"), "word", "number")
        postings = counts.groupBy("word").agg(
            F.collect_list(F.struct("number", "n")).alias("users"),
            F.sum("n").alias("n_uses"),
        )
        self._habits = LookupTable(postings, "word", weight="n_uses")
        sizes = (
            self._habits.table.select(F.inline("users"))
            .groupBy("number")
            .agg(F.sum("n"))
        )
        self._word_costs = [
            log(n + self._habits.n_rows) for _, n in sorted(sizes.collect())
        ]

    def predict(self, quotes: DataFrame, *key: str) -> DataFrame:
        """Return ``(*key, predicted_author, score)`` for each quote with at least one word.

        ``key`` must uniquely identify a quote. Ties go to the name that sorts first. If there are
        no candidates, both result columns are null.
        """
        occurrences = self._uses_by_quote(word_occurrences(quotes, *key), key)
        sentinel = F.struct(
            F.lit(_KNOWN).alias("number"), F.lit(0).cast("long").alias("n")
        )
        postings = occurrences.select(
            *key, F.inline_outer(F.array_append("users", sentinel))
        )
        is_sentinel = F.col("number") == _KNOWN
        gains = postings.groupBy(*key, "number").agg(
            F.sum(F.when(is_sentinel, 1).otherwise(F.ln(F.col("n") + 1))).alias("gain")
        )
        per_quote = gains.groupBy(*key).agg(
            F.sum(F.when(is_sentinel, F.col("gain")).otherwise(0)).alias("n_known"),
            F.collect_list(F.when(~is_sentinel, F.struct("number", "gain"))).alias(
                "gains"
            ),
        )
        return per_quote.withColumn(
            "best", self._best(F.col("gains"), F.col("n_known"))
        ).select(
            *key,
            self._names()[F.col("best.number")].alias("predicted_author"),
            "best.score",
        )

    def _uses_by_quote(self, occurrences: DataFrame, key: tuple[str, ...]) -> DataFrame:
        """Join occurrences to their posting lists (``users``) and partition them by quote.

        Per-quote aggregations then need no further shuffle. Most occurrences are of common words,
        which have long posting lists. Those lists are broadcast and joined after the shuffle, so
        only one small row per occurrence is shuffled at any scale.
        """
        cost_desc = (F.col("n_uses") * F.size("users")).desc()
        common = materialize(
            self._habits.table.orderBy(cost_desc, "word").limit(_N_COMMON_WORDS)
        )
        common_words = F.broadcast(common.select("word"))
        rare_df = self._habits.join(
            occurrences.join(common_words, "word", "anti"), "left"
        )
        common_df = occurrences.join(common_words, "word", "semi")
        df = rare_df.unionByName(common_df, allowMissingColumns=True)
        postings = F.broadcast(
            common.select("word", F.col("users").alias("common_users"))
        )
        by_quote = df.repartition(get_shuffle_partitions(df), *key).join(
            postings, "word", "left"
        )
        return by_quote.withColumn("users", F.coalesce("users", "common_users"))

    def _best(self, gains: Column, n_known: Column) -> Column:
        """Return the highest-scoring candidate as a struct.

        Every candidate is also scored with zero gain, since one can win on the prior alone.
        """
        priors, costs = (
            F.lit(values).cast("array<double>")
            for values in (self._log_priors, self._word_costs)
        )

        def score_candidate(label: Column, gain: Column | float) -> Column:
            score = priors[label] - n_known * costs[label] + gain
            return F.struct(
                (-F.rint(score * 1e9)).alias("order"),
                label.alias("number"),
                score.alias("score"),
            )

        with_gain = F.transform(
            gains, lambda x: score_candidate(x["number"], x["gain"])
        )
        without_gain = F.transform(priors, lambda _, label: score_candidate(label, 0.0))
        return F.array_min(F.concat(with_gain, without_gain))

    def _names(self) -> Column:
        return F.lit(self.candidates).cast("array<string>")


def attribute_unsigned(quotes: DataFrame) -> DataFrame:
    """Train on the quotes with an author and predict one for each ``quote_id`` without."""
    has_author = F.col("author").isNotNull()
    return AuthorModel(quotes.filter(has_author)).predict(
        quotes.filter(~has_author), "quote_id"
    )


def write_holdout_report(quotes: DataFrame, report_dir: str, one_in: int = 5) -> str:
    """Evaluate the model on a holdout set: the lines whose id is divisible by ``one_in``.

    Only held-out lines by a candidate author are scored. Writes ``(line_id, author,
    predicted_author, is_correct)`` to the new directory ``report_dir``, along with a JSON summary
    that includes the accuracy (``share_correct``). Returns the summary.
    """
    is_holdout = F.col("line_id") % one_in == 0
    model = AuthorModel(quotes.filter(~is_holdout))
    test_df = quotes.filter(is_holdout & F.col("author").isin(model.candidates))
    is_correct = F.col("author") == F.col("predicted_author")
    metrics = Observation()
    predictions = model.predict(test_df, "line_id", "author").observe(
        metrics,
        F.count("*").alias("n_predictions"),
        F.avg(is_correct.cast("double")).alias("share_correct"),
    )
    report_df = predictions.drop("score").withColumn("is_correct", is_correct)
    report_df.write.parquet(report_dir)
    summary = json.dumps({"n_candidates": len(model.candidates), **metrics.get})
    filesystem.write_marker(
        quotes.sparkSession, f"{report_dir}/{SUMMARY_FILE}", summary
    )
    logger.info("held-out attribution: %s", summary)
    return summary


def read_holdout_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the stored predictions, attaching the summary as ``is_correct`` column metadata."""
    summary = json.loads(filesystem.read_marker(spark, f"{report_dir}/{SUMMARY_FILE}"))
    return spark.read.parquet(filesystem.escape_glob(report_dir)).withMetadata(
        "is_correct", summary
    )
