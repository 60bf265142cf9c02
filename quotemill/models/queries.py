"""Queries that train and apply the models on the tables in ``data_dir``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import attribution, clusters, similarity
from quotemill.operators.counts import author_word_counts
from quotemill.operators.quotes import deduplicate_records
from quotemill.operators.sizing import SizedQuotes
from quotemill.sources.tables import read_quotes, read_table
from quotemill.workspace import materialize, scratch_path


def attribute_unsigned_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an author for each unsigned quote in ``quote_records``.

    The candidates are the frequent authors, and the model is trained on their signed quotes.
    Returns ``(quote_id, predicted_author, score)``.
    """
    records = read_table(spark, data_dir, "quote_records")
    quotes = materialize(deduplicate_records(records, "author", "quote_text"))
    return attribution.attribute_unsigned(quotes)


def author_attribution_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate author attribution on a holdout set.

    Holds out every fifth line and trains on the rest. Returns ``(line_id, author, predicted_author,
    is_correct)``. Accuracy (``share_correct``) is logged and stored in the last column's metadata.
    """
    report_dir = scratch_path(spark, "holdout")
    attribution.write_holdout_report(read_quotes(spark, data_dir), report_dir)
    return attribution.read_holdout_report(spark, report_dir)


def similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbours for each author by vocabulary similarity.

    Useful for recommending further reading or detecting pen names. Returns ``(author, neighbour,
    neighbour_rank, cosine)``.
    """
    sized_quotes = SizedQuotes(read_quotes(spark, data_dir))
    counts = reduce(
        DataFrame.union, map(author_word_counts, sized_quotes.dealt_by_author())
    )
    with sized_quotes.sized_tasks():
        return similarity.similar_authors(counts)


def author_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the authors into twenty clusters by vocabulary, as an overview of the collection.

    Returns ``(author, cluster_no, sq_distance)``. A small distance indicates a typical member.
    """
    return clusters.cluster_authors(author_word_counts(read_quotes(spark, data_dir)))
