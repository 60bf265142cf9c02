"""Write all five text reports in one run and reconcile their totals."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.filesystem import require_disjoint_paths
from quotemill.operators.counts import count_author_words_and_quotes, sum_by
from quotemill.plans import reports
from quotemill.sources import reports as written
from quotemill.sources.text import read_quote_folder_compacted
from quotemill.workspace import materialize, run_concurrently

OUTPUTS = (
    "quote_counts",
    "word_counts",
    "author_words",
    "author_word_counts",
    "profiles",
)


class TotalsMismatchError(RuntimeError):
    """Raised when the reports disagree on the total number of word occurrences."""


def all_reports_job(
    spark: SparkSession, input_dir: str, output_root: str, *, single_file: bool = False
) -> DataFrame:
    """Write every report into its own subfolder of ``output_root`` and reconcile them.

    Four of the reports share one aggregation. The word occurrences report is derived directly
    from the input, which makes it an independent check.
    """
    require_disjoint_paths(
        spark, input_dir, *(f"{output_root}/{name}" for name in OUTPUTS)
    )
    quotes = read_quote_folder_compacted(spark, input_dir)
    counts = materialize(count_author_words_and_quotes(quotes))
    author_word_counts = counts.filter(F.col("word").isNotNull())
    writers = {
        "quote_counts": partial(
            reports.write_totals, sum_by(counts, "author", of="n_quotes")
        ),
        "word_counts": partial(
            reports.write_totals, sum_by(author_word_counts, "word")
        ),
        "author_words": partial(reports.write_author_words, quotes),
        "author_word_counts": partial(
            reports.write_author_word_counts, author_word_counts
        ),
        "profiles": partial(reports.write_profiles, author_word_counts),
    }
    writes = (
        partial(write, f"{output_root}/{name}", single_file=single_file)
        for name, write in writers.items()
    )
    run_concurrently(spark, *writes)
    return reconcile_reports(spark, output_root)


def reconcile_reports(spark: SparkSession, output_root: str) -> DataFrame:
    """Return ``(output_name, n_lines, total)`` for each of the five written reports.

    Four of them count the same word occurrences. Raises :class:`TotalsMismatchError` if their
    totals differ.
    """
    readers = {
        "quote_counts": (written.read_quote_counts, F.col("n")),
        "word_counts": (written.read_word_counts, F.col("n")),
        "author_words": (written.read_author_words, F.lit(1)),
        "author_word_counts": (written.read_author_word_counts, F.col("n")),
        "profiles": (written.read_profiles, F.col("n_words")),
    }
    metric_dfs = [
        read(spark, f"{output_root}/{name}").agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("n_lines"),
            F.coalesce(F.sum(count_expr), F.lit(0)).alias("total"),
        )
        for name, (read, count_expr) in readers.items()
    ]
    metrics = reduce(DataFrame.union, metric_dfs).toArrow()
    totals = {row["output_name"]: row["total"] for row in metrics.to_pylist()}
    del totals["quote_counts"]
    if len(set(totals.values())) > 1:
        raise TotalsMismatchError(f"word totals differ under {output_root}: {totals}")
    return spark.createDataFrame(metrics)
