"""Bound partition sizes, so that larger inputs need more tasks rather than more memory."""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.session import overridden
from quotemill.workspace import materialize

TASK_TEXT_SETTING = "spark.quotemill.taskTextBytes"

# Counting phrases or word pairs takes about 30 bytes of memory per byte of text.
_DEFAULT_TASK_TEXT_BYTES = 16 << 20

# A task that fully aggregates its authors' counts holds this many tables, so it gets less text.
_TABLES_PER_TASK = 3

# Authors with up to this fraction of the per-task text limit stay in a single partition.
_MAX_UNSPLIT_AUTHOR_SHARE = 1 / 8


def scoped_parallelism(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily raise scan and shuffle parallelism to at least what ``n_bytes`` of text needs."""
    min_partitions = ceil(n_bytes / _get_task_text_bytes(spark))
    cores = str(spark.sparkContext.defaultParallelism)
    scan_key = "spark.sql.files.minPartitionNum"
    shuffle_key = "spark.sql.shuffle.partitions"
    current = {
        scan_key: spark.conf.get(scan_key, cores),
        shuffle_key: spark.conf.get(shuffle_key),
    }
    overrides = {
        name: str(min_partitions)
        for name, n in current.items()
        if int(n) < min_partitions
    }
    # Adaptive query execution would otherwise coalesce the partitions into larger tasks again.
    aqe_overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            _get_task_text_bytes(spark)
        )
    }
    return overridden(spark, overrides | aqe_overrides)


class SizedQuotes:
    """Quotes sized in a single scan and repartitioned only if a partition has too much text."""

    def __init__(self, quotes: DataFrame):
        partition_sizes = quotes.groupBy(F.spark_partition_id()).agg(_sum_text_bytes())
        total_bytes, max_bytes = partition_sizes.agg(
            F.sum("n_bytes"), F.max("n_bytes")
        ).first()
        spark = quotes.sparkSession
        self._quotes = quotes
        self._n_bytes = total_bytes or 0
        self._limit = _get_task_text_bytes(spark)
        self._fits = (max_bytes or 0) <= self._limit
        cores = spark.sparkContext.defaultParallelism
        self._n_tasks = max(ceil(self._n_bytes / self._limit), cores)

    def dealt(self) -> DataFrame:
        """Return the quotes in partitions of bounded size."""
        return self._quotes if self._fits else self._quotes.repartition(self._n_tasks)

    def dealt_by_author(self) -> list[DataFrame]:
        """Split the quotes into DataFrames with disjoint authors and partitions of bounded size.

        If a shuffle is needed, quotes are partitioned by author, so per-author counts need no
        further shuffle. Skewed authors, at most a few per task, are spread round-robin instead.
        """
        if self._fits:
            return [self._quotes]
        author_sizes = self._quotes.groupBy(F.col("author").alias("_prolific")).agg(
            _sum_text_bytes()
        )
        is_skewed = F.col("n_bytes") > self._limit * _MAX_UNSPLIT_AUTHOR_SHARE
        skewed_authors = F.broadcast(
            materialize(author_sizes.filter(is_skewed).select("_prolific"))
        )
        same_author = F.col("author").eqNullSafe(F.col("_prolific"))
        regular_df, skewed_df = (
            self._quotes.join(skewed_authors, same_author, how)
            for how in ("anti", "semi")
        )
        return [
            regular_df.repartition(self._n_tasks * _TABLES_PER_TASK, "author"),
            skewed_df.repartition(self._n_tasks),
        ]

    def sized_tasks(self) -> AbstractContextManager[None]:
        """Return a :func:`scoped_parallelism` context for the text size of these quotes."""
        return scoped_parallelism(self._quotes.sparkSession, self._n_bytes)

    def compute(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from the quotes, with parallelism sized to their text."""
        with scoped_parallelism(df.sparkSession, self._n_bytes):
            return materialize(df)


def _get_task_text_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_TEXT_SETTING, str(_DEFAULT_TASK_TEXT_BYTES)))


def _sum_text_bytes() -> Column:
    return F.sum(F.octet_length("quote_text")).alias("n_bytes")
