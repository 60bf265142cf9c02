"""Word counts partitioned by posting day, with a backfill for late-arriving quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.filesystem import escape_glob, require_disjoint_paths
from quotemill.functions.words import words
from quotemill.operators.joins import LookupTable, get_shuffle_partitions
from quotemill.operators.quotes import (
    select_as_quotes,
    deduplicate_records,
    word_occurrences,
)
from quotemill.workspace import run_concurrently

SCHEMA = "word STRING, n BIGINT, n_late BIGINT, posted_day DATE"


def is_late() -> Column:
    """Check whether a record was received more than 24 hours after posting; null if undated."""
    return F.col("received_at") > F.col("posted_at") + F.expr("INTERVAL 24 HOURS")


def posted_day() -> Column:
    """Return the date a record was posted, according to the sender's clock."""
    return F.to_date("posted_at").alias("posted_day")


def build_daily_counts(records: DataFrame, table_dir: str, undated_dir: str) -> None:
    """Write daily counts for on-time records, and quarantine undated records in ``undated_dir``."""
    spark = records.sparkSession
    require_disjoint_paths(spark, table_dir, undated_dir)
    undated = select_as_quotes(records).filter(F.col("posted_at").isNull()).distinct()
    run_concurrently(
        spark,
        lambda: _write_daily_partitions(
            _deduplicate_dated_quotes(records.filter(~is_late())), table_dir, "static"
        ),
        lambda: undated.write.parquet(undated_dir, mode="overwrite"),
    )


def backfill_daily_counts(records: DataFrame, table_dir: str) -> int:
    """Recompute partitions that are missing late-arriving words, and return how many were replaced.

    ``records`` must contain every record for the days it covers. Those days are recomputed from
    the records, so the backfill is idempotent and safe to retry after a failure.
    """
    quotes = _deduplicate_dated_quotes(records)
    late_by_day = quotes.filter("is_late").groupBy("posted_day")
    expected_totals = late_by_day.agg(
        F.sum(F.size(words("quote_text"))).alias("n_late")
    ).filter(F.col("n_late") > 0)
    stored_counts = read_daily_counts(records.sparkSession, table_dir).filter(
        F.col("n_late") > 0
    )
    stored_totals = stored_counts.groupBy("posted_day").agg(
        F.sum("n_late").alias("n_late")
    )
    mismatched_totals = expected_totals.join(
        stored_totals, ["posted_day", "n_late"], "anti"
    )
    stale_days = LookupTable(mismatched_totals, "posted_day", weight="n_late")
    if stale_days.n_rows:
        _write_daily_partitions(stale_days.join(quotes, "semi"), table_dir, "dynamic")
    return stale_days.n_rows


def read_daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read ``(posted_day, word, n, n_late)``; ``n_late`` is the late-arriving portion of ``n``."""
    table = spark.read.schema(SCHEMA).parquet(escape_glob(table_dir))
    return table.select("posted_day", "word", "n", "n_late")


def _deduplicate_dated_quotes(records: DataFrame) -> DataFrame:
    dated_quotes = select_as_quotes(records).filter(F.col("posted_at").isNotNull())
    return deduplicate_records(
        dated_quotes, posted_day(), is_late().alias("is_late"), "quote_text"
    )


def _write_daily_partitions(
    quotes: DataFrame, table_dir: str, overwrite_mode: str
) -> None:
    counts = (
        word_occurrences(quotes, "posted_day", "is_late")
        .groupBy("posted_day", "word")
        .agg(F.count("*").alias("n"), F.count_if("is_late").alias("n_late"))
    )
    # Range partitioning writes one file for a low-volume day and splits a large day across tasks.
    repartitioned = counts.repartitionByRange(
        get_shuffle_partitions(counts), "posted_day", "word"
    )
    writer = repartitioned.sortWithinPartitions("posted_day", "word").write.partitionBy(
        "posted_day"
    )
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(
        table_dir, mode="overwrite"
    )
