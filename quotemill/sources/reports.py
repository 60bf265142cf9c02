"""Readers that parse generated text reports into typed rows.

Every reader keeps the raw ``report_line``, unless it explodes a line into multiple rows. With
``numbered`` it adds ``line_no``: the 1-based line number across the report's files in name order.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.filesystem import escape_glob
from quotemill.functions import layouts
from quotemill.functions.lines import TAB, substring_after_last
from quotemill.sources.text import read_partitioned_lines

_LINE_COLUMN = "report_line"


def read_report(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Read the raw lines of a report in any layout."""
    if numbered:
        return _read_numbered_lines(spark, folder)
    return spark.read.text(escape_glob(folder)).withColumnRenamed("value", _LINE_COLUMN)


def read_quote_counts(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Read a quote count report as ``(author, n)``."""
    report = read_report(spark, folder, numbered=numbered)
    return report.select(*layouts.parse_total_line(_LINE_COLUMN, "author"), "*")


def read_word_counts(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Read a word count report as ``(word, n)``."""
    report = read_report(spark, folder, numbered=numbered)
    return report.select(*layouts.parse_total_line(_LINE_COLUMN, "word"), "*")


def read_author_words(spark: SparkSession, folder: str) -> DataFrame:
    """Read a word occurrence report as ``(author, word)``."""
    return read_report(spark, folder).select(
        *layouts.parse_word_line(_LINE_COLUMN), "*"
    )


def read_author_word_counts(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Read an author-word count report as ``(author, word, n)``."""
    report = read_report(spark, folder, numbered=numbered)
    return report.select(*layouts.parse_count_line(_LINE_COLUMN), "*")


def read_line_counts(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Read a line count report as ``(line_text, n)``, without parsing the counted text."""
    report = read_report(spark, folder, numbered=numbered)
    return report.select(*layouts.parse_with_count(_LINE_COLUMN, "line_text"), "*")


def read_profiles(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Read a profile report with full names as ``(author, profile, n_words, n_distinct)``."""
    report = read_report(spark, folder, numbered=numbered)
    entries = _entries("profile")
    n_words = F.aggregate(
        entries,
        F.lit(0).cast("long"),
        lambda acc, entry: acc + substring_after_last(entry, TAB).cast("long"),
    )
    return report.select(*layouts.parse_profile_line(_LINE_COLUMN), "*").withColumns(
        {"n_words": n_words, "n_distinct": F.size(entries).cast("long")}
    )


def read_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a profile report with full names as one ``(author, word, n)`` row per entry."""
    entries = read_profiles(spark, folder).withColumn(
        "entry", F.explode(_entries("profile"))
    )
    return entries.select("author", *layouts.parse_entry("entry"))


def read_labelled_profiles(
    spark: SparkSession, folder: str, *, legacy: bool, numbered: bool = False
) -> DataFrame:
    """Read the lines of a full-name or legacy profile report and extract each ``label``."""
    report = read_report(spark, folder, numbered=numbered)
    return report.select(
        layouts.extract_label(_LINE_COLUMN, F.lit(legacy)).alias("label"), "*"
    )


def read_finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """Read profile reports in ``run_id=*/legacy=*`` partitions as ``(run_id, legacy, label)``."""
    lines = read_partitioned_lines(spark, root, run_id="long", legacy="boolean")
    label = layouts.extract_label("line_text", F.col("legacy"))
    return lines.select(
        "run_id", "legacy", label.alias("label"), F.col("line_text").alias(_LINE_COLUMN)
    )


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number lines by counting them per input split and adding each split's cumulative offset.

    This avoids shuffling the lines. Both scans must produce identical splits, so they run in an
    isolated session where the split size cannot be changed by the caller.
    """
    isolated_session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    isolated_session.conf.set(split_size_key, spark.conf.get(split_size_key))
    isolated_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    lines = isolated_session.read.text(escape_glob(folder)).select(
        F.col("value").alias(_LINE_COLUMN),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    splits = lines.groupBy("file", "split")
    split_stats = splits.agg(
        F.count("*").alias("n"), F.max("arrival").alias("last")
    ).toArrow()
    split_stats = split_stats.sort_by([("file", "ascending"), ("split", "ascending")])
    shifts = pc.subtract(pc.cumulative_sum(split_stats["n"]), split_stats["last"])
    offsets = spark.createDataFrame(
        split_stats.select(["file", "split"]).append_column("shift", shifts)
    )
    with_offsets = F.broadcast(offsets).join(lines, ["file", "split"])
    return with_offsets.select(
        _LINE_COLUMN, (F.col("arrival") + F.col("shift")).alias("line_no")
    )


def _entries(profile: str) -> Column:
    return F.split(profile, layouts.ENTRY_SEPARATOR)
