"""Compare a new report with an old one, for example when migrating from another tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions import layouts
from quotemill.sources.text import read_lines


def diff_reports(
    spark: SparkSession, old_dir: str, new_dir: str, *, profiles: bool = False
) -> DataFrame:
    """Return ``(line_text, n_old, n_new)`` for lines whose counts differ between two reports.

    Line order and file boundaries are ignored. With ``profiles``, so is entry order, which is
    nondeterministic in older tools: each entry is compared as a separate line, prefixed with its
    label.
    """
    old_lines = read_lines(spark, old_dir).select(
        "line_text", F.lit(True).alias("is_old")
    )
    lines = old_lines.union(
        read_lines(spark, new_dir).select("line_text", F.lit(False))
    )
    if profiles:
        lines = _explode_profile_entries(lines)
    counts = lines.groupBy("line_text").agg(
        F.count_if("is_old").alias("n_old"), F.count_if(~F.col("is_old")).alias("n_new")
    )
    return counts.filter(F.col("n_old") != F.col("n_new"))


def _explode_profile_entries(lines: DataFrame) -> DataFrame:
    profiles = lines.select("is_old", *layouts.parse_profile_line("line_text"))
    entries = profiles.withColumn(
        "entry", F.explode(F.split("profile", layouts.ENTRY_SEPARATOR))
    )
    line = layouts.format_profile_line(layouts.full_label("author"), "entry")
    return entries.select(line.alias("line_text"), "is_old")
