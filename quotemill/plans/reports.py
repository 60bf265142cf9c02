"""Batch jobs that build text reports from an input folder and write them to an output folder.

Every job overwrites its previous output and leaves its input unchanged. Output is globally sorted
across part files; ``single_file`` writes one file instead. The ``write_*`` functions take a
DataFrame, so the same reports can be built from any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.filesystem import disk_usage, require_disjoint_paths
from quotemill.functions import layouts
from quotemill.operators import counts, profiles
from quotemill.operators.quotes import word_occurrences
from quotemill.operators.sizing import scoped_parallelism
from quotemill.sinks.text import (
    sort_for_output,
    write_lines,
    write_report,
    write_reports,
)
from quotemill.sources.reports import read_finished_runs
from quotemill.sources.text import (
    read_partitioned_lines,
    read_lines,
    read_quote_folder,
    read_quote_folder_compacted,
)
from quotemill.workspace import materialize


def write_totals(totals: DataFrame, folder: str, *, single_file: bool = False) -> None:
    """Write ``(author, n)`` or ``(word, n)`` rows as a sorted report."""
    key = totals.columns[0]
    write_report(
        totals,
        key,
        layouts.format_total_line(key, "n"),
        folder,
        single_file=single_file,
    )


def write_author_words(
    quotes: DataFrame, folder: str, *, single_file: bool = False
) -> None:
    """Write one line per word occurrence, sorted by author.

    Quotes are sorted before tokenizing, so the author is shuffled once per quote instead of once
    per word. The extra sort keys act as a salt, spreading skewed authors and duplicate lines
    across tasks.
    """
    salted = quotes.select(
        "author",
        "quote_text",
        F.hash("quote_text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    ordered = sort_for_output(
        salted, "author", "text_hash", "origin", single_file=single_file
    )
    write_lines(
        word_occurrences(ordered, "author"),
        layouts.format_word_line("author", "word"),
        folder,
    )


def write_line_counts(
    lines: DataFrame, folder: str, *, single_file: bool = False
) -> None:
    """Write each distinct line with its count. For word lines, these are author-word counts."""
    line = layouts.format_with_count("line_text", "n")
    totals = counts.count_lines_range_partitioned(lines)
    write_report(totals, "line_text", line, folder, single_file=single_file)


def write_author_word_counts(
    pairs: DataFrame, folder: str, *, single_file: bool = False
) -> None:
    """Write ``(author, word, n)`` rows, one per line."""
    key = layouts.format_word_line("author", "word")
    write_report(
        pairs, key, layouts.format_with_count(key, "n"), folder, single_file=single_file
    )


def write_profile_report(
    entries: DataFrame, folder: str, *, single_file: bool = False
) -> None:
    """Write ``(label, entry)`` rows as a profile report with one line per label."""
    line = layouts.format_profile_line("label", "profile")
    label_profiles = profiles.concat_entries(entries, "label", in_ranges=True)
    write_report(label_profiles, "label", line, folder, single_file=single_file)


def write_profiles(
    pairs: DataFrame, folder: str, *, legacy: bool = False, single_file: bool = False
) -> None:
    """Write ``(author, word, n)`` rows as a profile report."""
    write_profile_report(
        profiles.format_count_entries(pairs, legacy=legacy),
        folder,
        single_file=single_file,
    )


def quote_count_job(
    spark: SparkSession, input_dir: str, output_dir: str, *, single_file: bool = False
) -> None:
    """Report the number of quotes per author."""
    require_disjoint_paths(spark, input_dir, output_dir)
    totals = counts.quote_counts(read_quote_folder(spark, input_dir))
    write_totals(totals, output_dir, single_file=single_file)


def word_count_job(
    spark: SparkSession, input_dir: str, output_dir: str, *, single_file: bool = False
) -> None:
    """Report word frequencies across all quotes."""
    require_disjoint_paths(spark, input_dir, output_dir)
    totals = counts.word_counts(read_quote_folder(spark, input_dir))
    write_totals(totals, output_dir, single_file=single_file)


def author_words_job(
    spark: SparkSession, input_dir: str, output_dir: str, *, single_file: bool = False
) -> None:
    """List every word occurrence with its author (phase 1 of the profile pipeline)."""
    require_disjoint_paths(spark, input_dir, output_dir)
    quotes = read_quote_folder_compacted(spark, input_dir)
    write_author_words(quotes, output_dir, single_file=single_file)


def author_word_count_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    words_dir: str | None = None,
    single_file: bool = False,
) -> None:
    """Report word counts per author (phases 1 and 2 of the profile pipeline).

    If ``words_dir`` is set, the intermediate word occurrences are also written there.
    """
    require_disjoint_paths(spark, *filter(None, (input_dir, output_dir, words_dir)))
    if words_dir:
        quotes = read_quote_folder_compacted(spark, input_dir)
        write_author_words(quotes, words_dir, single_file=single_file)
    else:
        quotes = read_quote_folder(spark, input_dir)
    with scoped_parallelism(spark, disk_usage(spark, input_dir).n_bytes):
        pairs = counts.author_word_counts(quotes)
        write_author_word_counts(pairs, output_dir, single_file=single_file)


def profile_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    legacy: bool = False,
    single_file: bool = False,
) -> None:
    """Report each author's word counts on one line, in one query plan with no intermediate files.

    ``legacy`` labels drop the last character of each name to match old reports, so authors whose
    names differ only in that character share a line.
    """
    require_disjoint_paths(spark, input_dir, output_dir)
    pairs = counts.author_word_counts(read_quote_folder(spark, input_dir))
    with scoped_parallelism(spark, disk_usage(spark, input_dir).n_bytes):
        write_profiles(pairs, output_dir, legacy=legacy, single_file=single_file)


def resume_from_word_lines(
    spark: SparkSession, saved_dir: str, output_dir: str, *, single_file: bool = False
) -> None:
    """Run phase 2 on saved word occurrences. Lines are counted verbatim, even if malformed."""
    require_disjoint_paths(spark, saved_dir, output_dir)
    lines = read_lines(spark, saved_dir)
    with scoped_parallelism(spark, disk_usage(spark, saved_dir).n_bytes):
        write_line_counts(lines, output_dir, single_file=single_file)


def resume_from_count_lines(
    spark: SparkSession,
    saved_dir: str,
    output_dir: str,
    *,
    legacy: bool = False,
    single_file: bool = False,
) -> None:
    """Run phase 3 on saved author-word counts."""
    require_disjoint_paths(spark, saved_dir, output_dir)
    entries = profiles.parse_saved_entries(read_lines(spark, saved_dir), legacy=legacy)
    write_profile_report(entries, output_dir, single_file=single_file)


def finish_saved_runs(
    spark: SparkSession, saved_root: str, output_root: str
) -> DataFrame:
    """Run phase 3 on multiple saved runs at once, with both full and legacy labels.

    Each run is read from ``saved_root/run_id=<n>``, and its two reports are written to
    ``output_root/run_id=<n>/legacy=<true|false>``. Returns the written lines as
    ``(run_id, legacy, label, n_entries, report_line)``.
    """
    require_disjoint_paths(spark, saved_root, output_root)
    lines = read_partitioned_lines(spark, saved_root, run_id="long")
    entries = profiles.parse_saved_entries(lines).union(
        profiles.parse_saved_entries(lines, legacy=True)
    )
    n_entries = F.col("entry").isNotNull().cast("int")
    keys = ["run_id", "legacy", "label"]
    run_profiles = materialize(
        profiles.concat_entries(entries, *keys, n_entries=n_entries)
    )
    line = layouts.format_profile_line("label", "profile")
    write_reports(run_profiles, ["run_id", "legacy"], "label", line, output_root)
    return run_profiles.drop("profile").join(
        read_finished_runs(spark, output_root), keys, "right"
    )
