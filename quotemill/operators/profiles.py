"""Vocabulary profiles: one row per author with all of their word counts, sorted by word.

Profiles are built from counts, so their size scales with the author's vocabulary rather than the
number of quotes. Entries are collected and sorted per initial letter, so a large profile is
concatenated from a few presorted sections and never held as a single list of entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import layouts
from quotemill.functions.lines import TAB, has_tab
from quotemill.operators.joins import LookupTable


def _collect_sorted(element: Column | str) -> Column:
    return F.sort_array(F.collect_list(element))


def _concat_sorted(entry: Column | str) -> Column:
    return F.array_join(_collect_sorted(entry), layouts.ENTRY_SEPARATOR)


def build_profile_sections(counts: DataFrame, letters: int = 1) -> DataFrame:
    """Split profiles by word prefix into ``(author, section, words, n_distinct, n_words)``.

    Use this with a longer prefix (``letters``) when a whole profile is too large for one row.
    """
    return counts.groupBy(
        "author", F.substring("word", 1, letters).alias("section")
    ).agg(
        _collect_sorted(F.struct("word", "n")).alias("words"),
        F.count("*").alias("n_distinct"),
        F.sum("n").alias("n_words"),
    )


def build_nested_profiles(counts: DataFrame) -> DataFrame:
    """Return ``(author, words, n_distinct, n_words)``; ``words`` holds ``(word, n)`` structs."""
    return (
        build_profile_sections(counts)
        .groupBy("author")
        .agg(
            F.flatten(_collect_sorted("words")).alias("words"),
            F.sum("n_distinct").alias("n_distinct"),
            F.sum("n_words").alias("n_words"),
        )
    )


def build_text_profiles(counts: DataFrame) -> DataFrame:
    """Return ``(author, n_words, n_distinct, profile)``, with ``profile`` in report format."""
    entries = counts.withColumn("entry", layouts.format_with_count("word", "n"))
    return concat_entries(entries, "author", n_words=F.col("n"), n_distinct=F.lit(1))


def format_count_entries(counts: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Format each count as a ``(label, entry)`` row for the profile report."""
    entry = layouts.format_with_count("word", "n")
    if legacy:
        count_lines = counts.select(
            layouts.format_word_line("author", entry).alias("line_text")
        )
        return parse_labelled_entries(count_lines, legacy=True)
    return counts.select(
        layouts.full_label("author").alias("label"), entry.alias("entry")
    )


def parse_labelled_entries(
    count_lines: DataFrame, *, legacy: bool = False
) -> DataFrame:
    """Replace the ``line_text`` of count lines with a profile ``label`` and an ``entry``.

    Full labels require well-formed lines. Legacy mode accepts any line and splits it at the first
    tab; empty entries become null.
    """
    line = F.col("line_text")
    if legacy:
        label = layouts.legacy_label(line)
        entry = F.nullif(F.substr(line, F.instr(line, TAB) + 1), F.lit(""))
        count_lines = count_lines.filter(has_tab(line) & label.isNotNull())
    else:
        author, entry = layouts.split_count_line(line)
        label = layouts.full_label(author)
    return count_lines.withColumns({"label": label, "entry": entry}).drop("line_text")


def parse_saved_entries(saved_lines: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Apply :func:`parse_labelled_entries` to possibly malformed lines; add a ``legacy`` column."""
    if not legacy:
        saved_lines = saved_lines.filter(layouts.is_saved_count_line("line_text"))
    return parse_labelled_entries(saved_lines, legacy=legacy).withColumn(
        "legacy", F.lit(legacy)
    )


def concat_entries(
    entries: DataFrame, *keys: str, in_ranges: bool = False, **sums: Column
) -> DataFrame:
    """Concatenate each key's entries in byte order, returning ``(*keys, *sums, profile)``.

    Entries are neither merged nor truncated. ``in_ranges`` range-partitions the data by ``keys``,
    so a later sort on them needs no shuffle.
    """
    if in_ranges:
        entries = _range_partition_entries(entries, keys)
    sections = entries.groupBy(*keys, F.substring("entry", 1, 1)).agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
        _concat_sorted("entry").alias("section"),
    )
    return sections.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        _concat_sorted(F.nullif("section", F.lit(""))).alias("profile"),
    )


def _range_partition_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``, packing rows that differ only in ``entry`` for the shuffle.

    Their entries are joined into one newline-delimited string. An entry that would not round-trip
    through that encoding leaves an empty line and is carried in the ``_beside`` column instead.
    """
    entry = F.col("entry")
    is_packable = (entry != "") & ~entry.contains("\n") & F.is_valid_utf8(entry)
    encoded = entries.select(
        *entries.drop("entry").columns,
        F.when(is_packable, None).otherwise(entry).alias("_beside"),
        F.when(is_packable, entry).otherwise("").alias("entry"),
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_cols = batch.schema.names[:-1]
            grouped = pa.table(batch).group_by(group_cols, use_threads=False)
            collected = grouped.aggregate([("entry", "list")])
            packed = pc.binary_join(
                collected["entry_list"], pa.scalar("\n", batch["entry"].type)
            )
            columns = [*collected.select(group_cols).columns, packed]
            yield from pa.table(columns, schema=batch.schema).to_batches()

    partitioned = encoded.mapInArrow(pack_entries, encoded.schema).repartitionByRange(
        *keys
    )
    unpacked = partitioned.withColumn("entry", F.explode(F.split(entry, "\n")))
    restored = F.when(entry == "", F.col("_beside")).otherwise(entry)
    return unpacked.withColumn("entry", restored).drop("_beside")


def with_entry_counts(profiles: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Add ``n_entries`` to stored profiles without shuffling the longest ones.

    A legacy entry may contain the separator, so the count cannot be derived from the profile line.
    """
    counts = entries.groupBy(key).agg(F.count("entry").alias("n_entries"))
    joined = LookupTable(counts, key, weight="n_entries").join_stored(profiles, "left")
    return joined.select(key, "n_entries", *profiles.drop(key).columns)
