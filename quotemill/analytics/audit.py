"""Data quality audits for input silently dropped or altered by parsing and legacy labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions import layouts
from quotemill.functions.lines import (
    extract_author,
    has_tab,
    is_quote_line,
    extract_quote,
)
from quotemill.functions.words import (
    MIN_WORD_LENGTH,
    clean_text,
    has_word,
    tokenize,
    words,
)
from quotemill.operators.counts import count_by
from quotemill.operators.joins import LookupTable
from quotemill.operators.quotes import with_optimizer_barrier
from quotemill.workspace import materialize


def count_line_occurrences(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct line and the files that contain it."""
    per_file = count_by(lines, "line_text", "file_name")
    return per_file.groupBy("line_text").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_files")
    )


def audit_token_cleaning(quotes: DataFrame) -> DataFrame:
    """Return each distinct raw token with its cleaned form. Each token is cleaned only once."""
    token_counts = count_by(
        quotes.select(F.explode(tokenize("quote_text")).alias("token")), "token"
    )
    return token_counts.withColumn(
        "cleaned", with_optimizer_barrier(clean_text("token"))
    ).withColumns(
        {
            "n_deleted": F.length("token") - F.length("cleaned"),
            "kept": F.length("cleaned") >= MIN_WORD_LENGTH,
        }
    )


def mangled_words(quotes: DataFrame) -> DataFrame:
    """Find words whose count includes tokens that had characters removed between letters.

    ``usual_token`` is the most frequent such token.
    """
    is_mangled = F.col("token").rlike("[A-Za-z][^A-Za-z]++[A-Za-z]")
    n = F.col("n")
    by_word = (
        audit_token_cleaning(quotes)
        .filter("kept")
        .groupBy(F.col("cleaned").alias("word"))
    )
    return by_word.agg(
        F.sum(n).alias("n"),
        F.sum(F.when(is_mangled, n)).alias("n_mangled"),
        F.min(F.when(is_mangled, F.struct(-n, "token")))["token"].alias("usual_token"),
    ).filter(F.col("n_mangled") > 0)


def audit_input_files(lines: DataFrame) -> DataFrame:
    """Count the lines in each input file that the reports drop or are likely to misparse."""
    line = F.col("line_text")
    is_valid = F.col("author").isNotNull()
    checks = {
        "n_lines": F.lit(True),
        "n_no_tab": ~has_tab(line),
        "n_short_author": has_tab(line) & ~is_valid,
        "n_kept": is_valid,
        "n_extra_tabs": has_tab("author"),
        "n_wordless": is_valid & ~has_word(extract_quote(line)),
    }
    per_author = (
        lines.withColumn("author", F.when(is_quote_line(line), extract_author(line)))
        .groupBy("file_name", "author")
        .agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
    )
    return per_author.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in checks),
        F.count("author").alias("n_authors"),
    )


def saved_run_audit(count_lines: DataFrame) -> DataFrame:
    """Count malformed and duplicate lines per ``run_id``, to check if a run is safe to resume from.

    A valid run has one line per ``(author, word)``; ``n_repeated`` counts the duplicates.
    """
    parsed_fields = F.struct(*layouts.parse_count_line("line_text"))
    pair_counts = (
        count_lines.withColumn(
            "parts", F.when(layouts.is_saved_count_line("line_text"), parsed_fields)
        )
        .groupBy("run_id", "parts.author", "parts.word")
        .agg(F.count("*").alias("n_lines"), F.sum("parts.n").alias("n"))
    )
    is_malformed = F.col("word").isNull()
    n_lines = F.col("n_lines")
    return pair_counts.groupBy("run_id").agg(
        F.sum(n_lines).alias("n_lines"),
        F.sum(F.when(is_malformed, n_lines).otherwise(0)).alias("n_damaged"),
        F.sum(F.when(is_malformed, 0).otherwise(n_lines - 1)).alias("n_repeated"),
        F.count("word").alias("n_pairs"),
        F.zeroifnull(F.sum("n")).alias("n_words"),
    )


def legacy_label_collisions(quotes: DataFrame) -> DataFrame:
    """Return each author's legacy label and whether it is unique, shared or missing."""
    totals = quotes.groupBy("author").agg(
        F.sum(F.size(words("quote_text"))).alias("n_words")
    )
    authors = materialize(
        totals.filter(F.col("n_words") > 0).withColumn(
            "label", layouts.legacy_label("author")
        )
    )
    labelled = authors.filter(F.col("label").isNotNull())
    label_counts = LookupTable(
        count_by(labelled, "label", name="n_sharing"), "label", weight="n_sharing"
    )
    unlabelled = authors.filter(F.col("label").isNull()).withColumn(
        "n_sharing", F.lit(0)
    )
    n_sharing = F.col("n_sharing")
    outcome = (
        F.when(n_sharing == 0, "lost").when(n_sharing == 1, "alone").otherwise("shared")
    )
    return unlabelled.unionByName(label_counts.join(labelled)).withColumn(
        "outcome", outcome
    )
