r"""Formatters and parsers for the line formats of the text reports.

==================== ==========================================
quote or word counts ``key\t : n``
word occurrences     ``author\tword``
author word counts   ``author\tword : \tn``
profiles             ``author=>\tword : \tn, word : \tn, ...``
==================== ==========================================

An author name may contain any of the delimiters, so lines are always parsed from the right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.lines import (
    TAB,
    substring_after_last,
    substring_before_last,
    has_min_author_length,
    is_quote_line,
)
from quotemill.functions.words import WORD_PATTERN

# Fixed delimiters of the report formats.
TOTAL_DELIMITER = "\t : "
COUNT_DELIMITER = " : \t"
LABEL_DELIMITER = "=>"
ENTRY_SEPARATOR = ", "

# Legacy tools saved counts as 32-bit integers, so a longer value indicates corruption.
MAX_SAVED_DIGITS = 10


def format_total_line(key: Column | str, n: Column | str) -> Column:
    """Format an author or word and its total count as a report line."""
    return F.concat(key, F.lit(TOTAL_DELIMITER), n)


def parse_total_line(line: Column | str, key_col: str) -> list[Column]:
    """Parse a total line into a key column named ``key_col`` and the count ``n``."""
    n = substring_after_last(line, TOTAL_DELIMITER).cast("long")
    return [substring_before_last(line, TOTAL_DELIMITER).alias(key_col), n.alias("n")]


def format_word_line(author: Column | str, word: Column | str) -> Column:
    """Format one word occurrence as a report line."""
    return F.concat(author, F.lit(TAB), word)


def is_word_line(line: Column | str) -> Column:
    """Check whether a line is a well-formed word occurrence."""
    return is_quote_line(line) & substring_after_last(line, TAB).rlike(
        rf"\A{WORD_PATTERN}\z"
    )


def parse_word_line(line: Column | str) -> list[Column]:
    """Parse a word occurrence line into ``author`` and ``word`` columns."""
    return [
        substring_before_last(line, TAB).alias("author"),
        substring_after_last(line, TAB).alias("word"),
    ]


def format_with_count(text: Column | str, n: Column | str) -> Column:
    """Append a count, turning a word into a profile entry or a word line into a count line."""
    return F.concat(text, F.lit(COUNT_DELIMITER), n)


def parse_with_count(line: Column | str, text_col: str) -> list[Column]:
    """Parse a line into a text column named ``text_col`` and the trailing count ``n``."""
    n = substring_after_last(line, COUNT_DELIMITER).cast("long")
    return [substring_before_last(line, COUNT_DELIMITER).alias(text_col), n.alias("n")]


def parse_entry(entry: Column | str) -> list[Column]:
    """Parse a profile entry into ``word`` and ``n`` columns."""
    n = substring_after_last(entry, TAB).try_cast("long")
    return [F.substring_index(entry, COUNT_DELIMITER, 1).alias("word"), n.alias("n")]


def is_saved_count_line(line: Column | str) -> Column:
    """Check whether a line ends in a well-formed word and count. The author is not validated."""
    return F.rlike(
        line, F.lit(rf"{TAB}[a-z]+{COUNT_DELIMITER}[0-9]{{1,{MAX_SAVED_DIGITS}}}\z")
    )


def split_count_line(line: Column | str) -> tuple[Column, Column]:
    """Split a count line into its author and profile entry."""
    return substring_before_last(line, TAB, 2), substring_after_last(line, TAB, 2)


def parse_count_line(line: Column | str) -> list[Column]:
    """Parse a count line into ``author``, ``word`` and ``n`` columns."""
    author, entry = split_count_line(line)
    return [author.alias("author"), *parse_entry(entry)]


def full_label(author: Column | str) -> Column:
    """Build a profile label from the full author name."""
    return F.concat(author, F.lit(LABEL_DELIMITER))


def legacy_label(text: Column | str) -> Column:
    """Build the legacy profile label from an author name, or a line that starts with one.

    The label uses the text before the first tab, minus its last character. It is null if that
    text is too short, because legacy reports omit such authors.
    """
    first_field = F.substring_index(text, TAB, 1)
    return F.when(
        has_min_author_length(first_field),
        full_label(F.left(first_field, F.length(first_field) - 1)),
    )


def format_profile_line(label: Column | str, profile: Column | str) -> Column:
    """Format a label and its concatenated entries as a profile line."""
    return F.concat(label, F.lit(TAB), profile)


def parse_profile_line(line: Column | str) -> list[Column]:
    """Parse a profile line with a full label into ``author`` and ``profile`` columns."""
    delimiter = LABEL_DELIMITER + TAB
    return [
        substring_before_last(line, delimiter).alias("author"),
        substring_after_last(line, delimiter).alias("profile"),
    ]


def extract_label(line: Column | str, is_legacy: Column) -> Column:
    """Extract the label of a profile line. Full labels may contain tabs; legacy labels cannot."""
    label = full_label(substring_before_last(line, LABEL_DELIMITER + TAB))
    return F.when(is_legacy, F.substring_index(line, TAB, 1)).otherwise(label)
