"""The input format: one quote per line, as ``author<TAB>quote``.

Lines are split on the *last* tab, so an author may contain tabs but a quote may not. There is no
header, quoting, escaping or trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

OK = "ok"
NO_TAB = "no_tab"
SHORT_AUTHOR = "short_author"


def substring_after_last(text: Column | str, delimiter: str, count: int = 1) -> Column:
    """Return the substring after the ``count``-th ``delimiter`` from the end."""
    return F.substring_index(text, delimiter, -count)


def substring_before_last(text: Column | str, delimiter: str, count: int = 1) -> Column:
    """Return the substring before the ``count``-th ``delimiter`` from the end, empty if absent."""
    return F.left(
        text,
        F.length(text)
        - F.length(substring_after_last(text, delimiter, count))
        - len(delimiter),
    )


def extract_author(line: Column | str) -> Column:
    """Extract the author: everything before the last tab."""
    return substring_before_last(line, TAB)


def extract_quote(line: Column | str) -> Column:
    """Extract the quote: everything after the last tab."""
    return substring_after_last(line, TAB)


def has_tab(text: Column | str) -> Column:
    """Check whether the text contains a tab."""
    return F.contains(text, F.lit(TAB))


def _starts_with_surrogate_pair(text: Column | str) -> Column:
    return F.ascii(text) > 0xFFFF


def has_min_author_length(name: Column | str) -> Column:
    """Check for at least two UTF-16 code units: a single letter fails, a single emoji passes."""
    return (F.length(name) >= 2) | _starts_with_surrogate_pair(name)


def is_quote_line(line: Column | str) -> Column:
    """Check, without splitting the line, that a tab follows an author of valid length."""
    return (F.locate(TAB, line, 3) > 0) | (
        _starts_with_surrogate_pair(line) & has_tab(line)
    )


def classify_line(line: Column | str) -> Column:
    """Return ``ok``, or the reason the line is excluded from the reports."""
    return (
        F.when(is_quote_line(line), OK)
        .when(has_tab(line), SHORT_AUTHOR)
        .otherwise(NO_TAB)
    )


def format_quote_line(author: Column | str, quote: Column | str) -> Column:
    """Format a quote as an input line, replacing characters that break parsing with spaces."""
    return F.concat(
        F.regexp_replace(author, r"[\r\n]", " "),
        F.lit(TAB),
        F.regexp_replace(F.coalesce(quote, F.lit("")), r"[\t\r\n]", " "),
    )
