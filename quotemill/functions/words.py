"""Tokenization and word normalization.

Text is split into tokens on space, tab, LF, CR and form feed. Each token is stripped of everything
but ASCII letters, then lowercased. Tokens with at least four letters count as words. For example,
``Twenty-five`` becomes ``twentyfive`` and ``naïve`` becomes ``nave``.
"""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters and the minimum number of letters in a word.
SEPARATORS = r" \t\n\r\f"
MIN_WORD_LENGTH = 4

WORD_PATTERN = f"[a-z]{{{MIN_WORD_LENGTH},}}"

# The letters are enumerated on purpose: the JVM matches such a character class with a single
# table lookup, about ten times faster than one that combines the ranges A-Z and a-z.
_LETTER_PATTERN = f"[{ascii_letters}]"
_STRIPPED_CHAR_PATTERN = f"[^{ascii_letters}{SEPARATORS}]"


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def tokenize(text: Column | str) -> Column:
    """Split text into raw, non-empty tokens, preserving order."""
    return F.regexp_extract_all(_null_to_empty(text), F.lit(f"[^{SEPARATORS}]+"), 0)


def clean_text(text: Column | str) -> Column:
    """Strip everything except separators and ASCII letters, then lowercase the text.

    Stripping must come first, otherwise the Kelvin sign would be lowercased to ``k`` and kept.
    """
    return F.lower(F.regexp_replace(_null_to_empty(text), _STRIPPED_CHAR_PATTERN, ""))


def words(text: Column | str) -> Column:
    """Extract the words in order, including duplicates. Null text yields an empty array."""
    return F.regexp_extract_all(clean_text(text), F.lit(WORD_PATTERN), 0)


def distinct_words(text: Column | str) -> Column:
    """Extract the distinct words in order of first occurrence."""
    return F.array_distinct(words(text))


def has_word(text: Column | str) -> Column:
    """Check whether :func:`words` would be non-empty, short-circuiting at the first word."""
    pattern = f"{_LETTER_PATTERN}(?:{_STRIPPED_CHAR_PATTERN}*+{_LETTER_PATTERN}){{{MIN_WORD_LENGTH - 1}}}"
    return _null_to_empty(text).rlike(pattern)
