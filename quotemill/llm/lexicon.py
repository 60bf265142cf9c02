"""Aho-Corasick matching for a weighted lexicon, with normalization of obfuscated spellings."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence

import ahocorasick

# An entry ending in this wildcard is a stem and matches every word with that prefix.
STEM_WILDCARD = "*"

# Cyrillic and Greek letters that resemble Latin ones in lowercase or uppercase.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw")),
    **dict(zip("ΗΝΥ", "hny")),
}

# Leetspeak digits. "1" can mean "i" or "l", so all three normalize to the same letter.
_LEET_DIGITS = dict(zip("0134578l", "oieastbi"))

# Leetspeak symbols, replaced only inside a word or, for "$", also at the start of one.
_LEET_SYMBOLS = str.maketrans("@$", "as")
_LEET_SYMBOL_PATTERN = re.compile(
    r"[@$](?:(?<=\w.)[@$]?(?=\w)|(?<![\w$].)(?<=\$)(?=[^\W\d]))"
)

# Harmless English phrases containing a word that is abusive in other contexts.
ALLOWED_PHRASES = (
    "blue tit",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "killer whale*",
    "maine coon",
    "moby dick",
    "pond scum",
    "pussy willow",
    "soap scum",
    "trash bag*",
    "trash bin",
    "trash can",
)


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each code point's mapping on first use."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        category = unicodedata.category(char)
        if category == "Cf":
            normalized = ""
        elif category[0] in "LMN":
            lowercase = _HOMOGLYPHS.get(char, char.lower())
            normalized = _HOMOGLYPHS.get(lowercase) or _LEET_DIGITS.get(
                lowercase, lowercase
            )
        else:
            normalized = " "
        self[code_point] = normalized
        return normalized


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split a text into normalized words for lexicon matching.

    Case, styled and full-width letters, homoglyphs and leetspeak are normalized, and invisible
    characters are removed. Accents are preserved because they distinguish words in many languages.
    """
    text = unicodedata.normalize("NFKC", text)
    if "@" in text or "$" in text:
        text = _LEET_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_LEET_SYMBOLS), text
        )
    return text.translate(_NORMALIZATION_TABLE).split()


def entries_overlap(a: str, b: str) -> bool:
    """Return whether two normalized entries can match the same word."""
    return a == b or any(
        stem.endswith(STEM_WILDCARD) and other.startswith(stem[:-1])
        for stem, other in ((a, b), (b, a))
    )


class LexiconMatcher:
    """Match ``entries`` (words, phrases or stems), ignoring matches inside ``allowed_phrases``."""

    def __init__(self, entries: Sequence[str], allowed_phrases: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        allowed_entries = ((None, phrase) for phrase in allowed_phrases)
        for index, entry in (*reversed(list(enumerate(entries))), *allowed_entries):
            if normalized := " ".join(normalize_words(entry)):
                pattern = (
                    f" {normalized}"
                    if entry.endswith(STEM_WILDCARD)
                    else f" {normalized} "
                )
                self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, words: Sequence[str], *, nested: bool = False) -> list[int]:
        """Return the entry index of each match in the normalized ``words``.

        If several entries start at the same word, only the first listed counts, unless ``nested``.
        """
        if not len(self._automaton):
            return []
        text = f" {' '.join(words)} "
        matches, allowed_ends = [], {}
        for end, (index, length) in self._automaton.iter(text):
            start = end + 1 - length
            if index is not None:
                matches.append((index, start, end))
                continue
            phrase_end = text.index(" ", end)
            for position in range(start, end):
                allowed_ends[position] = max(allowed_ends.get(position, 0), phrase_end)
        matches = [
            (index, start)
            for index, start, end in matches
            if allowed_ends.get(start, 0) < end
        ]
        if nested:
            return [index for index, _ in matches]
        return list(
            {start: index for index, start in sorted(matches, reverse=True)}.values()
        )
