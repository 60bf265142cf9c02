"""Pure-Python reference implementations for verifying the Spark code, written for clarity."""

import re
from collections import Counter, defaultdict
from math import log, sqrt
from string import ascii_letters


def words(text):
    tokens = re.split("[ \t\n\r\f]", text or "")
    cleaned = (
        "".join(c for c in token if c in ascii_letters).lower() for token in tokens
    )
    return [word for word in cleaned if len(word) >= 4]


def utf16_length(text):
    return len(text.encode("utf-16-le")) // 2


def split_line(line):
    """Split a line at its last tab into ``(author, quote)``, or return ``None`` if invalid."""
    author, _, quote = line.rpartition("\t")
    return (author, quote) if utf16_length(author) >= 2 else None


def quotes(lines):
    return list(filter(None, map(split_line, lines)))


def occurrences(pairs):
    return [(author, word) for author, quote in pairs for word in words(quote)]


def vocabularies(pairs):
    counts_by_author = defaultdict(Counter)
    for author, word in occurrences(pairs):
        counts_by_author[author][word] += 1
    return dict(counts_by_author)


def folder_lines(files):
    """Return ``(name, line)`` pairs for the non-hidden, top-level files in ``{path: bytes}``."""
    return [
        (path, line.decode("utf-8", "replace"))
        for path, content in files.items()
        if "/" not in path and path[0] not in "_."
        for line in content.removeprefix(b"\xef\xbb\xbf").splitlines()
    ]


def total_report(keys):
    return [f"{key}\t : {n}" for key, n in sorted(Counter(keys).items())]


def line_count_report(lines):
    return [f"{line} : \t{n}" for line, n in sorted(Counter(lines).items())]


def profile_report(count_lines, legacy=False):
    entries_by_label = defaultdict(list)
    for line in count_lines:
        if legacy:
            prefix, tab, entry = line.partition("\t")
            if tab and utf16_length(prefix) >= 2:
                entries_by_label[prefix[:-1] + "=>"].append(entry)
        elif match := re.fullmatch("(.*)\t([a-z]+ : \t[0-9]{1,10})", line, re.DOTALL):
            entries_by_label[match[1] + "=>"].append(match[2])
    return [
        f"{label}\t{', '.join(sorted(filter(None, entries)))}"
        for label, entries in sorted(entries_by_label.items())
    ]


def reports(lines):
    """Return the lines of all five reports, keyed by output name."""
    pairs = quotes(lines)
    author_words = sorted(occurrences(pairs))
    word_lines = [f"{author}\t{word}" for author, word in author_words]
    count_lines = line_count_report(word_lines)
    return {
        "quote_counts": total_report(author for author, _ in pairs),
        "word_counts": total_report(word for _, word in author_words),
        "author_words": word_lines,
        "author_word_counts": count_lines,
        "profiles": profile_report(count_lines),
    }


def report_figures(lines):
    """Return ``(output_name, n_lines, total)`` for each of the five reports."""
    pairs = quotes(lines)
    return [
        (
            name,
            len(report),
            len(pairs if name == "quote_counts" else occurrences(pairs)),
        )
        for name, report in reports(lines).items()
    ]


def unit_vectors(pairs, idf):
    """Return each author's L2-normalized TF-IDF vector, omitting zero vectors."""
    counts_by_author = vocabularies(pairs)
    doc_freq = Counter(
        word for word_counts in counts_by_author.values() for word in word_counts
    )
    vectors = {}
    for author, word_counts in counts_by_author.items():
        weights = {
            word: n * idf(len(counts_by_author) / doc_freq[word])
            for word, n in word_counts.items()
        }
        if norm := sqrt(dot(weights, weights)):
            vectors[author] = {word: weight / norm for word, weight in weights.items()}
    return vectors


def dot(left, right):
    return sum(left[word] * right[word] for word in left.keys() & right.keys())


def naive_bayes(pairs, one_in=500):
    """Fit a naive Bayes model and return a function that scores a quote per candidate author."""
    pairs = [(author, quote) for author, quote in pairs if words(quote)]
    quote_counts = Counter(author for author, _ in pairs)
    quote_counts = {
        author: n for author, n in quote_counts.items() if n * one_in >= len(pairs)
    }
    counts_by_author = vocabularies(pair for pair in pairs if pair[0] in quote_counts)
    vocabulary = set().union(*counts_by_author.values())
    smoothed_totals = {
        author: counts.total() + len(vocabulary)
        for author, counts in counts_by_author.items()
    }

    def score_quote(quote):
        known_words = [word for word in words(quote) if word in vocabulary]
        return {
            author: log(n / sum(quote_counts.values()))
            + sum(
                log((counts_by_author[author][word] + 1) / smoothed_totals[author])
                for word in known_words
            )
            for author, n in quote_counts.items()
        }

    return score_quote
