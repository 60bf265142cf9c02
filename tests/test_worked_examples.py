"""Test the analytics queries on small synthetic inputs against hand-computed results."""

from datetime import date, datetime
from math import log

import pytest
from pytest import approx

from quotemill.catalog import QUERIES
from tests.support import samples
from tests.support.results import sort_rows, collect_sorted_rows

WORDS = samples.VOCABULARY


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner. Each line's ID is its index; file and day default to "a" and 1."""

    def run_query(name, lines=(), saved_lines=(), **tables):
        line_specs = [
            (line, "a", 1) if isinstance(line, str) else line for line in lines
        ]
        tables["quote_lines"] = [
            (line_id, None, file_name, line_id, datetime(2024, 1, day, 23, 59), line)
            for line_id, (line, file_name, day) in enumerate(line_specs)
        ]
        tables["saved_count_lines"] = [
            (run_id, line_no, line)
            for line_no, (run_id, line) in enumerate(saved_lines)
        ]
        return collect_sorted_rows(
            QUERIES[name](spark, samples.write_collection(tmp_path, **tables))
        )

    return run_query


def test_mangled_words(run):
    lines = ["Ann\tco-op coop. co.op", "Bo\tna\xefve (time) i'm", "X\tdrop-ped"]
    assert run("mangled_words", lines) == [
        ("coop", 3, 2, "co-op"),
        ("nave", 1, 1, "na\xefve"),
    ]


def test_saved_run_audit(run):
    saved_lines = [
        (1, "Ann\ttime : \t2"),
        (1, "Ann\ttime : \t03"),
        (1, "Bo\ttime : \t0"),
    ]
    saved_lines += [(1, "Ann\ttime : \t-1"), (2, ""), (2, "")]
    assert run("saved_run_audit", saved_lines=saved_lines) == [
        (1, 4, 1, 1, 2, 5),
        (2, 2, 2, 0, 0, 0),
    ]


def test_vocabulary_growth(run):
    lines = [("Ann\ttide time", "c", 9), ("Ann\ttime time", "a", 1), ("Bo\tno", "d", 5)]
    assert run("vocabulary_growth", [*lines, ("Bo\ttime tide", "b", 2)]) == [
        (date(2024, 1, 1), 2, 1, 2, 1),
        (date(2024, 1, 2), 2, 1, 4, 2),
        (date(2024, 1, 9), 2, 0, 6, 2),
    ]


def test_word_variants_include_short_words_at_min_frequency_ratio(run):
    frequent_words = "time " * 20 + "tide " * 20 + "winter " * 39
    actual = run(
        "word_variants", [f"Ann\t{frequent_words} tile times tmie wintr winder winder"]
    )
    assert actual == [
        ("tile", 1, "tide", 20),
        ("times", 1, "time", 20),
        ("wintr", 1, "winter", 39),
    ]


def test_author_profile_changes(run):
    saved_lines = [
        (1, "Ann\ttime : \t2"),
        (2, "Ann\ttime : \t1"),
        (1, "Ann\tgone : \t1"),
    ]
    saved_lines += [(1, "Ann\ttide : \t0"), (1, "Cy\tonce : \t4")]
    assert run(
        "author_profile_changes", ["Ann\ttime tide tide", "Bo\tnews"], saved_lines
    ) == [
        ("Ann", 1, 1, 1, approx(1 / 3)),
        ("Bo", 0, 1, 0, 0),
        ("Cy", 0, 0, 1, 0),
    ]


def test_identical_line_counts(run):
    lines = ["Ann\ttime", "Ann\ttime", ("Ann\ttime", "b", 1), "Ann\ttime ", "", ""]
    expected = [("", 2, 1), ("Ann\ttime", 3, 2), ("Ann\ttime ", 1, 1)]
    assert run("identical_line_counts", lines) == sort_rows(expected)


def test_token_cleaning_report(run):
    assert run(
        "token_cleaning_report", ["Ann\t Time!  Time! caf\xe9 42", "X\tdropped"]
    ) == [
        ("42", 1, "", 2, False),
        ("Time!", 2, "time", 1, True),
        ("caf\xe9", 1, "caf", 1, False),
    ]


def test_input_file_audit(run):
    lines = [
        "no tab",
        "X\ttime",
        "Ann\ttime",
        "Ann\tno",
        "Ann\tLee\ttime",
        ("", "b", 1),
    ]
    expected = [("a", 5, 1, 1, 3, 1, 1, 2), ("b", 1, 1, 0, 0, 0, 0, 0)]
    assert run("input_file_audit", lines) == expected


def test_legacy_label_collisions(run):
    lines = ["Ann\ttime time", "Ana\ttime", "Any\tno", "Bo\ttime", "Q\tR\ttime"]
    assert run("legacy_label_collisions", lines) == [
        ("Ana", 1, "An=>", 2, "shared"),
        ("Ann", 2, "An=>", 2, "shared"),
        ("Bo", 1, "B=>", 1, "alone"),
        ("Q\tR", 1, None, 0, "lost"),
    ]


def test_word_rank_coverage(run):
    assert run("word_rank_coverage", ["Ann\twait time tide wait"]) == [
        ("tide", 1, 2, 3, 0.75),
        ("time", 1, 3, 4, 1),
        ("wait", 2, 1, 2, 0.5),
    ]


def test_top_authors_per_word_breaks_ties_by_name(run):
    lines = [f"A{n}\ttime" for n in (6, 6, 5, 4, 3, 2, 1)]
    tied_rows = [("time", f"A{n}", n + 1, 1, 6, 7) for n in (1, 2, 3, 4)]
    assert run("top_authors_per_word", lines) == [
        *tied_rows,
        ("time", "A6", 1, 2, 6, 7),
    ]


def test_word_share_shift(run):
    saved_lines = [
        (1, "Ann\ttime : \t2"),
        (2, "Bo\ttime : \t3"),
        (1, "Bo\tgone : \t4"),
        (1, "torn"),
    ]
    # With add-one smoothing, the current total is 3 + 3 and the saved total is 9 + 3.
    assert run("word_share_shift", ["Ann\ttime time news"], saved_lines) == [
        ("gone", 0, 4, approx((1 / 6) / (5 / 12))),
        ("news", 1, 0, approx((2 / 6) / (1 / 12))),
        ("time", 2, 5, approx(1)),
    ]


def test_weekly_rising_words(run):
    sunday = datetime(2024, 1, 7, 23, 59)
    monday = datetime(2024, 1, 8)
    quotes = [
        (1, "Ann", "time gone", sunday),
        *[(2, "Ann", "time time time tide wait", monday)] * 2,
        (3, None, "unsigned", monday),
        (4, "Ann", "undated", None),
        (5, "Ann", "after a silent week", datetime(2024, 1, 22)),
        (6, "Ann", None, monday),
    ]
    assert run(
        "weekly_rising_words", quote_records=[(*quote, monday) for quote in quotes]
    ) == [
        (monday.date(), "tide", 2, 1, 0, 2),
        (monday.date(), "time", 1, 3, 1, 2),
        (monday.date(), "wait", 3, 1, 0, 2),
    ]


def test_top_words_per_author_breaks_ties_by_word(run):
    tied_rows = [
        ("Ann", word, rank, 1, approx(1 / 12)) for rank, word in enumerate(WORDS[:9], 2)
    ]
    actual = run(
        "top_words_per_author", ["Ann\ttime time " + " ".join(WORDS[:10]), "Bo\tno"]
    )
    assert actual == [*tied_rows, ("Ann", "time", 1, 2, approx(2 / 12))]


def test_author_signature_words(run):
    lines = ["Ann\ttime time time tide wait wait", "Bo\ttime", "Wordless\tno"]
    assert run("author_signature_words", lines) == [
        ("Ann", "tide", 2, 1, 1, approx(log(2))),
        ("Ann", "time", 3, 3, 2, 0),
        ("Ann", "wait", 1, 2, 1, approx(2 * log(2))),
        ("Bo", "time", 1, 1, 2, 0),
    ]


def test_author_summary(run):
    lines = ["Ann\ttime time winters", "Ann\tno", "Bo\ttime", "Bo\ttime", "Cy\t"]
    assert run("author_summary", lines) == [
        ("Ann", 2, 1, 1, 3, 2, 1, 1, 5),
        ("Bo", 2, 1, 0, 2, 1, 0, 0, 4),
        ("Cy", 1, 3, 1, 0, 0, 0, 0, None),
    ]


def test_disputed_quotes(run):
    lines = ["Bo\tTime and tide wait!", "Ann\ttime, tide, wait"]
    lines += [
        "Ann\ttime flies",
        "Bo\ttime flies",
        "Cy\tsaid only here",
        "Cy\tsaid only here",
    ]
    assert run("disputed_quotes", lines) == [("time tide wait", 2, 2, "Ann", 1)]


def test_recurring_phrases_overlap_but_stay_within_a_quote(run):
    lines = [
        "Ann\techo echo echo echo",
        "Ann\ttime and tide",
        "Bo\ttime tide",
        "Cy\ttime",
    ]
    assert run("recurring_phrases", lines) == sort_rows(
        [("echo echo", 2, 3, 1), ("echo echo echo", 3, 2, 1), ("time tide", 2, 2, 2)]
    )


def test_word_cooccurrence_requires_five_occurrences_within_four_positions(run):
    lines = ["Ann\ttime tide"] * 4 + ["Ann\twait walk"] * 4
    lines += ["Bo\ttide aaaa bbbb cccc time", "Bo\twait dddd eeee ffff gggg walk"]
    # There are 8 + 10 + 14 co-occurrences in total; "tide" and "time" each appear in 8.
    assert run("word_cooccurrence", lines) == [
        ("tide", "time", 5, approx(2 * 32 * 5 / 64))
    ]


def test_watch_phrase_matches(run):
    phrases = [(1, "ECHO, an echo"), (2, None), (3, "a an"), (4, "echo beyond")]
    lines = ["Ann\taaaa bbbb cccc echo echo echo"]
    assert run("watch_phrase_matches", lines, watch_phrases=phrases) == [
        (1, 0, 4, "Ann", "aaaa bbbb cccc", "echo"),
        (1, 0, 5, "Ann", "bbbb cccc echo", ""),
    ]


def test_ranked_quote_lookup(run):
    lines = [
        "Ann\ttime tide",
        "Bo\ttide time",
        "Cy\ttime time",
        "Di\twait walk",
        "Ed\tno",
    ]
    idf = log(1 + 1.5 / 3.5)
    assert run(
        "ranked_quote_lookup", lines, watch_phrases=[(1, "Time, time"), (2, None)]
    ) == [
        (1, 0, 2, approx(idf)),
        (1, 1, 3, approx(idf)),
        (1, 2, 1, approx(idf * 4.4 / 3.2)),
    ]
