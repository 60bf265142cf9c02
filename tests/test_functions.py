import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.functions import layouts, lines
from quotemill.functions.words import has_word, tokenize, words
from tests.support import plain
from tests.support.samples import BOM, EMOJI

EDGE_CASE_CHARS = (
    "abcdXYZ  \t\t\n\r\f\x0b\x00\x85\xa0\xe9-'1=>:,\N{KELVIN SIGN}" + EMOJI + BOM
)
text_batches = st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=60, max_size=60)
fuzz_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def evaluate_columns(spark, texts, *columns):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return [tuple(row) for row in df.select(*columns).collect()]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" Time, TIME and tide; time's up!", ["time", "time", "tide", "times"]),
        ("well-known 18th a1b2c3d4 wait...[We]", ["wellknown", "abcd", "waitwe"]),
        ("caf\xe9 na\xefve \N{KELVIN SIGN}elvin", ["nave", "elvin"]),
        ("left\x0bright top\x0cdown near\xa0here", ["leftright", "down", "nearhere"]),
        ("a an the 1234", []),
        (None, []),
    ],
)
def test_extracts_normalized_words(spark, text, expected):
    assert evaluate_columns(spark, [text], words("text"), has_word("text")) == [
        (expected, bool(expected))
    ]


def test_tokenize_returns_raw_non_empty_tokens(spark):
    assert evaluate_columns(spark, ["  A,\tb\x0bc "], tokenize("text")) == [
        (["A,", "b\x0bc"],)
    ]


def test_very_long_text_is_not_truncated(spark):
    text = "a" + "-" * 300_000 + "bc " * 100_000 + "last"
    assert evaluate_columns(spark, [text], words("text"), has_word("text")) == [
        (["last"], True)
    ]


@fuzz_settings
@given(texts=text_batches)
def test_words_match_reference_implementation(spark, texts):
    expected = [(plain.words(text), bool(plain.words(text))) for text in texts]
    assert evaluate_columns(spark, texts, words("text"), has_word("text")) == expected


@fuzz_settings
@given(texts=text_batches)
def test_lines_split_at_last_tab(spark, texts):
    parsed = F.struct(lines.extract_author("text"), lines.extract_quote("text"))
    actual = evaluate_columns(spark, texts, F.when(lines.is_quote_line("text"), parsed))
    assert actual == [(plain.split_line(text),) for text in texts]


def test_classify_line_measures_author_length_in_utf16_code_units(spark):
    expected = {
        "": "no_tab",
        EMOJI: "no_tab",
        "\tquote": "short_author",
        "\N{EURO SIGN}\tquote": "short_author",
        f"{EMOJI}\tquote": "ok",
        "X\t\t": "ok",
    }
    assert evaluate_columns(
        spark, expected, "text", lines.classify_line("text")
    ) == list(expected.items())


@fuzz_settings
@given(authors=text_batches)
def test_line_formats_round_trip_any_author(spark, authors):
    word, n = F.lit("word"), F.lit(2**40)
    word_line = layouts.format_word_line("text", word)
    profile_line = layouts.format_profile_line(
        layouts.full_label("text"), layouts.format_with_count(word, n)
    )
    parsed = [
        F.struct(
            *layouts.parse_total_line(layouts.format_total_line("text", n), "author")
        ),
        F.struct(*layouts.parse_word_line(word_line)),
        F.struct(*layouts.parse_count_line(layouts.format_with_count(word_line, n))),
        F.struct(*layouts.parse_profile_line(profile_line)),
    ]
    assert evaluate_columns(spark, authors, *parsed) == [
        (
            (author, 2**40),
            (author, "word"),
            (author, "word", 2**40),
            (author, f"word : \t{2**40}"),
        )
        for author in authors
    ]


def test_legacy_labels(spark):
    labels = {
        "Cato": "Cat=>",
        "Tab\tBed": "Ta=>",
        "Q\tR": None,
        EMOJI: "=>",
        f"A{EMOJI}": "A=>",
    }
    assert evaluate_columns(
        spark, labels, "text", layouts.legacy_label("text")
    ) == list(labels.items())
