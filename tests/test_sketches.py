"""Test sketch estimates against exact counts on the shared and edge-case datasets."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.analytics import queries, sketches
from quotemill.sources.tables import read_quotes
from tests.support import plain
from tests.support.results import collect_sorted_rows, read_table_rows


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def quotes(folder):
    return [
        SimpleNamespace(**line, author=parts[0], words=plain.words(parts[1]))
        for line in read_table_rows(folder, "quote_lines")
        if (parts := plain.split_line(line["line_text"]))
    ]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_author_vocabulary(spark, folder, quotes):
    words_by_author = defaultdict(list)
    for quote in quotes:
        words_by_author[quote.author] += quote.words
    rows = queries.approx_author_vocabulary(spark, folder).collect()
    assert {row.author: row.n_words for row in rows} == {
        a: len(w) for a, w in words_by_author.items() if w
    }
    for row in rows:
        assert 1 <= row.distinct_estimate <= row.n_words
        assert is_close(row.distinct_estimate, len(set(words_by_author[row.author])))


def assert_frequent_words(rows, exact_counts, n_total):
    assert {word for word, n in exact_counts.items() if n >= 0.001 * n_total} <= {
        r.word for r in rows
    }
    for row in rows:
        assert row.n_total == n_total
        assert exact_counts[row.word] >= 0.0008 * n_total
        assert abs(row.n_estimate - exact_counts[row.word]) <= 0.0001 * n_total


def test_frequent_words(spark, folder, quotes):
    exact_counts = Counter(word for quote in quotes for word in quote.words)
    rows = queries.approx_frequent_words(spark, folder).collect()
    assert_frequent_words(rows, exact_counts, exact_counts.total())


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    n_total = 1_000_000
    word_id = F.when(F.col("id") % 2 == 0, F.col("id") % 1000).otherwise(F.col("id"))
    word = F.concat(
        F.lit("word"), F.translate(word_id.cast("string"), "0123456789", "abcdefghij")
    )
    quotes_df = spark.range(n_total).select(word.alias("quote_text"))
    exact_counts = Counter(
        dict(quotes_df.groupBy("quote_text").count().filter("count > 1").collect())
    )
    assert set(exact_counts.values()) == {n_total // 1000}
    assert_frequent_words(
        sketches.frequent_words(quotes_df).collect(), exact_counts, n_total
    )


def test_quote_length_quantiles(spark, folder, quotes):
    lengths = defaultdict(list)
    for quote in quotes:
        lengths[quote.feed].append(len(quote.words))
    rows = queries.approx_quote_length_quantiles(spark, folder).collect()
    assert Counter(row.feed for row in rows) == dict.fromkeys(lengths, 5)
    for feed, pct, n_quotes, estimate in rows:
        assert n_quotes == len(lengths[feed])
        assert estimate in lengths[feed]
        assert sum(n < estimate for n in lengths[feed]) <= (pct + 0.1) / 100 * n_quotes
        assert sum(n <= estimate for n in lengths[feed]) >= (pct - 0.1) / 100 * n_quotes


def test_rolling_vocabulary(spark, folder, quotes):
    rows = queries.approx_rolling_vocabulary(spark, folder).collect()
    assert sorted(row.landed_day for row in rows) == sorted(
        {q.landed_at.date() for q in quotes}
    )
    for row in rows:
        window_quotes = [
            q for q in quotes if 0 <= (row.landed_day - q.landed_at.date()).days < 30
        ]
        assert row.n_quotes == len(window_quotes)
        assert is_close(
            row.words_estimate, len({word for q in window_quotes for word in q.words})
        )
        assert is_close(row.authors_estimate, len({q.author for q in window_quotes}))


def test_incremental_summaries_match_full_recompute(spark, odd_dir, tmp_path):
    quotes_df = read_quotes(spark, odd_dir)
    is_first_batch = F.col("line_id") < 100
    sketches.write_daily_summaries(quotes_df.filter(is_first_batch), str(tmp_path))
    sketches.write_daily_summaries(
        quotes_df.filter(~is_first_batch), str(tmp_path), mode="append"
    )
    expected_df = queries.approx_rolling_vocabulary(spark, odd_dir)
    assert collect_sorted_rows(
        sketches.rolling_vocabulary(spark, str(tmp_path))
    ) == collect_sorted_rows(expected_df)
