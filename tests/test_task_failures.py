"""Results and observed metrics must not change when tasks fail mid-execution and are retried."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotemill.analytics.vocabulary import cumulative_word_coverage
from quotemill.operators.counts import word_counts
from quotemill.operators.joins import LookupTable
from quotemill.plans.reports import write_author_words
from quotemill.sinks.store import Store, Table
from tests.support import plain, samples
from tests.support.results import make_quotes_df, collect_sorted_rows, read_output_lines

QUOTE_PAIRS = plain.quotes(samples.EDGE_CASE_LINES + samples.random_lines(100))

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def quotes(spark):
    return make_quotes_df(spark, QUOTE_PAIRS)


@pytest.fixture
def flaky_quotes(quotes):
    """Return a quotes DataFrame whose tasks emit all rows and then fail on their first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    return quotes.mapInArrow(fail_once, quotes.schema)


def test_retries_do_not_double_count_lookup_table_metrics(flaky_quotes):
    lookup = LookupTable(flaky_quotes, "line_id", total=F.sum("line_id"))
    assert lookup.n_rows == lookup.table.count() == len(QUOTE_PAIRS)
    assert lookup.totals == {"total": sum(range(len(QUOTE_PAIRS)))}


def test_retries_do_not_change_global_ranks(quotes, flaky_quotes):
    expected = collect_sorted_rows(cumulative_word_coverage(word_counts(quotes)))
    assert (
        collect_sorted_rows(cumulative_word_coverage(word_counts(flaky_quotes)))
        == expected
    )


def test_report_writes_each_line_exactly_once(flaky_quotes, tmp_path):
    write_author_words(flaky_quotes, str(tmp_path))
    assert Counter(read_output_lines(tmp_path)) == Counter(
        map("\t".join, plain.occurrences(QUOTE_PAIRS))
    )


def test_commit_writes_each_row_exactly_once(spark, quotes, flaky_quotes, tmp_path):
    store = Store(spark, str(tmp_path), {"quotes": Table(quotes.schema.toDDL())})
    store.commit(quotes=flaky_quotes)
    assert collect_sorted_rows(store.read("quotes")) == collect_sorted_rows(quotes)
