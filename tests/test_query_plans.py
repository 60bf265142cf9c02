"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from quotemill.catalog import QUERIES
from quotemill.sources.tables import SCHEMAS, read_table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory):
    """Write a dataset with multiple files per table, mimicking the layout of large tables."""
    output_dir = tmp_path_factory.mktemp("split")
    for name in SCHEMAS:
        read_table(spark, small_dir, name).repartition(4).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def plan_of(spark, split_dir, capsys, monkeypatch):
    """Return a function that concatenates a query's intermediate and final executed plans."""
    written_dfs = []
    original_write = DataFrame.write.fget
    recording_write = property(lambda df: written_dfs.append(df) or original_write(df))
    monkeypatch.setattr(DataFrame, "write", recording_write)

    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    def get_query_plans(name):
        result_df = QUERIES[name](spark, split_dir)
        return "".join(map(get_executed_plan, [*written_dfs, result_df]))

    return get_query_plans


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("table_quote_counts", 1),
        ("table_word_counts", 1),
        ("table_author_word_counts", 1),
        ("token_cleaning_report", 1),
        ("approx_author_vocabulary", 1),
        ("input_file_audit", 2),
        ("recurring_phrases", 2),
        ("disputed_quotes", 2),
        ("table_author_profiles", 3),
    ],
)
def test_only_partial_aggregates_are_shuffled(plan_of, name, n_shuffles):
    shuffle_inputs = re.findall(r"- Exchange .*\n(.*)", plan_of(name))
    assert len(shuffle_inputs) == n_shuffles
    assert all("partial_" in node for node in shuffle_inputs)


@pytest.mark.parametrize(
    ("name", "n_passes"),
    [
        ("table_word_counts", 1),
        ("top_words_per_author", 1),
        ("top_authors_per_word", 1),
        ("weekly_rising_words", 1),
        ("recurring_phrases", 1),
        ("disputed_quotes", 1),
        ("author_summary", 1),
        ("word_position_index", 1),
        ("watch_phrase_matches", 1),
        ("ranked_quote_lookup", 1),
        # These deliberately scan the text twice to avoid a large shuffle or materialized table.
        ("top_words", 2),
        ("word_cooccurrence", 2),
    ],
)
def test_quotes_are_tokenized_once_per_pass_in_the_jvm(plan_of, name, n_passes):
    plan = plan_of(name)
    assert (
        len(re.findall(r"regexp_extract_all\((?![\w(]*phrase_text)", plan)) == n_passes
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("table_quote_counts")
    assert "ReadSchema: struct<author:string>" in plan
    assert "PushedFilters: [IsNotNull(author)]" in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_words_per_author",
        "top_authors_per_word",
        "author_signature_words",
        "ranked_quote_lookup",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["word_rank_coverage", "author_summary", "word_share_shift"]
)
def test_global_ranks_and_totals_avoid_single_partition_and_cross_joins(plan_of, name):
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan_of(name))
