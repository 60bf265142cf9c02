import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.operators import counts, profiles
from quotemill.operators.graph import connected_components, pagerank
from quotemill.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from quotemill.operators.quotes import select_as_quotes
from quotemill.workspace import materialize
from tests.support import plain, samples
from tests.support.fixtures import settings
from tests.support.results import sort_rows, make_quotes_df, collect_sorted_rows


def test_counts_support_arbitrary_key_and_text_columns(spark):
    rows = [("", "some text"), ("b", None), (None, "nobody"), ("", "text")]
    source_df = spark.createDataFrame(rows, "shelf STRING, body STRING")
    quotes_df = select_as_quotes(source_df, "shelf", "body")
    assert collect_sorted_rows(counts.quote_counts(quotes_df)) == [("", 2), ("b", 1)]
    assert collect_sorted_rows(counts.author_word_counts(quotes_df)) == [
        ("", "some", 1),
        ("", "text", 2),
    ]


def test_profile_sections_concatenate_to_full_profiles(spark):
    pairs = plain.quotes(samples.EDGE_CASE_LINES + samples.random_lines(100))
    sections_df = profiles.build_profile_sections(
        counts.author_word_counts(make_quotes_df(spark, pairs)), 2
    )
    actual = {}
    for section in sorted(sections_df.collect()):
        actual.setdefault(section.author, []).extend(section.words)
    expected = plain.vocabularies(pairs)
    assert actual == {
        author: sorted(word_counts.items()) for author, word_counts in expected.items()
    }


@pytest.fixture
def skewed(spark):
    row_id = F.col("id")
    key = F.when(row_id < 2000, "hot").when(
        row_id > 2010, (row_id % 1500).cast("string")
    )
    return spark.range(6000).withColumn("key", key)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(skewed, how):
    lookup_df = counts.count_by(skewed, "key").filter(~F.col("key").endswith("7"))
    joined_df = LookupTable(lookup_df, "key", weight="n").join(skewed, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_spreads_hot_key_across_partitions(skewed):
    joined_df = LookupTable(counts.count_by(skewed, "key"), "key", weight="n").join(
        skewed
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 1200, 1, 12).select(F.lit("hot").alias("key"))
    joined_df = LookupTable(
        counts.count_by(duplicates_df, "key"), "key", weight="n"
    ).join(duplicates_df)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 1200 and max(partition_sizes.values()) < 1200


def test_broadcast_depends_on_uncompressed_size(spark):
    def make_lookup(length):
        return LookupTable(
            spark.range(10).withColumn("text", F.repeat(F.lit("a"), length)), "id"
        )

    with settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert make_lookup(10).is_small
        assert not make_lookup(20_000).is_small


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(1).sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    cycle = nodes[890:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_rows(components_df) == sort_rows(expected)


def test_pagerank_with_hub_split_into_multiple_slices(spark):
    n_leaves = 5000
    edges_df = spark.range(1, n_leaves + 1).select(
        F.lit(0).cast("long"), "id", F.lit(2)
    )
    ranks_df = pagerank(edges_df.toDF("a", "b", "weight"), 7, 0.85)
    scores = {row.node: row.score for row in ranks_df.collect()}
    hub_score = leaf_score = 1 / (n_leaves + 1)
    for _ in range(7):
        teleport = 0.15 / (n_leaves + 1)
        hub_score, leaf_score = (
            teleport + 0.85 * leaf_score * n_leaves,
            teleport + 0.85 * hub_score / n_leaves,
        )
    assert scores == pytest.approx(
        {0: hub_score, **dict.fromkeys(range(1, n_leaves + 1), leaf_score)}
    )
