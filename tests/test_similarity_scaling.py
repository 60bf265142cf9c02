"""Test author similarity results and partitioning as the number of authors grows."""

from math import log

import pytest
from pyspark.sql import functions as F

from quotemill.models import queries, similarity
from quotemill.operators.counts import author_word_counts
from quotemill.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from quotemill.operators.sizing import TASK_TEXT_SETTING
from tests.support.fixtures import settings
from tests.support.results import collect_sorted_rows

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
COUNTS_SCHEMA = "author STRING, word STRING, n BIGINT"


def test_prolific_authors_do_not_displace_nearest_neighbour(spark):
    count_rows = [("Ann", "time", 1), ("Bob", "time", 1)]
    count_rows += [
        (f"Prolific {n}", *word_count)
        for n in range(20)
        for word_count in (("time", 16), (f"own{n}", 48))
    ]
    count_rows += [(f"Apart {n}", f"alone{n}", 1) for n in range(40_000)]
    narrow_search_df = similarity.similar_authors(
        spark.createDataFrame(count_rows, COUNTS_SCHEMA), min_quality=0
    )
    top_match = narrow_search_df.filter("author = 'Ann' AND neighbour_rank = 1").first()
    assert (top_match.neighbour, top_match.cosine) == ("Bob", pytest.approx(1))


@pytest.mark.parametrize("limit", ["0", "2000", "100000"])
def test_join_gathered_matches_regular_join_and_colocates_groups(spark, limit):
    lookup_rows = [(n, n or None, [n] if n % 5 else None) for n in range(41)]
    lookup_df = spark.createDataFrame(lookup_rows, "key INT, n INT, list ARRAY<INT>")
    left_df = spark.createDataFrame(
        list(enumerate([*range(45), None] * 2)), "at INT, key INT"
    )
    left_df = left_df.withColumn("owner", F.col("at") % 7)
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = LookupTable(lookup_df, "key", weight="n").join_gathered(
            left_df, "owner"
        )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(lookup_df, "key")
    )
    assert len(set(joined_df.select("owner", F.spark_partition_id()).collect())) == 7


def test_word_counts_are_partitioned_by_author_for_large_input(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "similar_authors", lambda df: df)
    expected = collect_sorted_rows(queries.similar_authors(spark, small_dir))
    with settings(spark, {TASK_TEXT_SETTING: "20000"}):
        counts_df = queries.similar_authors(spark, small_dir)
    assert collect_sorted_rows(counts_df) == expected
    author_partitions = (
        counts_df.select("author", F.spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert len({row.task for row in author_partitions}) > 8
    assert len(author_partitions) < 1.5 * len({row.author for row in author_partitions})
