import random
from collections import Counter
from itertools import combinations

import pytest

from quotemill.analytics import search
from quotemill.analytics.spellings import group_author_spellings
from quotemill.analytics.vocabulary import top_words
from quotemill.analytics.word_sets import frequent_word_sets
from tests.support import plain, samples
from tests.support.results import (
    make_quotes_df,
    collect_sorted_rows,
    corrupt_files_without_value,
)


def collect_name_groups(spark, names):
    counts_df = spark.createDataFrame(
        [(name, 1) for name in names], "author STRING, n BIGINT"
    )
    groups = {}
    for row in group_author_spellings(counts_df).collect():
        groups.setdefault(row.main_author, set()).add(row.author)
    return {frozenset(group) for group in groups.values()}


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_groups_author_spelling_variants(spark):
    expected = [
        {
            "Mira Holt",
            "MIRA HOLT.",
            "Mira Holtz",
            "Mira Boltz",
            f"Mira Bolt{samples.EMOJI}",
        },
        {"Mira Hol", "mirahol"},
        {"Mira Hal"},
        {"Mria Holt"},
        {"\xc9mile"},
        {"\xe9mile"},
        {"--"},
        {"??"},
    ]
    assert collect_name_groups(spark, set().union(*expected)) == set(
        map(frozenset, expected)
    )


def test_spelling_groups_of_long_names_match_pairwise_comparison(spark):
    rng = random.Random(1)
    names = set()
    for length in (8, 9, 47, 48, 49, 95, 96, 97, 150):
        for position in sorted({0, 1, 46, 47, 48, 49, 95, 96, length - 1, length}):
            for n_deleted, inserted in ((0, "z"), (1, ""), (1, "z"), (2, "zz")):
                name = "".join(rng.choices("abc", k=length))
                names |= {
                    name,
                    name[:position] + inserted + name[position + n_deleted :],
                }
    group_by_name = {name: frozenset([name]) for name in names}
    for left, right in combinations((name for name in names if len(name) >= 8), 2):
        if abs(len(left) - len(right)) <= 1 and is_one_edit_apart(left, right):
            merged = group_by_name[left] | group_by_name[right]
            group_by_name.update(dict.fromkeys(merged, merged))
    assert collect_name_groups(spark, names) == set(group_by_name.values())


def test_top_words_handles_very_long_quote(spark):
    quotes_df = make_quotes_df(
        spark, [("Ann", "tide " * 100_000 + "time " * 100_000), ("Bo", "time")]
    )
    assert collect_sorted_rows(top_words(quotes_df)) == [
        ("tide", 2, 100_000, 1, 1),
        ("time", 1, 100_001, 2, 2),
    ]


def test_frequent_word_sets_match_brute_force_counts(spark):
    pairs = plain.quotes(samples.EDGE_CASE_LINES + samples.random_lines(400))
    baskets = [
        sorted(set(plain.words(quote))) for _, quote in pairs if plain.words(quote)
    ]
    itemset_counts = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    expected = {
        " ".join(itemset): n
        for itemset, n in itemset_counts.items()
        if n * 25 >= len(baskets)
    }
    actual = frequent_word_sets(make_quotes_df(spark, pairs), one_in=25).collect()
    assert {row.word_set: row.n_quotes for row in actual} == expected
    assert {row.n_words for row in actual} == {2, 3, 4}


@pytest.mark.usefixtures("as_if_large")
def test_index_lookup_skips_unrelated_files(spark, tmp_path):
    search.write_position_index(
        make_quotes_df(spark, [("Old", "zebra")]), str(tmp_path)
    )
    quotes_df = make_quotes_df(
        spark, [("Ann", "time and tide, time"), ("Bo", "about time")]
    )
    search.write_position_index(quotes_df, str(tmp_path))
    assert (
        collect_sorted_rows(search.read_position_index(spark, str(tmp_path), "zebra"))
        == []
    )

    assert corrupt_files_without_value(tmp_path, "word", "time") > 0
    assert collect_sorted_rows(
        search.read_position_index(spark, str(tmp_path), "time")
    ) == [
        ("time", 0, "Ann", 2, [1, 3]),
        ("time", 1, "Bo", 1, [2]),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_index_build_scans_quotes_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    quotes_df = make_quotes_df(spark, plain.quotes(samples.random_lines(50)))
    search.write_position_index(
        quotes_df.mapInArrow(count_rows, quotes_df.schema), str(tmp_path)
    )
    assert rows_read.value == 50
