"""Test the models against brute-force baselines and synthetic datasets with known structure."""

import random
from collections import Counter, defaultdict
from heapq import nlargest
from itertools import product
from math import log, log1p

import numpy as np
import pytest

from quotemill.models import attribution, queries, similarity
from quotemill.models.attribution import AuthorModel
from quotemill.models.clusters import cluster_authors
from quotemill.models.similarity import similar_authors
from quotemill.operators.counts import author_word_counts
from tests.support import plain, samples
from tests.support.results import make_quotes_df, collect_sorted_rows, read_table_rows

SUBJECTS = ("sea", "sky", "war", "art")


@pytest.fixture(params=["small_dir", "data_dir", "odd_dir"])
def folder(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def read_quote_pairs(data_dir):
    return plain.quotes(
        line["line_text"] for line in read_table_rows(data_dir, "quote_lines")
    )


def make_quotes_by_subject():
    """Generate quotes mixing common words with words prefixed by each author's single subject."""
    rng = random.Random(1)
    pairs = []
    for _ in range(1500):
        subject = rng.choice(SUBJECTS)
        words = [subject + word for word in rng.sample(samples.VOCABULARY[:12], 4)]
        words += rng.choices(samples.VOCABULARY[:30], k=4)
        rng.shuffle(words)
        pairs.append((f"{subject} writer {rng.randrange(150)}", " ".join(words)))
    return pairs + plain.quotes(samples.EDGE_CASE_LINES)


def cosine_sum_ratio(rows, pairs):
    vectors = plain.unit_vectors(pairs, log)
    cosines_by_author = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.neighbour_rank):
        assert row.author != row.neighbour and row.cosine > 0
        assert row.cosine == pytest.approx(
            plain.dot(vectors[row.author], vectors[row.neighbour])
        )
        cosines_by_author[row.author].append(row.cosine)
        assert row.neighbour_rank == len(cosines_by_author[row.author]) <= 5
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(
        cosines == sorted(cosines, reverse=True)
        for cosines in cosines_by_author.values()
    )
    optimal_sum = sum(
        sum(
            nlargest(
                5,
                (
                    plain.dot(vec, other)
                    for other in vectors.values()
                    if other is not vec
                ),
            )
        )
        for vec in vectors.values()
    )
    return sum(row.cosine for row in rows) / optimal_sum


def test_similar_authors_approximates_brute_force(spark, folder):
    rows = queries.similar_authors(spark, folder).collect()
    assert cosine_sum_ratio(rows, read_quote_pairs(folder)) >= 0.93


def test_similarity_search_widens_until_min_quality_is_met(spark):
    pairs = plain.quotes(samples.EDGE_CASE_LINES + samples.random_lines(200))
    counts_df = author_word_counts(make_quotes_df(spark, pairs))
    narrow_rows = similar_authors(counts_df, min_quality=0, width=2).collect()
    assert cosine_sum_ratio(narrow_rows, pairs) < 0.99
    widened_rows = similar_authors(counts_df, min_quality=1, width=2).collect()
    assert cosine_sum_ratio(widened_rows, pairs) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
def test_similarity_is_exact_when_hot_author_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SUITORS_PER_TASK", 5)
    words = samples.VOCABULARY[:60]
    pairs = [("Prolific", " ".join(["time"] * 60 + words)), ("Apart", "alone")]
    pairs += [(word.title(), f"time {word}") for word in words]
    rows = similar_authors(author_word_counts(make_quotes_df(spark, pairs))).collect()
    assert cosine_sum_ratio(rows, pairs) == pytest.approx(1)
    assert sum(row.neighbour == "Prolific" for row in rows) == 60


def test_ratio_lower_bound_accounts_for_sampling_error():
    optimal = np.ones(100)
    achieved = np.repeat([0.0, 1.0], [5, 95])
    assert similarity.ratio_lower_bound(achieved, optimal, 100) == 0.95
    assert similarity.ratio_lower_bound(achieved, optimal, 10**6) == pytest.approx(
        0.899, abs=1e-3
    )


def test_small_vocabulary_can_seed_a_cluster(spark):
    pairs = [(f"Large {n}", " ".join(samples.VOCABULARY[:30])) for n in range(10)]
    pairs += [(f"Small {n}", "quite other words") for n in range(3)]
    rows = cluster_authors(
        author_word_counts(make_quotes_df(spark, pairs)), k=2
    ).collect()
    assert {(row.author[:5], row.cluster_no) for row in rows} == {
        ("Large", 0),
        ("Small", 1),
    }


def test_clusters_converge_and_beat_random_baseline(spark, folder):
    vectors = plain.unit_vectors(read_quote_pairs(folder), log1p)
    rows = queries.author_clusters(spark, folder).collect()
    assert sorted(row.author for row in rows) == sorted(vectors)

    def sq_distances_to_centroid(authors):
        centroid = Counter()
        for author in authors:
            centroid.update(
                {
                    word: weight / len(authors)
                    for word, weight in vectors[author].items()
                }
            )
        offset = 1 + plain.dot(centroid, centroid)
        return {
            author: offset - 2 * plain.dot(vec, centroid)
            for author, vec in vectors.items()
        }

    distances = {
        cluster_no: sq_distances_to_centroid(
            [row.author for row in rows if row.cluster_no == cluster_no]
        )
        for cluster_no in {row.cluster_no for row in rows}
    }
    assert set(distances) <= set(range(20))
    n_misassigned = 0
    for author, cluster_no, sq_distance in rows:
        assert sq_distance == pytest.approx(distances[cluster_no][author], abs=1e-9)
        n_misassigned += any(
            other[author] < sq_distance - 1e-9 for other in distances.values()
        )
    assert n_misassigned <= 0.05 * len(rows)
    explained_variance = 1 - sum(r.sq_distance for r in rows) / sum(
        sq_distances_to_centroid(vectors).values()
    )
    assert explained_variance >= 1.05 * 19 / (len(rows) - 1)


def test_holdout_predictions_match_naive_bayes(spark, folder):
    quotes = {
        line["line_id"]: parts
        for line in read_table_rows(folder, "quote_lines")
        if (parts := plain.split_line(line["line_text"])) and plain.words(parts[1])
    }
    score_authors = plain.naive_bayes(
        quote for line_id, quote in quotes.items() if line_id % 5
    )
    candidates = set(score_authors(""))
    holdout_ids = [
        n for n, (author, _) in quotes.items() if n % 5 == 0 and author in candidates
    ]
    report_df = queries.author_attribution_holdout(spark, folder)
    rows = report_df.collect()
    accuracy = report_df.schema["is_correct"].metadata["share_correct"]
    assert accuracy == pytest.approx(sum(row.is_correct for row in rows) / len(rows))
    assert sorted(row.line_id for row in rows) == sorted(holdout_ids)
    for line_id, author, predicted_author, is_correct in rows:
        expected = score_authors(quotes[line_id][1])
        assert author == quotes[line_id][0]
        assert expected[predicted_author] == pytest.approx(
            max(expected.values()), abs=1e-8
        )
        assert is_correct == (author == predicted_author)


def test_attribution_breaks_ties_by_author_name(spark):
    model = AuthorModel(
        make_quotes_df(spark, [("Bo", "time"), ("Ann", "tide"), ("Wordless", "no")])
    )
    unlabeled_df = make_quotes_df(
        spark, [(None, text) for text in ("time tide", "unknown", "time", "")]
    )
    predictions_df = model.predict(unlabeled_df, "line_id").drop("score")
    assert collect_sorted_rows(predictions_df) == [(0, "Ann"), (1, "Ann"), (2, "Bo")]


def test_attribution_with_maximum_number_of_candidates(spark):
    unique_words = [
        "".join(parts) for parts in product(samples.VOCABULARY[:100], "abcde")
    ]
    quotes_df = make_quotes_df(
        spark, [(word.title(), f"{word} time") for word in unique_words]
    )
    rows = AuthorModel(quotes_df).predict(quotes_df, "line_id", "author").collect()
    assert len(rows) == 500
    assert all(row.predicted_author == row.author for row in rows)


@pytest.mark.usefixtures("as_if_large")
def test_attribution_has_no_shuffle_after_exploding_candidates(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(attribution, "_N_COMMON_WORDS", 3)
    pairs = plain.quotes(samples.random_lines(100))
    quotes_df = make_quotes_df(spark, pairs)
    predictions_df = AuthorModel(quotes_df).predict(quotes_df, "line_id")
    predictions_df.explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition(
        "Generate inline"
    )
    assert generate_node and "Exchange" not in downstream_plan
    score_authors = plain.naive_bayes(pairs)
    for line_id, _, score in predictions_df.collect():
        assert score == pytest.approx(max(score_authors(pairs[line_id][1]).values()))


def test_attribution_without_candidates(spark):
    train_df = make_quotes_df(spark, [(f"Writer {n}", "time") for n in range(3)])
    predictions_df = AuthorModel(train_df, one_in=2).predict(
        make_quotes_df(spark, [(None, "time")]), "line_id"
    )
    assert collect_sorted_rows(predictions_df) == [(0, None, None)]
