from math import inf, nan

import numpy as np
import pytest

from quotemill.llm.embedding_dedup import HashFamily, embedding_components
from quotemill.llm.queries import embedding_near_dedup
from tests.llm.support import min_reachable_ids
from tests.support.results import sort_rows, collect_sorted_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )
    return df.selectExpr("*", "1 AS node", "2 AS digest", "3 AS n_links", "4 AS bucket")


def unit(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**11])
def test_lsh_collides_at_threshold_and_rarely_for_unrelated_pairs(n_vectors):
    base, unrelated = map(unit, np.random.default_rng(1).normal(size=(2, 3000, 64)))
    orthogonal = unit(unrelated - base * (base * unrelated).sum(axis=1, keepdims=True))
    similar = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    family = HashFamily.tuned(n_vectors, 0.98, 1e-3)
    assert (family.cells(base) == family.cells(similar)).any(axis=1).mean() >= 0.99
    assert (family.cells(base) == family.cells(unrelated)).mean() <= 2 / min(
        n_vectors, 10**4
    )


@pytest.mark.usefixtures("as_if_large")
def test_dense_cluster_near_threshold_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 16))[np.maximum(rng.integers(-40, 40, 300), 0)]
    points = (unit(centroids) + rng.normal(0, 0.035, (300, 16))) * rng.uniform(
        1, 9, (300, 1)
    )
    labels = rng.integers(0, 2, 300)
    adjacency = (unit(points) @ unit(points).T >= 0.98) & (labels[:, None] == labels)
    expected = zip(
        range(300),
        (adjacency.sum(axis=1) - 1).tolist(),
        min_reachable_ids(range(300), adjacency),
    )
    vectors_df = make_vectors_df(
        spark, zip(range(300), points.tolist(), labels.tolist())
    )
    assert collect_sorted_rows(
        embedding_components(vectors_df, miss_rate=1e-6, block_nodes=16)
    ) == sort_rows(expected)


def test_query_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    singletons = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(40, [1.0, 0.0], None), (41, [1.0, 0.0], None), (42, [1.0, 0.0], 2)]
    singletons += [(43, [1.0, 0.0, 0.0], 1), (44, [-1.0, 0.0], 1)]
    duplicates = [(5, [1.0, 0.0], 1)] * 2 + [
        (7, [1e300, 1e298], 1),
        (None, [1e-300, 0.0], 1),
    ]
    make_vectors_df(spark, singletons + duplicates).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [(i, 0, i, True) for i, _, _ in singletons] + [
        (i, 3, 5, i == 5) for i, _, _ in duplicates
    ]
    assert collect_sorted_rows(embedding_near_dedup(spark, str(tmp_path))) == sort_rows(
        expected
    )


def test_empty_table(spark):
    assert collect_sorted_rows(embedding_components(make_vectors_df(spark, []))) == []
