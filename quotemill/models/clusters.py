"""K-means over the authors' full TF-IDF vectors.

Each centroid has one dimension per vocabulary word. MLlib would hold the centroids in a single
process or require feature hashing; here they are stored as a table with one row per word.
"""

from __future__ import annotations

from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotemill.operators.joins import LookupTable
from quotemill.operators.vectors import AuthorVectors, multiply, per_position

# Reassign an author only if the improvement exceeds floating-point noise.
_MIN_GAIN = 1e-12

# Oversampling factor: each batch of seed candidates holds this many per cluster.
_CANDIDATES_PER_SEED = 3


def cluster_authors(
    counts: DataFrame, k: int = 20, tolerance: float = 0.04
) -> DataFrame:
    """Return ``(author, cluster_no, sq_distance)``, with the squared distance to the centroid.

    Iterates until at most a ``tolerance`` fraction of the authors are closer to another centroid.
    Convergence is guaranteed, since every reassignment lowers the sum of squared distances.
    """
    vectors = AuthorVectors(counts, F.log1p)
    seed_no = F.array_position(
        F.lit(_select_seeds(vectors, k)).cast("array<long>"), F.col("id")
    )
    initial = F.when(seed_no > 0, seed_no - 1).cast("int")
    assignments = _materialize_assignments(
        vectors.authors.table.select(
            "id",
            "size",
            "private",
            initial.alias("cluster_no"),
            initial.alias("cluster"),
        ),
        k,
    )
    for iteration in count():
        distances_df = _with_distances(assignments, vectors.entries, k)
        current_dist = F.col("distances")[F.col("cluster")]
        min_dist = F.array_min("distances")
        is_stable = F.coalesce(current_dist <= min_dist + _MIN_GAIN, F.lit(False))
        nearest_cluster = (F.array_position("distances", min_dist) - 1).cast("int")
        assignments = _materialize_assignments(
            distances_df.select(
                "id",
                "size",
                "private",
                F.col("cluster").alias("cluster_no"),
                F.greatest(current_dist, F.lit(0.0)).alias("sq_distance"),
                F.when(is_stable, F.col("cluster"))
                .otherwise(nearest_cluster)
                .alias("cluster"),
            ),
            k,
        )
        n_moved = assignments.totals["n_moved"]
        if iteration and n_moved <= tolerance * vectors.authors.n_rows:
            break
    return vectors.authors.join(assignments.table).select(
        "author", "cluster_no", "sq_distance"
    )


def _select_seeds(vectors: AuthorVectors, k: int) -> list[int]:
    """Return the ids of up to ``k`` authors to use as initial single-member clusters.

    Large vocabularies overlap with the most other authors, but two similar seeds would waste a
    cluster. Seeds are therefore chosen greedily, scoring each author by size times squared cosine
    distance to the nearest seed. Scores never increase, so seeds are drawn from a pool of the top
    candidates until an author outside it could score higher; then all scores are recomputed.
    """
    seeds: list[int] = []
    while len(seeds) < k:
        pool = _top_seed_candidates(vectors, seeds, _CANDIDATES_PER_SEED * k)
        if not pool:
            break
        cosines = _pairwise_cosines(vectors.entries, [author.id for author in pool])
        dists = {author.id: author.gap for author in pool}
        cutoff_score = pool[-1].claim if len(pool) == _CANDIDATES_PER_SEED * k else 0
        best = pool[0]
        while len(seeds) < k and dists[best.id] > _MIN_GAIN:
            seeds.append(best.id)
            dists = {
                i: min(dist, 1 - cosines.get((best.id, i), 0))
                for i, dist in dists.items()
            }
            dists[best.id] = 0
            best = max(pool, key=lambda author: author.size * dists[author.id] ** 2)
            if best.size * dists[best.id] ** 2 < cutoff_score:
                break
    return seeds


def _top_seed_candidates(vectors: AuthorVectors, seeds: list[int], n: int) -> list[Row]:
    """Return the top ``n`` authors by seed score (``claim``).

    Each row includes the cosine distance to the nearest existing seed (``gap``).
    """
    authors = vectors.authors.table.withColumn("gap", F.lit(1.0))
    if seeds:
        seed_entries = vectors.entries.filter(F.col("id").isin(seeds)).drop("n")
        seed_entries = seed_entries.withColumnsRenamed(
            {"id": "seed", "weight": "seed_weight"}
        )
        seed_words = LookupTable(seed_entries, "word_id", weight="n_authors")
        matches = seed_words.join_stored(vectors.entries.drop("n_authors"))
        cosine = F.sum(F.col("weight") * F.col("seed_weight")).alias("cosine")
        cosines = matches.groupBy("id", "seed").agg(cosine)
        max_cosines = cosines.groupBy("id").agg(F.max("cosine").alias("cosine"))
        non_seeds = authors.filter(~F.col("id").isin(seeds)).join(
            max_cosines, "id", "left"
        )
        authors = non_seeds.withColumn("gap", 1 - F.zeroifnull("cosine"))
    scored = authors.withColumn("claim", F.col("size") * F.col("gap") ** 2)
    return (
        scored.filter(F.col("gap") > _MIN_GAIN)
        .orderBy(F.desc("claim"), "author")
        .head(n)
    )


def _pairwise_cosines(
    entries: DataFrame, ids: list[int]
) -> dict[tuple[int, int], float]:
    """Collect the non-zero pairwise cosine similarities for a bounded set of authors."""
    subset = entries.filter(F.col("id").isin(ids)).select("word_id", "id", "weight")
    matches = subset.join(subset.toDF("word_id", "other", "other_weight"), "word_id")
    cosines = matches.groupBy("id", "other").agg(
        F.sum(F.col("weight") * F.col("other_weight"))
    )
    return {(id_a, id_b): cosine for id_a, id_b, cosine in cosines.collect()}


def _materialize_assignments(authors: DataFrame, k: int) -> LookupTable:
    """Materialize each author's current ``cluster_no`` and next ``cluster``, with totals."""
    return LookupTable(
        authors,
        "id",
        weight="size",
        n_members=per_position("count_if(cluster = {0})", k),
        private=per_position("sum(if(cluster = {0}, private, 0))", k),
        n_moved=F.count_if(~F.col("cluster").eqNullSafe(F.col("cluster_no"))),
    )


def _with_distances(assignments: LookupTable, entries: DataFrame, k: int) -> DataFrame:
    """Add ``distances``: the squared distance to each centroid, infinite for empty clusters."""
    by_word = assignments.join_stored(entries).groupBy("word_id")
    cluster_sums = LookupTable(
        by_word.agg(
            per_position("sum(if(cluster = {0}, weight, 0))", k).alias("vector"),
            F.count("*").alias("n_users"),
        ),
        "word_id",
        weight="n_users",
        shared=per_position("coalesce(sum(vector[{0}] * vector[{0}]), 0)", k),
    )
    n_members = assignments.totals["n_members"]
    cluster_stats = zip(
        n_members, cluster_sums.totals["shared"], assignments.totals["private"]
    )
    sq_norms = [
        (shared + private) / n**2 if n else inf for n, shared, private in cluster_stats
    ]

    def sq_distance(sq_norm: Column, index: Column) -> Column:
        private = F.when(F.col("cluster") == index, F.col("private")).otherwise(0)
        dot_product = F.zeroifnull(F.col("vector")[index]) + private
        return (
            1
            + sq_norm
            - 2 * dot_product / F.greatest(F.lit(n_members)[index], F.lit(1))
        )

    products = assignments.table.join(
        multiply(entries, "id", cluster_sums, k), "id", "left"
    )
    return products.withColumn("distances", F.transform(F.lit(sq_norms), sq_distance))
