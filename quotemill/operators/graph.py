"""Iterative algorithms on undirected graphs, represented as edge lists ``(a, b)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import LookupTable, get_shuffle_partitions
from quotemill.workspace import materialize

# A node's incoming edges are co-located in salted slices of about this size, so the edges of a
# high-degree node are spread over many tasks.
_SLICE_SIZE = 2048


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan."""
    pairs = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(F.inline(pairs), *edges.drop("a", "b").columns)


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct edges ``(a, b, weight)``.

    Returns ``(node, n_neighbours, strength, score)``, where ``strength`` is the sum of a node's
    edge weights. Scores are initialized uniformly and sum to one. Each iteration is one join and
    one aggregation on numeric node ids, starting from materialized scores. Edges from high-degree
    nodes stay in their stored partitions; only the rest are shuffled.
    """
    edges = materialize(edges)
    by_node = symmetrize_edges(edges).groupBy(F.col("a").alias("node"))
    degrees = by_node.agg(
        F.count("*").alias("n_neighbours"), F.sum("weight").alias("strength")
    )
    indexed = degrees.withColumn("id", F.monotonically_increasing_id())
    nodes = LookupTable(indexed, "node", weight="n_neighbours")
    directed_edges = materialize(_index_directed_edges(edges, nodes))

    uniform_score = 1 / max(nodes.n_rows, 1)
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("rate") * F.col("weight")
    )
    scores = nodes.table.select("id", F.lit(uniform_score).alias("score"), "strength")
    for _ in range(iterations):
        rates = scores.select("id", (F.col("score") / F.col("strength")).alias("rate"))
        contributions = (
            nodes.keyed_by("id").with_values(rates).join_stored(directed_edges)
        )
        scores = contributions.groupBy(F.col("target").alias("id")).agg(
            next_score.alias("score"), F.sum("weight").alias("strength")
        )
    return nodes.table.join(scores.drop("strength"), "id").drop("id")


def _index_directed_edges(edges: DataFrame, nodes: LookupTable) -> DataFrame:
    """Return every edge in both directions as ``(id, target, weight)``, using numeric node ids."""
    renamed = edges.toDF("node_a", "node_b", "weight")
    enriched = nodes.join_stored(nodes.join_stored(renamed, suffix="_a"), suffix="_b")

    def build_edge(source: str, target: str) -> Column:
        n_slices = F.ceil(F.col(f"n_neighbours_{target}") / _SLICE_SIZE)
        return F.struct(
            F.col(f"id_{source}").alias("id"),
            F.col(f"id_{target}").alias("target"),
            "weight",
            F.pmod(F.hash(f"id_{source}"), n_slices).alias("slice"),
        )

    directed = enriched.select(
        F.inline(F.array(build_edge("a", "b"), build_edge("b", "a")))
    )
    partitioned = directed.repartition(
        get_shuffle_partitions(directed), "target", "slice"
    )
    return partitioned.drop("slice").sortWithinPartitions("target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain needs only a logarithmic number of passes.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = materialize(links.distinct())
    while True:
        directed = symmetrize_edges(links)
        to_smaller = F.col("b") < F.col("a")
        node_stats = LookupTable(
            directed.groupBy("a").agg(
                F.min(F.least("a", "b")).alias("smallest"),
                F.count("*").alias("degree"),
                F.bool_or(to_smaller).alias("has_parent"),
            ),
            "a",
            weight="degree",
            unsettled=F.count_if(F.col("has_parent") & (F.col("degree") > 1)),
        )
        if not node_stats.totals["unsettled"]:
            return links.toDF("node", "root")
        large_star = (
            node_stats.join(directed.filter(~to_smaller))
            .select("b", "smallest")
            .toDF("a", "b")
        )
        links = materialize(_small_star(large_star))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node ``a`` and all its smaller neighbours ``b`` to the smallest of them."""
    parents = links.groupBy("a").agg(
        F.min("b").alias("smallest"), F.count("*").alias("degree")
    )
    joined = LookupTable(parents, "a", weight="degree").join(links)
    node = F.when(F.col("b") == F.col("smallest"), F.col("a")).otherwise(F.col("b"))
    return joined.select(node.alias("a"), F.col("smallest").alias("b")).distinct()
