"""Compute connected components from near-duplicate candidate buckets without materializing pairs.

A *node* represents all rows with the same fingerprint or vector. Large buckets are split into
blocks, and each pair of blocks forms a *tile*, so no task holds more than two blocks at a time.
A tile emits one row per linked node, regardless of how many links it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import Batches, map_batches, rebatch_by_group
from quotemill.llm.documents import CorpusLookup, store
from quotemill.operators.graph import connected_components
from quotemill.operators.joins import get_shuffle_partitions

BLOCK_NODES = 512

# Takes the row slices of two blocks and returns the block-relative indices of the linked pairs.
Matcher = Callable[[slice, slice], tuple[np.ndarray, np.ndarray]]


def assign_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Add ``tile`` and ``side`` to rows with ``node`` and ``bucket``, dropping singleton buckets.

    ``side`` is -1 or 1 for the two blocks of a tile, and 0 when a block is paired with itself.
    """
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("n_members"))
    size_lookup = CorpusLookup(
        bucket_sizes.filter(F.col("n_members") > 1), "bucket", weight="n_members"
    )
    n_blocks = F.ceil(F.col("n_members") / block_nodes)
    block = F.pmod(F.xxhash64("node"), n_blocks)
    other_block = F.col("other")
    replicated = size_lookup.join(members).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    tile = F.least(block, other_block) * n_blocks + F.greatest(block, other_block)
    side = F.signum(block - other_block).cast("byte")
    return replicated.select(*members.columns, tile.alias("tile"), side.alias("side"))


def link_tiles(
    tiles: DataFrame, matcher_factory: Callable[[pa.RecordBatch], Matcher]
) -> DataFrame:
    """Return ``(node, root, n_links)`` for each linked node in each tile.

    ``root`` is the smallest node reachable within the tile, and ``n_links`` is the sum of
    ``n_rows`` over the node's direct neighbors.
    """

    def link_batches(batches: Batches) -> Iterator[Sequence]:
        for batch, bounds in rebatch_by_group(batches, "bucket", "tile"):
            matcher = matcher_factory(batch)
            nodes, weights, sides = (
                batch[name].to_numpy() for name in ("node", "n_rows", "side")
            )
            summaries = []
            for start, stop in pairwise(bounds.tolist()):
                src, dst = _find_tile_links(matcher, sides, start, stop)
                if len(src):
                    summaries.append(
                        _summarize_tile_links(
                            nodes[start:stop], weights[start:stop], src, dst
                        )
                    )
            if summaries:
                yield map(np.concatenate, zip(*summaries))

    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(tiles), "bucket", "tile"
    )
    sorted_tiles = partitioned_tiles.sortWithinPartitions("bucket", "tile", "side")
    return map_batches(
        sorted_tiles, link_batches, "node BIGINT, root BIGINT, n_links BIGINT"
    )


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` to ``(node, n_rows, first_id)`` rows, dropping singletons.

    ``root`` is the smallest node in the connected component and ``component_id`` is its smallest
    ``first_id``. A singleton is an unlinked node that represents only one row.
    """
    members = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    roots = members.select(F.col("root").alias("node"), "root").distinct()
    joined = nodes.join(members.unionByName(roots), "node", "left")
    clustered = joined.filter(F.col("root").isNotNull() | (F.col("n_rows") > 1))
    clustered = store(clustered.withColumn("root", F.coalesce("root", "node")))
    component_ids = clustered.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n_nodes")
    )
    return (
        CorpusLookup(component_ids, "root", weight="n_nodes")
        .join(clustered)
        .drop("n_nodes", "first_id")
    )


def _find_tile_links(
    matcher: Matcher, sides: np.ndarray, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link once, as a pair of tile-relative indices."""
    if sides[start] == 0:
        src, dst = matcher(slice(start, stop), slice(start, stop))
        return src[src < dst], dst[src < dst]
    n_left = int(np.searchsorted(sides[start:stop], 0))
    if n_left in (0, stop - start):
        return np.empty(0, int), np.empty(0, int)
    src, dst = matcher(slice(start, start + n_left), slice(start + n_left, stop))
    return src, dst + n_left


def _summarize_tile_links(
    nodes: np.ndarray, weights: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's linked nodes, their component roots and their neighbors' total weight."""
    n_links = np.bincount(src, weights[dst], len(nodes)) + np.bincount(
        dst, weights[src], len(nodes)
    )
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, parents, nodes)
    is_linked = n_links > 0
    return (
        nodes[is_linked],
        min_nodes[parents[is_linked]],
        n_links[is_linked].astype(np.int64),
    )
