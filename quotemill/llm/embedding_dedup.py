"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al. 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table
projects the vectors onto a few Gaussian directions and quantizes the results into buckets. Vectors
that share a bucket in any table are verified by computing their exact cosine similarity.
"""

from __future__ import annotations

from functools import partial
from math import ceil, erf, exp, log, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import lengths_to_offsets, mix64
from quotemill.llm.documents import CorpusLookup, store
from quotemill.llm.linking import (
    BLOCK_NODES,
    Matcher,
    assign_tiles,
    label_components,
    link_tiles,
)

# Bucket width as a multiple of the distance at the similarity threshold.
_RELATIVE_BUCKET_WIDTH = 5.0

# Unrelated unit vectors are approximately orthogonal.
_ORTHOGONAL_DISTANCE = sqrt(2)

# Beyond this many projections per table, the extra tables cost more than smaller buckets save.
_MAX_PROJECTIONS = 20


class HashFamily(NamedTuple):
    """``n_tables`` LSH tables, each with ``n_projections`` projections quantized by ``width``."""

    width: float
    n_projections: int
    n_tables: int
    seed: int = 0

    @classmethod
    def tuned(cls, n_vectors: int, min_cosine: float, miss_rate: float) -> HashFamily:
        """Tune for about one unrelated vector per bucket, with enough tables for ``miss_rate``."""
        radius = max(sqrt(2 - 2 * min_cosine), 1e-3)
        width = _RELATIVE_BUCKET_WIDTH * radius
        required_projections = log(max(n_vectors, 2)) / -log(
            _collision_probability(width / _ORTHOGONAL_DISTANCE)
        )
        n_projections = min(ceil(required_projections), _MAX_PROJECTIONS)
        recall_per_table = (
            _collision_probability(_RELATIVE_BUCKET_WIDTH) ** n_projections
        )
        return cls(
            width, n_projections, ceil(log(miss_rate) / log(1 - recall_per_table))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        rng = np.random.default_rng(self.seed)
        buckets = np.zeros((self.n_tables, len(unit_vectors)), np.uint64)
        for table in buckets:
            directions = rng.standard_normal(
                (self.n_projections, unit_vectors.shape[1])
            )
            shifts = rng.random((self.n_projections, 1))
            for bins in np.floor(directions @ unit_vectors.T / self.width + shifts):
                table[:] = mix64(table + np.uint64(1)) + bins.astype(np.int64).view(
                    np.uint64
                )
        return buckets.T.view(np.int64)


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-3,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` for every ``(vec_id, embedding, label)`` row.

    Two rows are linked if they have the same label and dimension, and a double-precision cosine
    similarity of at least ``min_cosine``. A pair at the threshold is missed with probability at
    most ``miss_rate``, closer pairs far less often, and identical vectors never. ``n_links`` counts
    the other directly linked rows; ``component_id`` is the smallest id in the connected component.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. A row with a null id links normally but never supplies the component id.
    Duplicate rows link to each other. Other columns are ignored. Empty input yields no rows.
    """
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )
    hashed_rows = vectors.select(
        "vec_id",
        "label",
        "embedding",
        F.when(_is_valid_vector(), digest).alias("digest"),
    )
    valid_rows = hashed_rows.filter(F.col("digest").isNotNull())
    distinct_vectors = valid_rows.groupBy("digest", "label", "embedding").agg(
        F.count("*").alias("n_rows"), F.min("vec_id").alias("first_id")
    )
    buckets = _lsh_buckets(HashFamily.tuned(vectors.count(), min_cosine, miss_rate))
    nodes = store(
        distinct_vectors.withColumns(
            {"cells": buckets, "node": F.monotonically_increasing_id()}
        )
    )

    links = store(
        link_tiles(
            _build_tiles(nodes, block_nodes), partial(_make_cosine_matcher, min_cosine)
        )
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1
    components = (
        label_components(nodes.drop("label", "embedding", "cells"), links)
        .join(degrees, "node", "left")
        .select("digest", "n_rows", "component_id", n_links.alias("n_links"))
    )
    component_lookup = CorpusLookup(components, "digest", weight="n_rows")
    # Invalid rows bypass the join to avoid skew on the null key.
    invalid_rows = hashed_rows.filter(F.col("digest").isNull()).select("vec_id")
    joined = component_lookup.join(valid_rows.select("vec_id", "digest"), "left")
    return joined.unionByName(invalid_rows, allowMissingColumns=True).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _collision_probability(ratio: float) -> float:
    """Return the per-projection collision probability for a bucket width to distance ``ratio``."""
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


def _normalize_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors as a flat float64 array, along with their offsets."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    offsets = lengths_to_offsets(lengths)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    # Scale by the largest magnitude first so that squaring does not overflow or underflow.
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(lengths)
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1])).repeat(lengths)
    return values, offsets


def _lsh_buckets(family: HashFamily) -> Column:
    """Return the bucket id of the ``embedding`` column in each hash table."""

    @F.arrow_udf("array<bigint>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = np.zeros((len(embeddings), family.n_tables), np.int64)
        dimensions = pc.list_value_length(embeddings).to_numpy()
        for dimension in np.unique(dimensions):
            values, _ = _normalize_vectors(embeddings.filter(dimensions == dimension))
            buckets[dimensions == dimension] = family.cells(
                values.reshape(-1, dimension)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * family.n_tables, buckets.ravel()
        )

    return compute_buckets("embedding")


def _build_tiles(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Build the tiles of all hash tables, shuffling vectors only to non-singleton buckets."""
    bucket = F.struct("label", F.size("embedding").alias("dimension"), "table", "cell")
    members = nodes.select("*", F.posexplode("cells").alias("table", "cell"))
    tiles = assign_tiles(members.select("node", bucket.alias("bucket")), block_nodes)
    tiles_with_vectors = tiles.join(
        nodes.select("node", "n_rows", "embedding", "cells"), "node"
    )
    return tiles_with_vectors.withColumn(
        "cells", F.slice("cells", 1, F.col("bucket.table"))
    )


def _make_cosine_matcher(min_cosine: float, batch: pa.RecordBatch) -> Matcher:
    values, value_offsets = _normalize_vectors(batch["embedding"])
    buckets = batch["cells"].flatten().to_numpy()
    bucket_offsets = lengths_to_offsets(pc.list_value_length(batch["cells"]).to_numpy())

    def to_matrix(flat: np.ndarray, offsets: np.ndarray, rows: slice) -> np.ndarray:
        return flat[offsets[rows.start] : offsets[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    def match(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        cosines = (
            to_matrix(values, value_offsets, left)
            @ to_matrix(values, value_offsets, right).T
        )
        left_idx, right_idx = np.nonzero(cosines >= min_cosine)
        # Deduplicate across hash tables: count a pair only in the first table where it collides.
        for left_buckets, right_buckets in zip(
            *(to_matrix(buckets, bucket_offsets, rows).T for rows in (left, right))
        ):
            if not len(left_idx):
                break
            no_collision = left_buckets[left_idx] != right_buckets[right_idx]
            left_idx = left_idx[no_collision]
            right_idx = right_idx[no_collision]
        return left_idx, right_idx

    return match
