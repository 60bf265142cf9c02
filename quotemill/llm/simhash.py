"""Near-duplicate detection with SimHash (Charikar 2002) and pivot-based distance filtering.

Each distinct fingerprint is annotated with its Hamming distances to a fixed set of reference
fingerprints, the pivots. By the triangle inequality, the difference between two fingerprints'
distances to any pivot is a lower bound on their distance to each other. Most pairs are therefore
pruned using the distance table alone, and the rest are verified exactly.

Pivot distances cluster around 32, too tightly to serve as a partition key. Work is instead
partitioned by blocks of bits, as in Manku et al. (2007), which produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import Batches, map_batches, split_batches_by_size
from quotemill.llm.documents import (
    KEY_TYPE,
    CorpusLookup,
    keyed_rows,
    keyed_bytes,
    store,
)
from quotemill.llm.linking import (
    BLOCK_NODES,
    Matcher,
    assign_tiles,
    label_components,
    link_tiles,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_N_PIVOTS = 24

# Above this expected bucket size, bucket keys use more bits, at the cost of more hash tables.
_TARGET_BUCKET_NODES = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle; a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2).tobytes(), "little")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, with a signed 64-bit fingerprint.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits; no link is
    missed. ``component_id`` is the smallest ID in the connected component. Null, empty and blank
    texts all have a fingerprint of zero. Rows with a null ID are linked as usual but never supply
    the component ID. Duplicate rows each get a result, and empty input produces empty output.
    """
    components = _assign_components(docs, shingle_words, max_distance, block_nodes)
    return components.select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`simhash_components` component.

    The row with the smallest ID is kept; null IDs sort last, and ties are broken by text hash.
    """
    components = _assign_components(docs, shingle_words, max_distance, BLOCK_NODES)
    candidates = components.filter(F.col("root").isNotNull()).groupBy("root", "key")
    candidates = store(candidates.agg(F.count("*").alias("n_rows")))
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    winners = candidates.groupBy("root").agg(
        min_key.alias("winner"), F.count("*").alias("n_keys")
    )
    flagged_df = CorpusLookup(winners, "root", weight="n_keys").join(candidates)
    flagged_df = flagged_df.select(
        "key", "n_rows", (F.col("key") == F.col("winner")).alias("wins")
    )
    duplicates = CorpusLookup(
        flagged_df.filter(~F.col("wins") | (F.col("n_rows") > 1)),
        "key",
        weight="n_rows",
        repeated_winners=F.count_if("wins"),
    )
    deduplicated_df = duplicates.join(keyed_rows(docs), "anti")
    if duplicates.totals["repeated_winners"]:
        repeated_winners = (
            duplicates.join(keyed_rows(docs)).filter("wins").select("key", "row")
        )
        deduplicated_df = deduplicated_df.unionByName(
            repeated_winners.dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def bucket_masks(n_nodes: int, max_distance: int) -> list[int]:
    """Return signed masks such that any pair within ``max_distance`` matches under at least one.

    Bits are assigned to blocks round-robin; such a pair differs in at most ``max_distance`` blocks.
    """
    for n_matching in range(1, 5):
        n_blocks = max_distance + n_matching
        if n_nodes <= _TARGET_BUCKET_NODES << (
            _FINGERPRINT_BITS * n_matching // n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(first, _FINGERPRINT_BITS, n_blocks))
        for first in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_nodes: int
) -> DataFrame:
    """Return ``(key, node, root, component_id)`` per row; the last two are null for singletons."""

    def compute_fingerprints(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            texts = batch["text"].to_pylist()
            fingerprints = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield batch["key"], fingerprints.view(np.int64)

    fingerprints_df = store(
        map_batches(
            keyed_bytes(docs), compute_fingerprints, f"key {KEY_TYPE}, node BIGINT"
        )
    )
    nodes = store(
        fingerprints_df.groupBy("node").agg(
            F.count("*").alias("n_rows"), F.min("key.doc_id").alias("first_id")
        )
    )
    masks = F.lit(bucket_masks(nodes.count(), max_distance)).cast("ARRAY<BIGINT>")
    distances_df = nodes.select(
        "node", "n_rows", _pivot_distances(F.col("node")).alias("distances")
    )
    bucket = F.struct("pos", F.col("node").bitwiseAND(F.col("col")).alias("bits"))
    members = distances_df.select("*", F.posexplode(masks)).select(
        *distances_df.columns, bucket.alias("bucket")
    )
    links = link_tiles(
        assign_tiles(members, block_nodes), partial(_make_pivot_matcher, max_distance)
    )
    return CorpusLookup(label_components(nodes, links), "node", weight="n_rows").join(
        fingerprints_df, "left"
    )


def _pivot_distances(node: Column) -> Column:
    pivots = (F.xxhash64(F.lit(i)) for i in range(_N_PIVOTS))
    return F.array(
        *(F.bit_count(node.bitwiseXOR(pivot)).cast("byte") for pivot in pivots)
    )


def _make_pivot_matcher(max_distance: int, batch: pa.RecordBatch) -> Matcher:
    fingerprints = batch["node"].to_numpy().view(np.uint64)
    distances = batch["distances"].flatten().to_numpy().reshape(-1, _N_PIVOTS).T.copy()

    def match(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        lower_bounds = np.abs(distances[:, left, None] - distances[:, None, right]).max(
            axis=0
        )
        left_idx, right_idx = np.nonzero(lower_bounds <= max_distance)
        is_match = (
            np.bitwise_count(
                fingerprints[left][left_idx] ^ fingerprints[right][right_idx]
            )
            <= max_distance
        )
        return left_idx[is_match], right_idx[is_match]

    return match
