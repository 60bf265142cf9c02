"""Pack documents into training windows so that related documents share a context.

As in structured packing (Staniszewski et al. 2023), the first document in a window (its *seed*)
is used as a BM25 query, and its best-scoring unused neighbours fill the window.

The index is sharded by document, and every seed is searched against all shards. Windows form
*chains*, in which each window is seeded by the document that overflows the previous one. Many
chains are built concurrently, so that one index scan serves a batch of seeds. The search is exact,
and its cost is proportional to the number of windows times the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    Batches,
    unflatten_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    broadcast_with_code,
    split_batches_by_size,
)
from quotemill.llm.bm25 import QueryBatch, Shard, ShardIndex
from quotemill.llm.documents import CorpusLookup, ShuffledLookup, keyed_texts, store
from quotemill.llm.encoding import ID_TYPE, Encoder
from quotemill.llm.retrieval import SHARD_SCHEMA, CorpusIndex, build_shard_row
from quotemill.llm.sharding import prefix_sums
from quotemill.llm.words import HashedWords
from quotemill.operators.joins import get_shuffle_partitions

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
SHARD_BYTES = 4 << 20

# Minimum size counted for a document, which bounds the number of documents per shard.
_MIN_DOCUMENT_BYTES = 512

# An oversized shard is indexed in parts; this many low bits of the shard id hold the part number.
_PART_BITS = 28

# A sequence id holds the chain id in its high bits and the window index in this many low bits.
_SEQUENCE_BITS = 28

# Longer chains mean less padding but more index scans. Past _MAX_CHAINS, chains just get longer.
_WINDOWS_PER_CHAIN = 64
_MAX_CHAINS = 2048

# Initial top-k per seed, and the cap on matches across all seeds in one index scan.
# A seed that needs more matches is queried again.
_FIRST_DEPTH = 32
_MATCHES_PER_PASS = 1 << 19

# Document placements are written out in batches of this size.
_PLACES_PER_WRITE = 1 << 18

_PLACEMENT_SCHEMA = "number BIGINT, chain BIGINT, position BIGINT"
_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, "
    "offset BIGINT, ids BINARY"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences by BM25 similarity, returning one row per document piece.

    The output columns are ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    Each document is encoded as its token ids followed by ``end_id``. Every token belongs to
    exactly one piece; ``start`` is the piece's token offset in its document, and ``offset`` is
    its token offset in its sequence. ``ids`` holds the tokens as little-endian 32-bit integers.
    A neighbour that overflows a window is split at the boundary and seeds the next window, so
    only the last sequence of a chain needs padding. Each neighbour is the best match for its
    seed among all documents still unused when it is selected.

    A null or empty text encodes to just ``end_id``. Rows with null or duplicate ids are all
    packed. Score ties are broken by ascending id. Empty input gives empty output. Unless there
    are fully duplicate rows, the result does not depend on how the input is partitioned.
    """
    texts = keyed_texts(docs)
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_file))
    sizes = _compute_row_sizes(texts)

    def index_shards(batches: Batches) -> Iterator[Sequence]:
        for shard, parts in groupby(
            _iter_shard_parts(batches, 2 * shard_bytes), itemgetter(0)
        ):
            for part_id, (_, part) in enumerate(parts, shard << _PART_BITS):
                yield build_shard_row(
                    part_id, part["key"], *_build_inverted_index(part, encoder.value)
                )

    def tokenize_and_split(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            yield _pieces(
                batch, np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, window
            )

    shards = map_batches(
        _assign_shards(texts, sizes, shard_bytes), index_shards, SHARD_SCHEMA
    )
    with closing(CorpusIndex(shards)) as index:
        placements = store(
            _compute_placements(index, window)
            .join(index.keys(), "number")
            .drop("number")
        )
    return map_batches(
        _join_texts(placements, texts, sizes), tokenize_and_split, _PIECE_SCHEMA
    )


def retrieval_order(
    index: ShardIndex, lengths: Sequence[int], window: int
) -> np.ndarray:
    """Return the packing order of a single shard's documents, given their token lengths."""
    order: list[int] = []
    penalties = np.zeros(index.n_docs)
    free_tokens = 0
    while len(order) < index.n_docs:
        # The overflowing document seeds the window; an empty window takes any unused document.
        scores = index.scores(order[-1]) + penalties if free_tokens else penalties
        while True:
            best_doc = int(scores.argmax())
            scores[best_doc] = penalties[best_doc] = -np.inf
            order.append(best_doc)
            free_tokens -= lengths[best_doc]
            if free_tokens <= 0 or len(order) == index.n_docs:
                break
        free_tokens %= window
    return np.array(order)


def chained_places(index: CorpusIndex, window: int) -> Iterator[tuple[int, int, int]]:
    """Yield each document's number, chain and token offset in that chain, in selection order.

    After each index scan the chains select their matches one chain at a time, which resolves
    conflicts over the same document. A chain whose matches were taken by other chains, or were
    too short to fill its window, keeps its seed for the next scan.
    """
    n_chains = min(max(index.n_tokens // (window * _WINDOWS_PER_CHAIN), 1), _MAX_CHAINS)
    unused = np.ones(index.n_docs, bool)
    chain_lengths = [0] * n_chains
    seeds: dict[int, int] = {}
    seed_cache: dict[int, tuple[int, np.ndarray]] = {}
    top_k = _FIRST_DEPTH

    def append_to_chain(
        doc_number: int, length: int, chain: int
    ) -> tuple[int, int, int]:
        position = chain_lengths[chain]
        chain_lengths[chain] += length
        unused[doc_number] = False
        if chain_lengths[chain] % window == 0:
            seeds.pop(chain, None)
        elif chain_lengths[chain] % window <= length:
            seeds[chain] = doc_number
        return doc_number, chain, position

    while unused.any():
        # The overflowing document seeds the window; an empty window takes any unused document.
        unseeded_chains = [chain for chain in range(n_chains) if chain not in seeds]
        new_seeds = np.flatnonzero(unused)[: len(unseeded_chains)].tolist()
        # Keep active seeds cached: compaction may have dropped them from the index by now.
        seed_cache = {
            seed: seed_cache[seed] for seed in seeds.values() if seed in seed_cache
        }
        seed_cache |= index.fetch(
            [seed for seed in (*seeds.values(), *new_seeds) if seed not in seed_cache]
        )
        for chain, doc_number in zip(unseeded_chains, new_seeds):
            yield append_to_chain(doc_number, seed_cache[doc_number][0], chain)
        if not seeds or not unused.any():
            continue

        index.shrink(unused, index.n_tokens - sum(chain_lengths))
        active_seeds = sorted(seeds.items())
        results = index.search(
            QueryBatch.of([seed_cache[seed][1] for _, seed in active_seeds]),
            unused,
            top_k,
        )
        for (chain, seed), matches in zip(active_seeds, results):
            for doc_number, length in matches[unused[matches[:, 0]]].tolist():
                yield append_to_chain(doc_number, length, chain)
                if seeds.get(chain) != seed:
                    break
        if 8 * sum(seeds.get(chain) == seed for chain, seed in active_seeds) > len(
            active_seeds
        ):
            top_k = min(2 * top_k, _MATCHES_PER_PASS // n_chains)


def build_training_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Concatenate the pieces of each sequence and pad the result to ``window`` tokens.

    Returns ``(sequence_id, n_tokens, doc_ids, offsets, ids)``. ``offsets`` holds the start of each
    piece, for trainers that reset attention at document boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids, window * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _compute_row_sizes(texts: DataFrame) -> DataFrame:
    """Return ``(key, size, n_rows, total)``: shard bytes for one row and for all its duplicates."""
    size = F.greatest(F.octet_length("text"), F.lit(_MIN_DOCUMENT_BYTES)).cast("long")
    grouped = texts.select("key", size.alias("size")).groupBy("key", "size")
    return store(
        grouped.agg(F.count("*").alias("n_rows"), F.sum("size").alias("total"))
    )


def _assign_shards(texts: DataFrame, sizes: DataFrame, shard_bytes: int) -> DataFrame:
    """Return ``(shard, size, key, text)``, partitioned by shard and sorted by shard and key."""
    cumulative_sizes, _ = prefix_sums(sizes, ["key"], "total")
    byte_offsets = cumulative_sizes.select(
        "row.key", "row.size", "row.n_rows", "bytes_before"
    )

    with_partition_id = texts.withColumn("source", F.spark_partition_id())
    with_offsets = ShuffledLookup(byte_offsets, "key", weight="n_rows").join(
        with_partition_id
    )
    # Salt by source partition to spread duplicates of a row over their combined byte range.
    shard = F.expr(
        f"(bytes_before + size * pmod(xxhash64(source), n_rows)) DIV {shard_bytes}"
    )
    n_partitions = get_shuffle_partitions(texts)
    return (
        with_offsets.select(shard.alias("shard"), "size", "key", "text")
        .repartitionById(n_partitions, F.pmod("shard", F.lit(n_partitions)).cast("int"))
        .sortWithinPartitions("shard", "key")
        .select("shard", "size", "key", "text")
    )


def _iter_shard_parts(
    batches: Batches, part_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(shard, rows)`` per part. Only heavy duplication or a huge text splits a shard."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        shard = bytes_seen = None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            sizes = batch["size"].to_numpy()
            for low, high in pairwise([*run_starts(shards), batch.num_rows]):
                if shards[low] != shard:
                    shard, bytes_seen = int(shards[low]), 0
                byte_offsets = bytes_seen + lengths_to_offsets(sizes[low:high])
                parts = byte_offsets[:-1] // part_bytes
                bytes_seen = byte_offsets[-1]
                for start, stop in pairwise([*run_starts(parts), len(parts)]):
                    yield (shard, parts[start]), batch.slice(low + start, stop - start)

    for (shard, _), slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield shard, pa.concat_batches([rows for _, rows in slices])


def _build_inverted_index(
    part: pa.RecordBatch, encoder: Encoder
) -> tuple[np.ndarray, Shard]:
    """Return the token lengths and inverted index of a shard's texts, processed in slices."""
    slices = [rows["text"] for rows in split_batches_by_size([part])]
    lengths = np.concatenate(
        [np.diff(encoder.encode(texts)[1]) + 1 for texts in slices]
    )
    return lengths, Shard.of(
        HashedWords.joined([HashedWords.of(texts) for texts in slices])
    )


def _compute_placements(index: CorpusIndex, window: int) -> DataFrame:
    """Return :func:`chained_places` as a DataFrame.

    A single-shard corpus is instead packed as one chain, in a single task.
    """

    def build_single_chain(shard: ShardIndex, lengths: np.ndarray) -> Sequence:
        order = retrieval_order(shard, lengths.tolist(), window)
        return order, np.zeros_like(order), lengths_to_offsets(lengths[order])[:-1]

    if index.n_shards <= 1:
        return index.map_shards(build_single_chain, _PLACEMENT_SCHEMA)
    placements = chained_places(index, window)
    chunk_dfs = []
    for n_written in range(0, index.n_docs, _PLACES_PER_WRITE):
        chunk = np.fromiter(
            placements, (np.int64, 3), min(index.n_docs - n_written, _PLACES_PER_WRITE)
        )
        table = pa.table(list(chunk.T), ["number", "chain", "position"])
        chunk_dfs.append(store(index.spark.createDataFrame(table)))
    return reduce(lambda acc, df: acc.union(df), chunk_dfs)


def _join_texts(placements: DataFrame, texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return ``(doc_id, chain, position, text)`` per placement, with no fan-out on duplicates."""
    columns = "key.doc_id", "chain", "position", "text"
    duplicate_keys = CorpusLookup(
        sizes.filter("n_rows > 1").select("key", "n_rows"), "key", "n_rows"
    )
    unique_placements = duplicate_keys.join(placements, "anti").hint("shuffle_hash")
    unique_rows = (
        duplicate_keys.join(texts, "anti")
        .join(unique_placements, "key")
        .select(*columns)
    )
    if not duplicate_keys.n_rows:
        return unique_rows
    deduplicated_texts = CorpusLookup(
        duplicate_keys.join(texts).dropDuplicates(["key"]), "key", "n_rows"
    )
    return unique_rows.union(deduplicated_texts.join(placements).select(*columns))


def _pieces(
    batch: pa.RecordBatch, ids: np.ndarray, lengths: np.ndarray, window: int
) -> Sequence:
    """Split documents at their chain's window boundaries. ``ids`` is their concatenated tokens."""
    positions = batch["position"].to_numpy()
    n_pieces = (positions + lengths - 1) // window - positions // window + 1
    doc_indices = np.arange(len(lengths)).repeat(n_pieces)
    window_indices = concat_ranges(positions // window, n_pieces)
    starts = np.maximum(window_indices * window - positions[doc_indices], 0)
    piece_offsets = np.append(
        lengths_to_offsets(lengths)[doc_indices] + starts, len(ids)
    )
    return (
        batch["doc_id"].take(doc_indices),
        starts,
        np.diff(piece_offsets),
        lengths[doc_indices],
        (batch["chain"].to_numpy()[doc_indices] << _SEQUENCE_BITS) + window_indices,
        (positions[doc_indices] + starts) % window,
        unflatten_bytes(ids, piece_offsets * ID_TYPE.itemsize),
    )
