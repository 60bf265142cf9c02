"""Remove long duplicate substrings from a corpus using sharded suffix arrays.

This is the exact substring deduplication of Lee et al. (2022), without a corpus-wide suffix array.
A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the
smallest hash among its substrings of a fixed shorter length. Consecutive windows with the same
anchor form a *segment*. Identical windows have identical anchors, so sharding by anchor misses no
duplicates, and the text of a segment with a unique anchor is never shuffled to a shard.

Identical segments are deduplicated into one *passage*, which is added to its shard only once.
Boilerplate can still cause skew by putting many distinct passages under one hot anchor. Those
passages are reprocessed with each window as its own anchor, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    split_batches_by_size,
    rebatch_by_group,
)
from quotemill.llm.documents import CorpusLookup, ShuffledLookup, keyed_bytes, store
from quotemill.llm.suffix_array import permuted_lcp_array, suffix_array
from quotemill.operators.joins import get_shuffle_partitions

MIN_BYTES = 200
SHARD_BYTES = 2 << 20

# An anchor with more distinct passages than this is treated as a hot key and split up.
HOT_ANCHOR_PASSAGES = 512

# Anchors are computed for this many windows at a time, so that the arrays fit in the CPU cache.
_BLOCK_WINDOWS = 1 << 15

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowded_passages: int = HOT_ANCHOR_PASSAGES,
) -> DataFrame:
    """Remove duplicate substrings, returning ``(doc_id, n_bytes, spans, kept)`` for every row.

    A byte of a UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that
    also occurs at another position, in the same or any other document, overlapping or not. All
    occurrences are removed, and substrings never cross document boundaries. ``spans`` holds the
    maximal removed ranges as ``(start, end)``. ``kept`` holds the remaining bytes; it is binary
    because a span boundary can fall inside a multi-byte character.

    A null text is treated as empty. Duplicate rows count as repeats of each other, and a null id
    is treated like any other id. Empty input gives empty output. ``shard_bytes`` and
    ``crowded_passages`` only control how the work is partitioned and do not affect the result.
    """
    texts = keyed_bytes(docs)
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, max(min_bytes // 3, 1), shard_bytes, crowded_passages
    )
    distinct_spans = F.collect_set(F.struct("start", "end"))
    # Duplicate rows emit the same spans, so total / distinct spans estimates the key's join fan-out.
    spans_by_key = repeated_spans.groupBy("key").agg(
        F.sort_array(distinct_spans).alias("spans"),
        F.ceil(F.count("*") / F.size(distinct_spans)).alias("n_rows"),
    )
    with_spans = ShuffledLookup(spans_by_key, "key", weight="n_rows").join(
        texts, "left"
    )
    return map_batches(
        with_spans.select("key.doc_id", "text", "spans"),
        _remove_spans,
        f"doc_id BIGINT, n_bytes BIGINT, spans {_SPANS_TYPE}, kept BINARY",
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    anchor_bytes: int,
    shard_bytes: int,
    crowded_passages: int,
) -> DataFrame:
    """Return ``(key, start, end)`` spans, which may overlap, covering exactly the repeated windows."""
    segments = store(_split_into_segments(texts, min_bytes, anchor_bytes))
    shared_anchors = ShuffledLookup(
        _find_duplicate_keys(segments, "anchor"), "anchor", weight="n"
    )
    passage_key = F.struct("anchor", "digest").alias("passage")
    candidates = store(
        shared_anchors.join(segments, "semi").select(passage_key, "key", "start", "end")
    )

    first_occurrence = F.min(F.struct("key", "start", "end")).alias("first")
    passages = store(
        candidates.groupBy("passage").agg(F.count("*").alias("n"), first_occurrence)
    )
    duplicate_passages = ShuffledLookup(
        passages.filter("n > 1").drop("first"), "passage", weight="n"
    )
    spans = duplicate_passages.join(candidates, "semi").drop("passage")

    distinct_passages = passages.select(
        "passage.anchor", "first.*", F.col("n").alias("n_copies")
    )
    multi_passage_anchors = CorpusLookup(
        _find_duplicate_keys(distinct_passages, "anchor"),
        "anchor",
        weight="n",
        most=F.max("n"),
    )
    if not multi_passage_anchors.n_rows:
        return spans
    passage_texts = store(
        _fetch_passages(texts, multi_passage_anchors.join(distinct_passages))
    )
    relative_span_dfs = []
    if (
        multi_passage_anchors.totals["most"] > crowded_passages
        and anchor_bytes < min_bytes
    ):
        hot_passages = passage_texts.filter(F.col("n") > crowded_passages).select(
            "key", "text"
        )
        relative_span_dfs.append(
            _find_repeated_spans(
                hot_passages, min_bytes, min_bytes, shard_bytes, crowded_passages
            )
        )
        passage_texts = passage_texts.filter(F.col("n") <= crowded_passages)
    relative_span_dfs.append(_search_shards(passage_texts, min_bytes, shard_bytes))
    for relative_spans in relative_span_dfs:
        absolute_bounds = (
            (F.col("key.start") + F.col(bound)).alias(bound)
            for bound in ("start", "end")
        )
        spans = spans.unionByName(relative_spans.select("key.key", *absolute_bounds))
    return spans


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1")


def _key_type(df: DataFrame) -> str:
    return df.schema["key"].dataType.simpleString()


def _substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))


def _split_into_segments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return ``(key, start, end, anchor, digest)`` segments; each window is in exactly one."""

    def segment_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            data, offsets = flatten_bytes(batch["text"])
            for low, high in _iter_block_bounds(offsets, len(data) - min_bytes + 1):
                block = data[low : high + min_bytes - 1]
                hashes, anchor_positions = _choose_anchors(
                    block, min_bytes, anchor_bytes
                )
                text_starts = (
                    offsets[slice(*np.searchsorted(offsets, [low, high]))] - low
                )
                starts = np.union1d(run_starts(anchor_positions), text_starts)
                rows = np.searchsorted(offsets, starts + low, "right") - 1
                ends = np.append(starts[1:], high - low) + min_bytes - 1
                ends = np.minimum(ends, offsets[rows + 1] - low)
                has_full_window = ends - starts >= min_bytes
                rows = rows[has_full_window]
                starts = starts[has_full_window]
                ends = ends[has_full_window]

                contents = _substrings(block, starts, ends)
                digests = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, contents), np.uint64
                )
                anchors = hashes[anchor_positions[starts]]
                shifts = low - offsets[rows]
                span_columns = batch["key"].take(rows), starts + shifts, ends + shifts
                yield *span_columns, anchors.view(np.int64), digests.view(np.int64)

    schema = f"key {_key_type(texts)}, start INT, end INT, anchor BIGINT, digest BIGINT"
    return map_batches(texts, segment_batches, schema)


def _iter_block_bounds(
    offsets: np.ndarray, n_windows: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of window start positions.

    Ranges end on text boundaries where possible, so that duplicate texts are segmented identically.
    """
    low = 0
    while low < n_windows:
        high = low + _BLOCK_WINDOWS
        text_boundary = int(offsets[np.searchsorted(offsets, high, "right") - 1])
        high = min(text_boundary if text_boundary > low else high, n_windows)
        yield low, high
        low = high


def _choose_anchors(
    block: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each substring and the position of each window's leftmost minimizer."""
    multipliers = iter(mix64(np.arange(1, 33, dtype=np.uint64)) | 1)
    rolling_hashes = _sliding_reduce(
        block.astype(np.uint64), anchor_bytes, lambda a, b: a * next(multipliers) + b
    )
    hashes = mix64(rolling_hashes)
    position_mask = np.uint64((1 << len(block).bit_length()) - 1)
    sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    return (
        hashes,
        _sliding_reduce(sort_keys, min_bytes - anchor_bytes + 1, np.minimum)
        & position_mask,
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _fetch_passages(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``(key, anchor, n, text)`` per passage, keyed by its source key and start offset."""

    def extract_passages(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            data, offsets = flatten_bytes(batch["text"])
            rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
            anchors, counts, starts, ends = batch["wanted"].flatten().flatten()
            contents = _substrings(
                data, *(offsets[rows] + bound.to_numpy() for bound in (starts, ends))
            )
            yield batch["key"].take(rows), starts, anchors, counts, list(contents)

    passage_list = F.collect_list(F.struct("anchor", "n", "start", "end")).alias(
        "wanted"
    )
    passages_by_key = passages.groupBy("key").agg(
        passage_list, F.min("n_copies").alias("n_rows")
    )
    source_texts = ShuffledLookup(passages_by_key, "key", weight="n_rows").join(texts)
    schema = f"key {_key_type(texts)}, start INT, anchor BIGINT, n BIGINT, text BINARY"
    extracted = map_batches(source_texts, extract_passages, schema)
    return extracted.select(
        F.struct("key", "start").alias("key"), "anchor", "n", "text"
    ).distinct()


def _search_shards(passages: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Return ``(key, start, end)`` for runs of repeated windows, using a suffix array per shard."""

    def search_partition(batches: Batches) -> Iterator[Sequence]:
        for batch, group_bounds in rebatch_by_group(
            split_batches_by_size(batches, 4 * shard_bytes), "anchor"
        ):
            bytes_before = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy()
            )[group_bounds[:-1]]
            for low, high in pairwise(
                [
                    *group_bounds[run_starts(bytes_before // shard_bytes)],
                    group_bounds[-1],
                ]
            ):
                shard = batch.slice(low, high - low)
                data, offsets = flatten_bytes(shard["text"])
                windows = _find_repeated_windows(data, offsets, min_bytes)
                rows = np.searchsorted(offsets, windows, "right") - 1
                run_offsets = run_starts(windows - np.arange(len(windows)) + rows)
                starts = windows[run_offsets] - offsets[rows[run_offsets]]
                lengths = np.diff(run_offsets, append=len(windows)) + min_bytes - 1
                yield shard["key"].take(rows[run_offsets]), starts, starts + lengths

    partitioned = passages.select("key", "anchor", "text")
    partitioned = partitioned.repartition(get_shuffle_partitions(passages), "anchor")
    schema = f"key {_key_type(passages)}, start INT, end INT"
    return map_batches(
        partitioned.sortWithinPartitions("anchor"), search_partition, schema
    )


def _find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the sorted start offsets of windows that occur more than once in a shard's passages."""
    suffixes = suffix_array(data)
    # Suffixes that start with the same window are adjacent, so they get the same group id.
    group_ids = np.cumsum(
        permuted_lcp_array(data, suffixes)[suffixes] < min_bytes, dtype=np.int32
    )
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)] = (
        True
    )
    has_full_window = is_window_start[suffixes]
    suffixes = suffixes[has_full_window]
    group_ids = group_ids[has_full_window]
    return np.sort(suffixes[np.bincount(group_ids)[group_ids] > 1])


def _remove_spans(batches: Batches) -> Iterator[Sequence]:
    """Merge each row's sorted spans into maximal runs and remove those bytes from its text."""
    for batch in split_batches_by_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        rows = pc.list_parent_indices(batch["spans"]).to_numpy()
        # Leave a one-byte gap between texts so that spans never merge across rows.
        shifts = offsets[rows] + rows
        starts, ends = (
            bound.to_numpy() + shifts for bound in batch["spans"].flatten().flatten()
        )
        running_max_end = np.maximum.accumulate(np.append(-1, ends))
        is_run_start = np.append(starts > running_max_end[:-1], True)
        rows, shifts = rows[is_run_start[:-1]], shifts[is_run_start[:-1]]
        starts = starts[is_run_start[:-1]] - shifts
        ends = running_max_end[is_run_start][1:] - shifts

        boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
        interval_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        kept_bytes = data[
            (np.arange(len(interval_lengths)) % 2 == 0).repeat(interval_lengths)
        ]
        list_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        kept_offsets = offsets - lengths_to_offsets(ends - starts)[list_offsets]
        merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield (
            batch["doc_id"],
            np.diff(offsets),
            pa.LargeListArray.from_arrays(list_offsets, merged_spans),
            unflatten_bytes(kept_bytes, kept_offsets),
        )
