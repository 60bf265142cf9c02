"""Exact BM25 search over all shards of a materialized index.

The index has one row per shard, holding the arrays of a :class:`Shard`, the token ``lengths`` of
its documents and the corpus-wide document ``frequencies`` of its terms. Documents are numbered
consecutively across shards. Terms that occur in only one document cannot match any other document,
so they are pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill import filesystem
from quotemill.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    broadcast_with_code,
    stable_order,
)
from quotemill.llm.bm25 import (
    BLOCK_DOCS,
    CorpusStatistics,
    QueryBatch,
    QueryIndex,
    Shard,
    ShardIndex,
)
from quotemill.llm.documents import KEY_TYPE, collect, store
from quotemill.session import overridden
from quotemill.workspace import scratch_in, shared_folder

_ARRAY_COLUMNS = ("lengths", *Shard._fields)
_SIZE_COLUMNS = ("shard", "n_docs", "n_tokens", "all_words")
SHARD_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in _SIZE_COLUMNS),
        f"keys ARRAY<{KEY_TYPE}>",
        *(f"{name} BINARY" for name in _ARRAY_COLUMNS),
    ]
)
_SEARCH_SCHEMA = ", ".join(
    ["shard BIGINT", *(f"{name} BINARY" for name in (*_ARRAY_COLUMNS, "frequencies"))]
)

# Compact the index once at most this fraction of its stored tokens is still searchable.
_COMPACTION_THRESHOLD = 0.65

# As compaction shrinks the shards, up to this many are written to one file.
_MAX_SHARDS_PER_FILE = 4

# A match is packed into an int64: score in the high bits, _MAX_DOC_NUMBER - number in the low bits.
_MAX_DOC_NUMBER = (1 << 32) - 1
_NO_MATCH = -1


def build_shard_row(
    shard_id: int, keys: pa.Array, lengths: np.ndarray, shard: Shard
) -> Sequence:
    """Build a single-row batch matching ``SHARD_SCHEMA``."""
    key_list = pa.ListArray.from_arrays([0, len(keys)], keys)
    arrays = ([_serialize_array(values)] for values in (lengths, *shard))
    return (
        [shard_id],
        [len(keys)],
        [int(lengths.sum())],
        [int(shard.n_words.sum())],
        key_list,
        *arrays,
    )


class CorpusIndex:
    """A sharded index of :func:`build_shard_row` rows, materialized until :meth:`close`.

    Only the shard sizes are collected to the driver.
    """

    def __init__(self, shards: DataFrame):
        self.spark = shards.sparkSession
        self._files = ExitStack()
        self._replace(shards)
        self._keys = store(
            self.table.select("shard", F.posexplode("keys").alias("at", "key"))
        )
        sizes = self.table.select(*_SIZE_COLUMNS).toArrow().sort_by("shard")
        doc_offsets = lengths_to_offsets(sizes["n_docs"].to_numpy()).tolist()
        self.n_shards = sizes.num_rows
        self.n_docs = doc_offsets[-1]
        self.n_tokens = sum(sizes["n_tokens"].to_pylist())
        if self.n_docs > _MAX_DOC_NUMBER:
            raise ValueError(f"an index holds at most {_MAX_DOC_NUMBER} documents")
        self._firsts = dict(zip(sizes["shard"].to_pylist(), doc_offsets))
        totals = self.n_docs, sum(sizes["all_words"].to_pylist())
        self._statistics = partial(_statistics, *totals)
        self._stored_tokens = self.n_tokens
        self._replace(_with_document_frequencies(self.table))

    def close(self) -> None:
        """Delete the materialized shards. :meth:`keys` remains readable."""
        self._files.close()

    def keys(self) -> DataFrame:
        """Return ``(number, key)`` for every document."""
        doc_offsets = self._firsts

        def assign_doc_numbers(batches: Batches) -> Iterator[Sequence]:
            for batch in batches:
                starts = [doc_offsets[shard] for shard in batch["shard"].to_pylist()]
                yield np.array(starts) + batch["at"].to_numpy(), batch["key"]

        return map_batches(
            self._keys, assign_doc_numbers, f"number BIGINT, key {KEY_TYPE}"
        )

    def map_shards(
        self, func: Callable[[ShardIndex, np.ndarray], Sequence], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's index and document lengths to produce output columns."""
        doc_offsets = self._firsts
        statistics = self._statistics

        def apply_to_shards(batches: Batches) -> Iterator[Sequence]:
            for _, row in _rows(batches, doc_offsets):
                yield func(
                    ShardIndex(_deserialize_shard(row), statistics(row)),
                    _deserialize_array(row["lengths"]),
                )

        return map_batches(self.table, apply_to_shards, schema)

    def fetch(self, doc_numbers: Sequence[int]) -> dict[int, tuple[int, np.ndarray]]:
        """Return the token length and distinct terms of each document, keyed by its number."""
        if not doc_numbers:
            return {}
        doc_offsets = self._firsts
        requested = np.unique(doc_numbers)

        def lookup_docs(batches: Batches) -> Iterator[Sequence]:
            for doc_offset, row in _rows(batches, doc_offsets):
                lengths = _deserialize_array(row["lengths"])
                local_docs = (
                    requested[
                        (requested >= doc_offset)
                        & (requested < doc_offset + len(lengths))
                    ]
                    - doc_offset
                )
                if len(local_docs):
                    terms = list(
                        map(
                            _serialize_array,
                            _deserialize_shard(row).terms_of(local_docs),
                        )
                    )
                    yield doc_offset + local_docs, lengths[local_docs].tolist(), terms

        shards = self._per_core(self.table.drop("frequencies"))
        results = collect(
            map_batches(
                shards, lookup_docs, "number BIGINT, length BIGINT, terms BINARY"
            )
        )
        return {
            doc_number.as_py(): (
                length.as_py(),
                _deserialize_array(terms).astype(np.uint64),
            )
            for doc_number, length, terms in zip(*results.columns)
        }

    def shrink(self, unused: np.ndarray, n_tokens: int) -> None:
        """Compact the index to the ``unused`` documents, which total ``n_tokens``, if worthwhile.

        Only those documents may be searched for or fetched afterwards. The other documents'
        postings are dropped at the compaction threshold, so that later scans read less data.
        """
        if n_tokens > _COMPACTION_THRESHOLD * self._stored_tokens:
            return
        doc_offsets = self._firsts
        bitmap_broadcast = broadcast_with_code(self.spark, np.packbits(unused))

        def compact_shards(batches: Batches) -> Iterator[Sequence]:
            is_unused = np.unpackbits(bitmap_broadcast.value).view(bool)
            for doc_offset, row in _rows(batches, doc_offsets):
                doc_mask = is_unused[
                    doc_offset : doc_offset + len(_deserialize_array(row["lengths"]))
                ]
                if doc_mask.any():
                    yield _build_search_row(
                        row, _deserialize_array(row["frequencies"]), doc_mask
                    )

        shards_per_file = min(self.n_tokens // max(n_tokens, 1), _MAX_SHARDS_PER_FILE)
        self._replace(
            map_batches(self._per_core(self.table), compact_shards, _SEARCH_SCHEMA),
            shards_per_file,
        )
        self._stored_tokens = n_tokens
        bitmap_broadcast.destroy()

    def search(
        self, queries: QueryBatch, unused: np.ndarray, top_k: int
    ) -> list[np.ndarray]:
        """Return ``(number, length)`` rows for each query's ``top_k`` best ``unused`` documents.

        Rows are sorted by descending score, with ties broken by ascending document number. Every
        query is run against every shard.
        """
        doc_offsets = self._firsts
        statistics = self._statistics
        n_queries = queries.n
        request_broadcast = broadcast_with_code(
            self.spark, (queries, np.packbits(unused))
        )

        def search_partition(batches: Batches) -> Iterator[Sequence]:
            query_batch, unused_bitmap = request_broadcast.value
            is_unused = np.unpackbits(unused_bitmap).view(bool)
            scorer = QueryIndex(query_batch)
            collector = _TopKMatches(n_queries, top_k)
            for doc_offset, row in _rows(batches, doc_offsets):
                lengths = _deserialize_array(row["lengths"])
                doc_mask = is_unused[doc_offset : doc_offset + len(lengths)]
                index = ShardIndex(_deserialize_shard(row), statistics(row))
                for docs, scores in scorer.block_scores(index, doc_mask):
                    collector.offer(doc_offset + docs, lengths[docs], scores)
            matches, lengths = collector.tables()
            yield [matches[scorer.columns].tobytes()], [
                _serialize_array(lengths[scorer.columns])
            ]

        shards = self._per_core(self.table)
        partial_results = collect(
            map_batches(shards, search_partition, "matches BINARY, lengths BINARY")
        )
        request_broadcast.destroy()
        matches = [
            np.frombuffer(cell.as_py(), np.int64) for cell in partial_results["matches"]
        ]
        top_matches, lengths = _merge_top_matches(
            [flat.reshape(n_queries, top_k) for flat in matches],
            [
                _deserialize_array(cell).reshape(n_queries, top_k)
                for cell in partial_results["lengths"]
            ],
            top_k,
        )
        results = np.stack(
            [_decode_doc_numbers(top_matches), lengths.astype(np.int64)], axis=2
        )
        return [
            rows[is_match] for rows, is_match in zip(results, top_matches != _NO_MATCH)
        ]

    def _per_core(self, shards: DataFrame) -> DataFrame:
        """Coalesce to one partition per core.

        Each task merges the results of its shards, so fewer tasks mean less data to collect.
        """
        return shards.coalesce(self.spark.sparkContext.defaultParallelism)

    def _replace(self, shards: DataFrame, shards_per_file: int = 1) -> None:
        """Materialize ``shards`` as the index table in a new folder, then delete the old folder."""
        # Limit rows per file: Parquet readers and writers buffer many rows, and each is megabytes.
        write_conf = {"spark.sql.files.maxRecordsPerFile": str(shards_per_file)}
        with self._files.pop_all():
            folder = filesystem.temporary_folder(self.spark, shared_folder(self.spark))
            with scratch_in(self._files.enter_context(folder)), overridden(
                self.spark, write_conf
            ):
                self.table = store(shards)


class _TopKMatches:
    """The running top-k matches per query. Only candidates that can enter the top k are ranked."""

    def __init__(self, n_queries: int, top_k: int):
        self._depth = top_k
        self._matches = np.full((n_queries, 2 * top_k + BLOCK_DOCS), _NO_MATCH)
        self._lengths = np.zeros(self._matches.shape, np.uint32)
        self._filled = np.zeros(n_queries, np.int64)
        self._floors = np.full(n_queries, _NO_MATCH)

    def offer(
        self, doc_numbers: np.ndarray, lengths: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add a block of candidates. ``scores`` has a row per document and a column per query."""
        score_bits = scores.view(np.int32)
        # A tie with the k-th best score only qualifies if the document has a lower number.
        thresholds = (self._floors >> 32) + (
            _decode_doc_numbers(self._floors) < doc_numbers.min()
        )
        flat_indices = np.flatnonzero(score_bits >= thresholds.astype(np.int32))
        flat_indices = flat_indices[stable_order(flat_indices % len(self._floors))]
        docs, queries = np.divmod(flat_indices, len(self._floors))
        counts = np.bincount(queries, minlength=len(self._floors))
        slots = queries, concat_ranges(self._filled, counts)
        tie_breakers = _MAX_DOC_NUMBER - doc_numbers[docs]
        self._matches[slots] = (
            score_bits.ravel()[flat_indices].astype(np.int64) << 32 | tie_breakers
        )
        self._lengths[slots] = lengths[docs]
        self._filled += counts
        self._trim(np.flatnonzero(self._filled > 2 * self._depth))

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unsorted top-k matches and their document lengths, with one row per query."""
        self._trim(np.flatnonzero(self._filled > self._depth))
        return self._matches[:, : self._depth], self._lengths[:, : self._depth]

    def _trim(self, queries: np.ndarray) -> None:
        top_k = self._depth
        top_indices = (
            queries[:, None],
            self._matches[queries].argpartition(-top_k, axis=1)[:, -top_k:],
        )
        self._lengths[queries, :top_k] = self._lengths[top_indices]
        self._matches[queries, :top_k] = self._matches[top_indices]
        self._matches[queries, top_k:] = _NO_MATCH
        self._filled[queries], self._floors[queries] = top_k, self._matches[queries, 0]


def _with_document_frequencies(shards: DataFrame) -> DataFrame:
    """Convert shards to ``_SEARCH_SCHEMA``, adding each term's corpus-wide document frequency."""

    def explode_terms(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for shard, *cells in zip(*batch.columns):
                terms, shard_frequencies = (
                    _deserialize_array(cell).astype(np.int64) for cell in cells
                )
                yield np.full(len(terms), shard.as_py()), np.arange(
                    len(terms)
                ), terms, shard_frequencies

    def attach_frequencies(batches: Batches) -> Iterator[Sequence]:
        for row in _iter_rows(batches):
            frequencies = np.sort(row["entries"].values.to_numpy()) & _MAX_DOC_NUMBER
            yield _build_search_row(
                row, frequencies, np.ones(len(_deserialize_array(row["lengths"])), bool)
            )

    schema = "shard BIGINT, at BIGINT, term BIGINT, spread BIGINT"
    terms = map_batches(
        shards.select("shard", "terms", "spreads"), explode_terms, schema
    )
    # Pack the term's index in its shard above its frequency, so an integer sort restores term order.
    packed_entry = F.shiftleft("at", 32) + F.sum("spread").over(
        Window.partitionBy("term")
    )
    grouped = (
        terms.select("shard", packed_entry.alias("entry"))
        .repartition("shard")
        .groupBy("shard")
    )
    entries_by_shard = store(grouped.agg(F.collect_list("entry").alias("entries")))
    joined = shards.select("shard", *_ARRAY_COLUMNS).join(
        entries_by_shard.hint("merge"), "shard", "left"
    )
    with_entries = joined.withColumn("entries", F.coalesce("entries", F.array()))
    return map_batches(with_entries, attach_frequencies, _SEARCH_SCHEMA)


def _build_search_row(
    row: dict[str, pa.Scalar], frequencies: np.ndarray, doc_mask: np.ndarray
) -> Sequence:
    """Build a single-row ``_SEARCH_SCHEMA`` batch with postings filtered to ``doc_mask``."""
    shard, retained_terms = _deserialize_shard(row).only(doc_mask, frequencies > 1)
    arrays = _deserialize_array(row["lengths"]), *shard, frequencies[retained_terms]
    return [row["shard"].as_py()], *([_serialize_array(values)] for values in arrays)


def _statistics(
    n_docs: int, n_words: int, row: dict[str, pa.Scalar]
) -> CorpusStatistics:
    return CorpusStatistics.from_counts(
        _deserialize_array(row["frequencies"]), n_docs, n_words
    )


def _iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for cells in zip(*batch.columns):
            yield dict(zip(batch.schema.names, cells))


def _rows(
    batches: Batches, doc_offsets: dict[int, int]
) -> Iterator[tuple[int, dict[str, pa.Scalar]]]:
    """Yield each shard's first document number and its row."""
    return ((doc_offsets[row["shard"].as_py()], row) for row in _iter_rows(batches))


def _deserialize_shard(row: dict[str, pa.Scalar]) -> Shard:
    terms, *other_fields = (_deserialize_array(row[name]) for name in Shard._fields)
    return Shard(terms.astype(np.uint64), *other_fields)


def _serialize_array(values: np.ndarray) -> bytes:
    """Serialize non-negative integers in the smallest dtype that fits, then an item-size byte."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)
    return downcast.tobytes() + bytes([downcast.itemsize])


def _deserialize_array(cell: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(cell.as_buffer(), np.uint8)
    return data[:-1].copy().view(f"u{data[-1]}")


def _decode_doc_numbers(matches: np.ndarray) -> np.ndarray:
    return _MAX_DOC_NUMBER - (matches & _MAX_DOC_NUMBER)


def _merge_top_matches(
    matches: Sequence[np.ndarray], lengths: Sequence[np.ndarray], top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial results into each query's ``top_k`` matches, best first, and their lengths."""
    matches = np.hstack(matches)
    lengths = np.hstack(lengths)
    order = matches.argsort(axis=1)[:, : -top_k - 1 : -1]
    return np.take_along_axis(matches, order, 1), np.take_along_axis(lengths, order, 1)
