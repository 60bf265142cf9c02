"""A single shard of a BM25 inverted index, scored with corpus-wide statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quotemill.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    stable_order,
)
from quotemill.llm.words import HashedWords

# A packed posting stores the term id in its high bits and the document id in this many low bits.
_DOCUMENT_BITS = 32

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

# Maximum number of documents scored against all queries at once.
BLOCK_DOCS = 256

# Representative terms per panel (query cluster). A text is assigned to the panel it matches most.
_TYPICAL_TERMS = 32
_MAX_PANELS = 6

# A term uses dense matrix multiplication if over one in this many query-document pairs share it.
_DENSE_FROM = 48

# Maximum number of query terms eligible for the dense path. The rest are summed pair by pair.
_DENSE_TERMS = 4096

# Approximate sparse matches summed per step, however many queries and documents share a term.
_HITS_PER_STEP = 1 << 17

# Row width of each term's query list. Copying a row is as fast as copying a single value.
_QUERIES_PER_ROW = 8


class CorpusStatistics(NamedTuple):
    """The inverse document frequency of each term in a shard, and the mean document length."""

    idf: np.ndarray
    mean_words: float

    @classmethod
    def from_counts(
        cls, doc_freqs: np.ndarray, n_docs: int, n_words: int
    ) -> CorpusStatistics:
        """Compute statistics from corpus-wide document frequencies and totals."""
        idf = np.log((n_docs + 1) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(n_words, 1) / max(n_docs, 1))


class Shard(NamedTuple):
    """Sorted distinct ``terms``, with ``spreads[i]`` postings each in ``docs`` and ``counts``."""

    terms: np.ndarray
    spreads: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, words: HashedWords) -> Shard:
        """Build an inverted index from the hashed words of a batch of texts."""
        terms, term_ids = np.unique(words.hashes, return_inverse=True)
        postings, counts = np.unique(
            term_ids << _DOCUMENT_BITS | words.owners(), return_counts=True
        )
        term_ids, doc_ids = np.divmod(postings, 1 << _DOCUMENT_BITS)
        return cls(terms, np.bincount(term_ids), doc_ids, counts, words.counts())

    def terms_of(self, doc_ids: np.ndarray) -> list[np.ndarray]:
        """Return the distinct terms of each document. ``doc_ids`` must be in ascending order."""
        doc_mask = np.zeros(len(self.n_words), bool)
        doc_mask[doc_ids] = True
        postings = np.flatnonzero(doc_mask.take(self.docs))
        terms = self.terms[
            np.searchsorted(lengths_to_offsets(self.spreads), postings, "right") - 1
        ]
        order = stable_order(self.docs[postings])
        return np.split(
            terms[order], np.searchsorted(self.docs[postings[order]], doc_ids)
        )[1:]

    def only(
        self, doc_mask: np.ndarray, term_mask: np.ndarray
    ) -> tuple[Shard, np.ndarray]:
        """Filter postings by both masks. Return the new shard and its terms' original indices."""
        posting_mask = doc_mask.take(self.docs) & term_mask.repeat(self.spreads)
        doc_freqs = np.diff(
            lengths_to_offsets(posting_mask)[lengths_to_offsets(self.spreads)]
        )
        posting_ids = np.flatnonzero(posting_mask)
        term_ids = np.flatnonzero(doc_freqs)
        postings = self.docs[posting_ids], self.counts[posting_ids]
        return (
            Shard(self.terms[term_ids], doc_freqs[term_ids], *postings, self.n_words),
            term_ids,
        )


class QueryBatch(NamedTuple):
    """Sorted distinct ``terms`` of ``n`` queries, with ``spreads[i]`` query ids in ``owners``."""

    terms: np.ndarray
    spreads: np.ndarray
    owners: np.ndarray
    n: int

    @classmethod
    def of(cls, queries: Sequence[np.ndarray]) -> QueryBatch:
        """Build a batch from the distinct terms of each query."""
        n, terms = len(queries), np.concatenate(queries)
        query_ids = np.arange(n, dtype=np.min_scalar_type(n)).repeat(
            list(map(len, queries))
        )
        order = terms.argsort()
        terms = terms[order]
        starts = run_starts(terms)
        query_freqs = np.diff(starts, append=len(terms)).astype(query_ids.dtype)
        return cls(terms[starts], query_freqs, query_ids[order], n)


class ShardIndex:
    """A shard's postings, weighted to score queries from anywhere in the corpus.

    Impacts are float32 but accumulated in float64, so that summation order does not give identical
    documents different scores.
    """

    def __init__(self, shard: Shard, corpus_stats: CorpusStatistics):
        self.n_docs = len(shard.n_words)
        self.shard = shard
        self._idf = corpus_stats.idf
        self._damping = _K1 * (1 - _B + _B * shard.n_words / corpus_stats.mean_words)

    def impacts(self, postings: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return the BM25 score contribution of each posting, given its term id."""
        term_freqs = self.shard.counts.take(postings).astype(np.float32)
        length_norm = self._damping.take(self.shard.docs.take(postings))
        impacts = (
            self._idf.take(term_ids)
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm)
        )
        return impacts.astype(np.float32)

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``seed`` as the query."""
        shard = self.shard
        starts = lengths_to_offsets(shard.spreads)
        term_ids = (
            np.searchsorted(starts, np.flatnonzero(shard.docs == seed), "right") - 1
        )
        doc_freqs = shard.spreads[term_ids].astype(np.int64)
        postings = concat_ranges(starts[term_ids], doc_freqs)
        impacts = self.impacts(postings, term_ids.repeat(doc_freqs))
        return np.bincount(shard.docs[postings], impacts, self.n_docs).astype(
            np.float32
        )


class QueryIndex:
    """Queries indexed once, so that the cost per shard depends only on the selected documents.

    Texts that share their most frequent terms, such as texts in one language, share many others
    too, so they are scored together. A *panel* (cluster) of queries is multiplied with a *block* of
    documents over their shared terms only. Clustering affects how a score is summed, never which
    scores are computed.
    """

    def __init__(self, queries: QueryBatch):
        self._terms = queries.terms
        query_freqs = queries.spreads.astype(np.int64)
        # Each frequent term gets a row in the term-query matrix. All others share a sentinel row.
        top_terms = stable_order(queries.n - query_freqs)[:_DENSE_TERMS]
        self._rows = np.full(
            len(self._terms), len(top_terms), np.min_scalar_type(len(top_terms))
        )
        self._rows[top_terms] = np.arange(len(top_terms))
        query_matrix = np.zeros((len(top_terms) + 1, queries.n), bool)
        query_matrix[self._rows.repeat(query_freqs), queries.owners] = True
        query_matrix[-1] = False

        panel_ids, self._typical_of = _panels(query_matrix)
        order = stable_order(panel_ids)
        self.columns = order.argsort()
        query_matrix = query_matrix.take(order, axis=1)
        totals = np.append(query_freqs[top_terms], 0)
        # Each panel extracts the terms well represented in it, leaving sparse residual entries.
        self._panels = []
        dense_counts = 0
        dense_widths = 0
        for panel in np.split(query_matrix, run_starts(panel_ids[order])[1:], axis=1):
            counts = panel.sum(axis=1, dtype=queries.spreads.dtype).astype(np.int64)
            in_panel = 2 * counts * queries.n > totals * panel.shape[1]
            self._panels.append((panel[in_panel], in_panel))
            dense_counts = dense_counts + in_panel * counts
            dense_widths = dense_widths + in_panel * panel.shape[1]
            panel[in_panel] = False
        self._shares = dense_counts / np.maximum(dense_widths, 1)

        residuals = (np.flatnonzero(query_matrix) % queries.n).astype(
            queries.owners.dtype
        )
        list_columns = np.append(
            self.columns.astype(residuals.dtype)[queries.owners], residuals
        )
        self._lists = _QueryLists(
            list_columns, np.append(query_freqs, totals - dense_counts), queries.n
        )

    def block_scores(
        self, index: ShardIndex, doc_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(doc_ids, scores)`` per block of selected documents.

        ``self.columns`` maps each query to its column in ``scores``.
        """
        doc_ids, term_ids, impacts = self._asked_postings(index, doc_mask)
        n_bins = _MAX_PANELS + 1
        votes = doc_ids * n_bins + self._typical_of.take(self._rows.take(term_ids))
        votes = np.bincount(votes, minlength=index.n_docs * n_bins).reshape(-1, n_bins)
        sizes = votes[doc_mask].sum(axis=1)
        panel_ids = votes[doc_mask, :-1].argmax(axis=1)
        # Long documents tend to score highest, so scoring them first leaves few others to rank.
        order = np.lexsort((-sizes, panel_ids))
        sorted_docs = np.flatnonzero(doc_mask)[order]
        offsets = lengths_to_offsets(sizes[order])
        ranks = np.zeros(index.n_docs, np.min_scalar_type(index.n_docs))
        ranks[sorted_docs] = np.arange(len(sorted_docs))
        posting_order = stable_order(ranks.take(doc_ids))
        for start, stop in _iter_block_bounds(panel_ids[order]):
            bounds = offsets[start : stop + 1]
            postings = posting_order[bounds[0] : bounds[-1]]
            scores = self._scores(
                np.diff(bounds), term_ids.take(postings), impacts.take(postings)
            )
            yield sorted_docs[start:stop], scores

    def _asked_postings(
        self, index: ShardIndex, doc_mask: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Return the document id, query term id and impact of each matching posting."""
        shard, query_terms = index.shard, self._terms
        query_term_ids = np.searchsorted(query_terms, shard.terms)
        is_match = query_term_ids < len(query_terms)
        is_match[is_match] = (
            query_terms.take(query_term_ids[is_match]) == shard.terms[is_match]
        )
        term_ids = np.flatnonzero(is_match)
        doc_freqs = shard.spreads[term_ids].astype(np.int64)
        postings = concat_ranges(lengths_to_offsets(shard.spreads)[term_ids], doc_freqs)
        doc_ids = shard.docs.take(postings).astype(np.int64)
        selected = np.flatnonzero(doc_mask.take(doc_ids))
        term_ids = term_ids.repeat(doc_freqs).take(selected)
        return (
            doc_ids.take(selected),
            query_term_ids.take(term_ids),
            index.impacts(postings.take(selected), term_ids),
        )

    def _scores(
        self, sizes: np.ndarray, term_ids: np.ndarray, impacts: np.ndarray
    ) -> np.ndarray:
        """Score documents from their concatenated postings, ``sizes[i]`` per document."""
        n_docs, n_queries = len(sizes), len(self.columns)
        doc_ids = np.arange(n_docs).repeat(sizes)
        rows = self._rows.take(term_ids).astype(np.int64)
        densities = (
            np.bincount(rows, minlength=len(self._shares)) / n_docs * self._shares
        )
        is_dense = densities * _DENSE_FROM > 1
        dense_terms = np.flatnonzero(is_dense)
        dense_rows = np.full(len(densities), len(dense_terms))
        dense_rows[dense_terms] = np.arange(len(dense_terms))
        dense_rows = dense_rows.take(rows)
        impact_matrix = np.zeros((len(dense_terms) + 1, n_docs))
        impact_matrix.ravel()[dense_rows * n_docs + doc_ids] = impacts
        scores = np.zeros((n_docs, n_queries + _QUERIES_PER_ROW))
        start = 0
        for panel, in_panel in self._panels:
            shared_terms = np.flatnonzero(in_panel[dense_terms])
            stop = start + panel.shape[1]
            if len(shared_terms):
                panel_scores = scores[:, start:stop]
                np.matmul(
                    impact_matrix[shared_terms].T,
                    panel[is_dense[in_panel]].astype(float),
                    out=panel_scores,
                )
            start = stop

        # Dense terms only need their residual lists, which are stored after all the full lists.
        list_ids = np.where(
            dense_rows < len(dense_terms), len(self._terms) + rows, term_ids
        )
        self._lists.add_to(scores, doc_ids, list_ids, impacts)
        return scores[:, :n_queries].astype(np.float32)


class _QueryLists:
    """Query lists in fixed-width rows, padded with column indices past the last query."""

    def __init__(self, columns: np.ndarray, sizes: np.ndarray, n_queries: int):
        n_rows = -(-sizes // _QUERIES_PER_ROW)
        self._starts = lengths_to_offsets(n_rows)
        width = n_queries + _QUERIES_PER_ROW
        padding = np.arange(n_queries, width, dtype=np.min_scalar_type(width))
        self._columns = np.tile(padding, (self._starts[-1], 1))
        run_lengths = np.stack(
            [sizes, n_rows * _QUERIES_PER_ROW - sizes], axis=1
        ).ravel()
        self._columns.ravel()[
            np.tile([True, False], len(sizes)).repeat(run_lengths)
        ] = columns

    def add_to(
        self,
        scores: np.ndarray,
        doc_ids: np.ndarray,
        list_ids: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Add each impact to its document's row of ``scores``, for every query in its list."""
        starts = self._starts.take(list_ids)
        n_rows = self._starts[1:].take(list_ids) - starts
        step_starts = run_starts(
            n_rows.cumsum() * _QUERIES_PER_ROW // _HITS_PER_STEP
        ).tolist()
        for low, high in pairwise([*step_starts, len(list_ids)]):
            sizes = n_rows[low:high]
            doc_starts = run_starts(doc_ids[low:high])
            columns = self._columns.take(
                concat_ranges(starts[low:high], sizes), axis=0
            ).ravel()
            weights = impacts[low:high].astype(float).repeat(sizes * _QUERIES_PER_ROW)
            bounds = [
                *(lengths_to_offsets(sizes)[doc_starts] * _QUERIES_PER_ROW).tolist(),
                len(columns),
            ]
            for doc_id, (start, stop) in zip(
                doc_ids[low + doc_starts].tolist(), pairwise(bounds)
            ):
                row = scores[doc_id]
                row += np.bincount(columns[start:stop], weights[start:stop], len(row))


def _iter_block_bounds(panel_ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the bounds of evenly sized blocks, each within one run of equal ``panel_ids``."""
    for low, high in pairwise([*run_starts(panel_ids).tolist(), len(panel_ids)]):
        n_blocks = -(-(high - low) // BLOCK_DOCS)
        yield from pairwise(
            low + (high - low) * i // n_blocks for i in range(n_blocks + 1)
        )


def _panels(query_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster a term-query matrix. Return each query's panel and the panel each term represents.

    The most frequent terms of the unassigned queries may span several languages, so representative
    terms are reselected from the few queries that contain the most of those terms.
    """

    def get_top_terms(matrix: np.ndarray) -> np.ndarray:
        query_freqs = matrix.sum(axis=1, dtype=np.min_scalar_type(matrix.shape[1]))
        terms = stable_order(matrix.shape[1] - query_freqs)[:_TYPICAL_TERMS]
        return terms[query_freqs[terms] > 0]

    panel_by_term = np.full(len(query_matrix), _MAX_PANELS)
    votes = np.zeros((_MAX_PANELS, query_matrix.shape[1]), np.int64)
    unassigned = query_matrix
    for panel_id in range(_MAX_PANELS):
        ranked = stable_order(unassigned[get_top_terms(unassigned)].sum(axis=0))
        panel_terms = get_top_terms(
            unassigned.take(ranked[len(ranked) * 7 // 8 :], axis=1)
        )
        new_terms = panel_terms[panel_by_term[panel_terms] == _MAX_PANELS]
        panel_by_term[new_terms], votes[panel_id] = panel_id, query_matrix[
            new_terms
        ].sum(axis=0)
        unassigned = unassigned.compress(
            2 * unassigned[panel_terms].sum(axis=0) <= len(panel_terms), axis=1
        )
    return votes.argmax(axis=0), panel_by_term
