"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi pass over those
matches tracks only the best score and its token count, so no lattice or backtracking is
needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from heapq import merge
from math import inf
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    broadcast_with_code,
    split_batches_by_size,
)
from quotemill.llm.chunks import ChunkCache, split_into_chunks
from quotemill.llm.documents import text_or_empty

# The character that represents a space in SentencePiece vocabularies.
SPACE_MARKER = "▁"

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class UnigramVocabulary(NamedTuple):
    """Pieces and their scores. With ``byte_fallback``, unknown text is one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load the non-special pieces and their scores from a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (i for i in ids if not any(check(i) for check in special_checks))
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, without a shuffle.

    Each text is prefixed with a space and split into words that keep their leading spaces; no
    other normalization is applied. Each word is segmented into the pieces with the highest total
    score. This follows the ``tokenizers`` unigram model: scores are summed as doubles, ties go to
    the longest final piece, and a run of unknown characters is one token (or one per byte with
    byte fallback).

    Null or empty texts have no tokens. Rows with null IDs and duplicate rows are counted as usual.
    """
    counter = broadcast_with_code(docs.sparkSession, _TokenCounter(vocabulary))

    def count_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches, 4 << 20):
            texts = batch["text"]
            yield batch["doc_id"], pc.binary_length(texts), counter.value.count_texts(
                texts
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    return map_batches(
        texts, count_batches, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )


class _TokenCounter:
    """Counts tokens using a vocabulary automaton and a per-worker cache of each word's count."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._pieces.add_word(
                piece.replace(SPACE_MARKER, " "), (len(piece), score, True)
            )
        self._pieces.make_automaton()
        self._characters = frozenset(piece for piece in self._pieces if len(piece) == 1)
        self._unknown = (1, min(vocabulary.scores.values()) - _UNKNOWN_PENALTY, False)
        self._byte_fallback = vocabulary.byte_fallback
        self._memo = ChunkCache()

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_space = data == ord(" ")
        words, word_offsets = split_into_chunks(
            data, offsets, is_space & ~np.roll(is_space, 1)
        )
        counts, _ = flatten_bytes(self._memo.apply(self._count_words, words))
        return np.diff(lengths_to_offsets(counts.view(np.uint32))[word_offsets])

    def _count_words(self, words: pa.Array) -> pa.Array:
        counts = np.fromiter(
            map(self._count_word, words.to_numpy(zero_copy_only=False)), np.uint32
        )
        return unflatten_bytes(counts, np.arange(len(counts) + 1) * counts.itemsize)

    def _count_word(self, word: str) -> int:
        best_scores = [0.0] + [-inf] * len(word)
        counts = [0] * len(best_scores)
        unknown_end = None
        # Matches are ordered by end position, longest first, so ties keep the longest piece.
        for last_idx, (length, score, is_known) in self._matches(word):
            end = last_idx + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                best_scores[end] = score
                if is_known:
                    counts[end] = counts[start] + 1
                elif self._byte_fallback:
                    counts[end] = counts[start] + len(word[last_idx].encode())
                else:
                    counts[end] = counts[start] + (unknown_end != start)
                    unknown_end = end
        return counts[-1]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, bool]]]:
        matches = self._pieces.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknowns = (
            (i, self._unknown)
            for i, char in enumerate(word)
            if char not in self._characters
        )
        return merge(matches, unknowns, key=itemgetter(0))
