"""Vectorized tokenization of text batches into arrays of 64-bit word hashes.

A word is a lowercased run of letters, marks and digits in any script. Chinese and Japanese are
written without spaces, so each of their characters is treated as a word.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotemill.llm.batches import (
    flatten_bytes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_UNSPACED_OR_NON_WORD_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{M}\p{N}\x00-\x7f]"
)

# After substituting the pattern above, every remaining non-ASCII byte is part of a word.
_WORD_BYTE_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Words up to this many bytes use vectorized hashing; longer ones are hashed individually.
_SHORT_WORD_BYTES = 32


def hash_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each slice of the byte array ``data``. Optimized for many short slices."""
    windows = sliding_uint64(data)
    hashes = mix64(windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            windows[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] :][: lengths[i]])
    return hashes


class HashedWords(NamedTuple):
    """A flat array of word ``hashes`` for a batch of texts, with ``offsets`` delimiting each."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Tokenize and hash ``texts``, which must not contain nulls."""
        delimited = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNSPACED_OR_NON_WORD_PATTERN, r" \1 "
        )
        data, offsets = flatten_bytes(pc.binary_replace_slice(delimited, 0, 0, " "))
        in_word = np.frombuffer(
            data.tobytes().translate(_WORD_BYTE_TABLE) + b"\0", bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        return cls(
            hash_strings(data, starts, lengths), np.searchsorted(starts, offsets)
        )

    @classmethod
    def joined(cls, parts: Sequence[HashedWords]) -> HashedWords:
        """Concatenate several batches in order."""
        counts = np.concatenate([part.counts() for part in parts])
        return cls(
            np.concatenate([part.hashes for part in parts]), lengths_to_offsets(counts)
        )

    def counts(self) -> np.ndarray:
        """Return the number of hashes in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.arange(len(self.offsets) - 1).repeat(self.counts())

    def ngrams(self, n: int) -> HashedWords:
        """Return a hash for each word n-gram. N-grams do not cross text boundaries."""
        ngram_hashes = self.hashes
        for shift in range(1, n):
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[shift:]
            )
        counts = np.maximum(self.counts() - (n - 1), 0)
        return HashedWords(
            ngram_hashes[concat_ranges(self.offsets[:-1], counts)],
            lengths_to_offsets(counts),
        )

    def min_hash(self, seed: int = 0) -> np.ndarray:
        """Return a signed MinHash per text; collision probability equals Jaccard similarity."""
        min_hashes = np.zeros(len(self.offsets) - 1, np.uint64)
        non_empty = self.counts() > 0
        permuted = self.hashes * (mix64(np.array([seed], np.uint64)) | 1)
        min_hashes[non_empty] = np.minimum.reduceat(
            permuted, self.offsets[:-1][non_empty]
        )
        return min_hashes.view(np.int64)

    def as_lists(self) -> pa.Array:
        """Return an Arrow list array with one list of signed 64-bit hashes per text."""
        return pa.LargeListArray.from_arrays(self.offsets, self.hashes.view(np.int64))
