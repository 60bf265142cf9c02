"""Cache tokenizer output so that repeated words are not tokenized again.

Subword tokenizers never merge across certain spaces, and words repeat heavily in a corpus. Texts
are therefore split into *chunks* at those spaces, and only uncached chunks are tokenized.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.batches import unflatten_bytes, flatten_bytes
from quotemill.llm.words import hash_strings

# Capacity of each cache buffer (chunks and results), and the bytes budgeted per entry.
_MEMO_BYTES = 20 << 20
_ENTRY_BYTES = 20

_SLOT_BITS = 22


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts, given as a flat UTF-8 buffer, before each byte set in ``split_mask``.

    Returns the chunks of all texts and each text's offsets into those chunks.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class ChunkCache:
    """A fixed-size cache of binary results keyed by chunk. Evicted results are recomputed.

    The cache is direct-mapped: a chunk hashes to a slot that points to a single candidate entry.
    Unused slots point to entry 0, an empty sentinel that never matches because chunks are non-empty.
    """

    def __init__(self):
        self._chunks = _ByteArena()
        self._results = _ByteArena()
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._n_entries = 1

    def __reduce__(self):
        """Pickle as an empty cache, so that each worker builds its own."""
        return ChunkCache, ()

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], chunks: pa.Array
    ) -> pa.Array:
        """Return the result for each chunk, passing only distinct cache misses to ``compute``."""
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary.view(pa.large_binary())
        data, offsets = flatten_bytes(distinct)
        slots = hash_strings(data, offsets[:-1], np.diff(offsets)) >> (64 - _SLOT_BITS)
        entry_ids = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._chunks.take(entry_ids, self._n_entries), distinct)
        )
        computed = compute(encoded.dictionary.take(misses))
        results = pa.concat_arrays(
            [self._results.take(entry_ids, self._n_entries), computed]
        )
        result_indices = np.arange(len(distinct))
        result_indices[misses] = len(distinct) + np.arange(len(misses))

        is_free = entry_ids[misses] == 0
        self._remember(
            slots[misses[is_free]],
            distinct.take(misses[is_free]),
            computed.filter(is_free),
        )
        return results.take(result_indices[encoded.indices.to_numpy()])

    def _remember(self, slots: np.ndarray, chunks: pa.Array, results: pa.Array) -> None:
        first_id = self._n_entries
        if self._chunks.put(first_id, chunks) and self._results.put(first_id, results):
            self._slots[slots] = first_id + np.arange(len(slots))
            self._n_entries += len(slots)
        else:
            # Frequent chunks tend to be cached early, so evict the newer half of the entries.
            self._n_entries -= self._n_entries // 2
            self._slots[self._slots >= self._n_entries] = 0


class _ByteArena:
    """Byte strings indexed by entry id, stored in a buffer that is never reallocated."""

    def __init__(self):
        self._data = np.empty(_MEMO_BYTES, np.uint8)
        self._offsets = np.zeros(_MEMO_BYTES // _ENTRY_BYTES, np.int64)

    def take(self, entry_ids: np.ndarray, n_entries: int) -> pa.Array:
        return unflatten_bytes(self._data, self._offsets[: n_entries + 1]).take(
            entry_ids
        )

    def put(self, first: int, values: pa.Array) -> bool:
        """Store values starting at entry ``first``. Return False if they do not fit."""
        data, offsets = flatten_bytes(values)
        start = self._offsets[first]
        fits = first + len(offsets) <= len(self._offsets) and start + len(data) <= len(
            self._data
        )
        if fits:
            self._data[start : start + len(data)] = data
            self._offsets[first : first + len(offsets)] = start + offsets
        return fits
