"""Build the suffix array and permuted longest common prefix (PLCP) array of a single shard.

Implements SA-IS (Nong, Zhang and Chan 2009) and the irreducible LCP method of Kärkkäinen, Manzini
and Puglisi (2009), vectorized with NumPy to process many suffixes per step.
"""

from __future__ import annotations

import numpy as np

from quotemill.llm.batches import sliding_uint64, concat_ranges, run_starts

# Marks a slot the current pass has yet to fill. Slots that stay empty hold 0, inducing nothing.
_PENDING = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of the byte array ``data``, in sorted order."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def permuted_lcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, per position, the LCP length of its suffix and the preceding suffix in ``sa``."""
    n = len(data)
    previous = np.full(n, n, np.int32)
    previous[sa[1:]] = sa[:-1]
    # A pair that is the previous pair minus an equal first byte is reducible: its LCP is one less.
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (np.diff(previous) == 1) & (data[:-1] == data[previous[1:] - 1])

    windows = sliding_uint64(data)
    match_ends = np.arange(n, dtype=np.int32)
    starts = pos = match_ends[~is_reducible]
    prev_pos = previous[starts]
    while len(starts):
        differences = windows[pos] ^ windows[prev_pos]
        n_equal = np.bitwise_count(~differences & (differences - np.uint64(1))) >> 3
        n_equal = np.minimum(n_equal, n - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + n_equal
        active = n_equal == 8
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a string terminated by a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    initial_sa = _induced_sort(symbols, is_s_type, lms_positions)
    sorted_lms = initial_sa[is_lms[initial_sa]]
    lms_indices = np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1
    names = _name_substrings(symbols, sorted_lms, lengths)
    if names[-1] + 1 < len(names):
        reduced = np.empty(len(names), np.min_scalar_type(names[-1]))
        reduced[lms_indices] = names
        sorted_lms = lms_positions[_sort_suffixes(reduced)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). Runs of one symbol share their end's type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    run_is_s_type = (symbols[:-1] < symbols[1:])[run_ends]
    return np.append(run_is_s_type.repeat(np.diff(run_ends, prepend=-1)), True)


def _name_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings; equal substrings share a rank."""
    is_new = np.ones(len(starts), bool)
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(candidates):
        candidates = candidates[
            symbols[starts[candidates] + offset]
            == symbols[starts[candidates - 1] + offset]
        ]
        offset += 1
        fully_matched = lengths[candidates] == offset
        is_new[candidates[fully_matched]] = False
        candidates = candidates[~fully_matched]
    return np.cumsum(is_new) - 1


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the LMS suffixes, then of S-type from L-type."""
    n = len(symbols)
    # Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes.
    sizes = np.bincount(
        symbols * np.int64(2) + is_s_type, minlength=2 * int(symbols.max()) + 2
    )
    ends = sizes.cumsum()
    is_s_slot = (np.arange(len(sizes)) % 2 == 1).repeat(sizes)

    sa = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    _append_to_buckets(sa, lms_positions, symbols, ends[::2].copy())
    _induce_pass(sa, symbols, ~is_s_type, ends[::2] - sizes[::2])
    sa[1:][is_s_slot[1:]] = _PENDING
    reversed_sa = sa[::-1].copy()
    _induce_pass(reversed_sa, symbols, np.append(is_s_type[:-1], False), n - ends[1::2])
    return reversed_sa[::-1]


def _induce_pass(
    sa: np.ndarray, symbols: np.ndarray, type_mask: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``sa``, appending each suffix's predecessor to its bucket if set in ``type_mask``.

    Entries before the next pending slot are final, so they are processed as a single batch.
    """
    cursor = n_ready = 0
    while cursor < len(sa):
        lookahead = sa[cursor : cursor + 2 * n_ready + 1024]
        n_ready = int((lookahead == _PENDING).argmax()) or len(lookahead)
        predecessors = lookahead[:n_ready] - np.intp(1)
        predecessors = predecessors[type_mask[predecessors]]
        if len(predecessors):
            _append_to_buckets(sa, predecessors, symbols, heads)
        cursor += n_ready


def _append_to_buckets(
    sa: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Write suffixes at their bucket heads, preserving input order, and advance the heads."""
    first_symbols = symbols[suffixes]
    bucket_order = first_symbols.argsort(kind="stable")
    first_symbols = first_symbols[bucket_order]
    starts = run_starts(first_symbols)
    counts = np.concatenate([starts[1:], [len(first_symbols)]]) - starts
    buckets = first_symbols[starts].astype(np.intp)
    first_slots = heads[buckets]
    sa[concat_ranges(first_slots, counts)] = suffixes[bucket_order]
    heads[buckets] = first_slots + counts
