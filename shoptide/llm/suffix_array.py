"""Suffix array and permuted longest-common-prefix (PLCP) array construction.

Uses SA-IS (Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting", 2009). A suffix is *S-type* if it sorts before the next suffix and *L-type*
otherwise; an S-type suffix preceded by an L-type suffix is *leftmost S-type* (LMS). The order of the
LMS suffixes induces the order of all others in two passes. Each pass processes contiguous blocks
of filled slots so that it can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

from shoptide.llm.arrays import (
    run_start_mask,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
)

_EMPTY = -1
_MAX_COMPARISON_BYTES = 1 << 15


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array ``data``, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int32)
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in suffix array ``sa``, indexed by text position.

    Two suffixes only need comparing when their preceding bytes differ. Otherwise the match ends at
    the same offset as the previous position's match (Kärkkäinen, Manzini and Puglisi, "Permuted
    longest-common-prefix array", 2009).
    """
    size = len(data)
    predecessor = np.full(size, size, np.int32)
    predecessor[sa[1:]] = sa[:-1]
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    pending = np.flatnonzero(prev_byte[:size] != prev_byte[predecessor])

    windows = sliding_uint64_view(data)
    match_ends = np.zeros(size, np.int32)
    pos = pending
    pred_pos = predecessor[pending].astype(np.int64)
    while len(pending):
        diff_bits = windows[pos] ^ windows[pred_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, pred_pos))
        match_ends[pending] = pos + step
        active = np.flatnonzero(step == 8)
        pending = pending[active]
        pos = pos[active] + 8
        pred_pos = pred_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more symbols, which must end with a unique zero sentinel."""
    buckets = _Buckets(symbols)
    lms_positions = np.flatnonzero(buckets.leftmost_smaller)
    approx_sa = buckets.induce(lms_positions)
    ranks = _rank_lms_substrings(
        symbols, lms_positions, approx_sa[buckets.leftmost_smaller[approx_sa]]
    )
    if ranks.max() + 1 < len(ranks):
        return buckets.induce(lms_positions[_sort_suffixes(ranks)])
    sorted_lms = np.empty_like(lms_positions)
    sorted_lms[ranks] = lms_positions
    return buckets.induce(sorted_lms)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, which spans from one LMS position to the next."""
    lms_index = np.empty(len(symbols), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    sorted_indices = lms_index[sorted_lms]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[sorted_indices]
    is_new_rank = run_start_mask(lengths)
    same_length = np.flatnonzero(~is_new_rank)
    for start in range(0, len(same_length), _MAX_COMPARISON_BYTES):
        pairs = same_length[start : start + _MAX_COMPARISON_BYTES]
        sizes = lengths[pairs]
        diff = (
            symbols[concat_ranges(sorted_lms[pairs], sizes)]
            != symbols[concat_ranges(sorted_lms[pairs - 1], sizes)]
        )
        is_new_rank[
            pairs[sizes.cumsum().searchsorted(np.flatnonzero(diff), "right")]
        ] = True
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[sorted_indices] = is_new_rank.cumsum() - 1
    return ranks


class _Buckets:
    """Suffix types and suffix array bucket boundaries for induced sorting.

    Suffixes are bucketed by type, first symbol and the run length of that symbol. This allows an
    entire run to be induced in one step from the suffix that follows it.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        starts = np.flatnonzero(run_start_mask(symbols)).astype(np.int32)
        lengths = np.diff(starts, append=np.int32(len(symbols)))
        run_symbols = symbols[starts]
        run_is_s_type = np.append(run_symbols[:-1] < run_symbols[1:], True)
        is_s_type = run_is_s_type.repeat(lengths)
        self._after_larger = np.concatenate([[False], ~is_s_type[:-1]])
        self.leftmost_smaller = is_s_type & self._after_larger
        self._run_before = np.zeros(
            len(symbols), np.min_scalar_type(-int(lengths.max()) - 1)
        )
        self._run_before[starts[1:]] = lengths[:-1]

        # Bucket order per symbol: L-type by ascending run length, then S-type by descending run length.
        max_lengths = np.zeros(run_symbols.max() + 1, np.int32)
        np.maximum.at(max_lengths, run_symbols, lengths)
        first_bucket = lengths_to_offsets(2 * max_lengths).astype(np.int32)
        run_remaining = (starts + lengths).repeat(lengths) - np.arange(
            len(symbols), dtype=np.int32
        )
        self._bucket = first_bucket[symbols + is_s_type] + np.where(
            is_s_type, -run_remaining, run_remaining - 1
        )
        sizes = np.bincount(self._bucket, minlength=first_bucket[-1])
        self._borders = lengths_to_offsets(sizes)
        self._holds_smaller = (
            np.tile([False, True], len(max_lengths))
            .repeat(max_lengths.repeat(2))
            .repeat(sizes)
        )

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        # Suffix 0 has no preceding symbol, so it is a safe placeholder for slots that the first pass skips.
        sa = np.where(self._holds_smaller, np.int32(0), np.int32(_EMPTY))
        heads = self._borders[:-1].copy()
        self._append(sa, heads, lms_positions)
        self._sweep(sa, heads, self._run_before * self._after_larger)
        reversed_sa = np.where(self._holds_smaller[::-1], np.int32(_EMPTY), sa[::-1])
        reversed_sa[-1] = len(sa) - 1
        self._sweep(
            reversed_sa,
            len(sa) - self._borders[1:],
            self._run_before * ~self._after_larger,
        )
        return reversed_sa[::-1]

    def _sweep(
        self, sa: np.ndarray, heads: np.ndarray, prev_run_lengths: np.ndarray
    ) -> None:
        cursor, window_size = 0, _MAX_COMPARISON_BYTES
        while cursor < len(sa):
            window = sa[cursor : cursor + window_size]
            gap = window.argmin()
            filled = (window[:gap] if window[gap] == _EMPTY else window).astype(
                np.int64
            )
            counts = prev_run_lengths[filled].astype(np.int64)
            self._append(sa, heads, concat_ranges(filled - counts, counts))
            cursor = cursor + len(filled)
            window_size = min(4 * len(filled) + 2048, _MAX_COMPARISON_BYTES)

    def _append(self, sa: np.ndarray, heads: np.ndarray, suffixes: np.ndarray) -> None:
        """Insert suffixes into the next free slots of their buckets, preserving input order."""
        indices = np.arange(len(suffixes))
        keys = self._bucket[suffixes].astype(np.int64) << 32 | indices
        keys.sort()
        bucket = keys >> 32
        slots = (
            heads[bucket]
            + indices
            - np.maximum.accumulate(indices * run_start_mask(bucket))
        )
        sa[slots] = suffixes[keys & 0xFFFFFFFF]
        np.add.at(heads, bucket, 1)
