"""Batched Viterbi decoding of subword lattices in the max-plus semiring."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptide.llm.arrays import (
    to_binary_array,
    bounded_slices,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from shoptide.llm.pieces import Vocabulary

_CHARACTERS_PER_BATCH = 1 << 16
_MAX_CACHE_BYTES = 1 << 20


def viterbi_segment(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Segment each normalized text into piece IDs. Out-of-vocabulary characters map to the unknown piece."""
    lengths = pc.utf8_length(texts).to_numpy()
    chunks = bounded_slices(lengths, _CHARACTERS_PER_BATCH)
    paths = (
        _viterbi_segment_batch(
            vocabulary, _to_code_points(texts[chunk]), lengths[chunk]
        )
        for chunk in chunks
    )
    return pa.chunked_array(paths, pa.list_(pa.int32())).combine_chunks()


class Encoder:
    """Encodes normalized texts as token IDs.

    Texts are split into words at boundaries that no piece can span, and frequent words are cached.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: Sequence[str]) -> pa.ListArray:
        data, text_offsets = to_byte_buffers(pa.array(texts, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._vocabulary.always_cut(data[:-1], data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        words = encoded.dictionary
        word_indices = encoded.indices[num_cached:]
        ids = pa.concat_arrays(
            [self._ids, self._encode(words[num_cached:].cast(pa.string()))]
        )
        self._remember(
            words, ids, np.bincount(word_indices.to_numpy(), minlength=len(words))
        )
        ids_by_word = ids.take(word_indices)
        return to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)],
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray, counts: np.ndarray) -> None:
        """Cache the most frequently used words up to the size limit. Every cached word is rehashed on each batch."""
        counts[: len(self._uses)] += self._uses
        order = (-counts).argsort()
        top_indices = order[
            pc.binary_length(words).to_numpy()[order].cumsum() <= _MAX_CACHE_BYTES
        ]
        self._words, self._ids, self._uses = (
            words.take(top_indices),
            ids.take(top_indices),
            counts[top_indices],
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """Run `viterbi_segment`, with byte fallback for unknown characters if the vocabulary supports it."""
        vocabulary = self._vocabulary
        paths = viterbi_segment(self._vocabulary, texts)
        pieces = paths.values.to_numpy()
        unknown_indices = np.flatnonzero(pieces == vocabulary.unknown)
        if not vocabulary.has_bytes or not len(unknown_indices):
            return paths
        code_points = _to_code_points(texts)[
            lengths_to_offsets(vocabulary.lengths[pieces])[unknown_indices]
        ]
        sizes = np.ones(len(pieces), np.int64)
        sizes[unknown_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = pieces.repeat(sizes)
        offsets = lengths_to_offsets(sizes)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(offsets[unknown_indices], sizes[unknown_indices])] = (
            vocabulary.byte_ids[utf8_bytes]
        )
        return to_list_array(ids, offsets[paths.offsets.to_numpy()])


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state before each transfer matrix and after the last one.

    Both ends of the chain must have a single state. The max-plus product is associative, so adjacent
    matrices are multiplied in a tree reduction. Backtracking then recovers the state between each pair
    of factors from the known states on either side of their product.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = find_best_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), start_state, end_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [start_state, int((left[start_state] + right[:, end_state]).argmax())]
    return states + outer_states[len(pairs) :]


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        to_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )


def _edges(
    vocabulary: Vocabulary, code_points: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and ID of every matching piece that ends at or before ``limits[start]``."""
    starts = np.arange(len(code_points))
    nodes = np.zeros(len(code_points), np.int64)
    matches = []
    for length in range(1, vocabulary.longest + 1):
        nodes, pieces = vocabulary.extend(nodes, code_points[starts + length - 1])
        if length == 1:
            pieces[pieces < 0] = vocabulary.unknown
        matches.append((starts[pieces >= 0], pieces[pieces >= 0]))
        can_extend = (nodes >= 0) & (starts + length < limits[starts])
        starts = starts[can_extend]
        nodes = nodes[can_extend]
    return tuple(map(np.concatenate, zip(*matches)))


def _viterbi_segment_batch(
    vocabulary: Vocabulary, code_points: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    text_offsets = lengths_to_offsets(lengths)
    positions = np.arange(len(code_points) + 1)
    starts, pieces = _edges(vocabulary, code_points, text_offsets[1:].repeat(lengths))
    # Use the built-in dtypes: an unpickled array has its own dtype copy, which makes `maximum.at` much slower.
    weights, stops = (
        vocabulary.weights.view(np.float64),
        starts + vocabulary.lengths.view(np.int64)[pieces],
    )

    # Every path passes through the boundaries that no piece spans, so the segments between them are decoded in lockstep.
    max_stops = positions.copy()
    np.maximum.at(max_stops, starts + 1, stops)
    is_boundary = np.maximum.accumulate(max_stops) == positions
    depths = stops - np.maximum.accumulate(positions * is_boundary)[starts]
    order = depths.astype(np.min_scalar_type(depths.max(initial=0))).argsort(
        kind="stable"
    )
    sources, stops, pieces = (
        np.where(is_boundary[starts], 0, starts)[order],
        stops[order],
        pieces[order],
    )

    best_scores = np.full(len(positions), -np.inf)
    last_pieces = np.full(len(positions), vocabulary.unknown, np.int32)
    best_scores[0], offset = 0, 0
    for count in np.bincount(depths)[1:].tolist():
        source, stop, piece = (
            column[offset : offset + count] for column in (sources, stops, pieces)
        )
        allowed = vocabulary.may_follow(last_pieces[source], piece)
        stop, piece, offset = stop[allowed], piece[allowed], offset + count
        scores = best_scores[source[allowed]] + weights[piece]
        np.maximum.at(best_scores, stop, scores)
        is_best = scores == best_scores[stop]
        last_pieces[stop[is_best]] = piece[is_best]

    on_path = np.zeros(len(positions), bool)
    cursors = np.flatnonzero(is_boundary)[1:]
    while len(cursors):
        on_path[cursors] = True
        cursors = cursors - vocabulary.lengths[last_pieces[cursors]]
        cursors = cursors[~is_boundary[cursors]]
    return to_list_array(last_pieces[on_path], on_path.cumsum()[text_offsets])
