"""Cluster exact and near duplicates in a training sample using MinHash signatures.

The fraction of positions at which two signatures agree estimates the Jaccard similarity of their word
shingles (Broder, "On the resemblance and containment of documents", 1997). This still matches duplicates
with a few percent of their words changed, whose SimHash fingerprints differ in many bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoptide.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    mix,
    lengths_to_offsets,
    sum_segments,
)
from shoptide.llm.words import Words

_SHINGLE_WORDS = 3
_MIN_JACCARD_SIMILARITY = 0.7
_MINHASH_MULTIPLIERS = mix(np.arange(1, 65, dtype=np.uint64)) | 1


def signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature: 64 permutations, 16 bits each. A short text is a single shingle."""
    words = Words.folded(texts)
    shingles, counts = words.shingles(_SHINGLE_WORDS)
    min_hashes = np.tile(
        sum_segments(words.hashes(), words.offsets, np.uint64)[:, None],
        len(_MINHASH_MULTIPLIERS),
    )
    non_empty = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[non_empty]
    for permutation, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        min_hashes[non_empty, permutation] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    signature_bytes = (
        mix(min_hashes + _MINHASH_MULTIPLIERS).astype(np.uint16).view(np.uint8)
    )
    return to_binary_array(
        signature_bytes.ravel(), np.arange(len(texts) + 1) * signature_bytes.shape[1]
    )


def cluster_near_duplicates(minhash_signatures: pa.Array) -> np.ndarray:
    """Label each of the given `signatures` with the lowest index in its connected component of near duplicates.

    Signatures are bucketed by LSH bands of four hashes. Each is compared only with the first and the
    previous member of its bucket, which avoids quadratic cost on large clusters.
    """
    hashes = (
        to_byte_buffers(minhash_signatures)[0]
        .view(np.uint16)
        .reshape(-1, len(_MINHASH_MULTIPLIERS))
    )
    parent, edge_batches = np.arange(len(hashes)), []
    for band in hashes.view(np.uint64).T:
        order = band.argsort(kind="stable")
        first_in_bucket = order[band[order].searchsorted(band[order])]
        for pairs in (
            np.stack([first_in_bucket, order]),
            np.stack([order[:-1], order[1:]]),
        ):
            pairs = pairs[
                :, (pairs[0] != pairs[1]) & (band[pairs[0]] == band[pairs[1]])
            ]
            edge_batches.append(
                pairs[
                    :,
                    (hashes[pairs[0]] == hashes[pairs[1]]).mean(axis=1)
                    >= _MIN_JACCARD_SIMILARITY,
                ]
            )
    edges = np.concatenate(edge_batches, axis=1)
    while ((roots := parent[edges])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
