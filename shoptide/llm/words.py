"""Vectorized word tokenization and hashing for batches of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptide.llm.arrays import (
    sliding_uint64_view,
    to_byte_buffers,
    mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
)

# Lookup tables for `bytes.translate` that flag word bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Whitespace and punctuation from the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges into ``data``. Text i has word indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        """Split each text into maximal runs of the bytes flagged in ``word_byte_table``."""
        data, text_offsets = to_byte_buffers(texts)
        in_word = np.frombuffer(
            b"\0" + data.tobytes().translate(word_byte_table) + b"\0", bool
        )
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        stops = np.flatnonzero(in_word[:-1] ^ continues_word)
        return cls(data, starts, stops - starts, starts.searchsorted(text_offsets))

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase words without punctuation, so matching ignores case and formatting."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
        )
        return cls.split(normalised, LETTERS_AND_DIGITS)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_segment_ids(self.counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to its first ``prefix_bytes`` bytes before hashing if set."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        windows = sliding_uint64_view(self.data)
        hashes = mix(windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = long_words.repeat(tail_blocks)
        offset = 8 * concat_ranges(np.ones_like(tail_blocks), tail_blocks)
        tail = (
            windows[self.starts[word_idx] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_words] += sum_segments(
            mix(mix(tail) + offset.view(np.uint64) * _HASH_MULTIPLIER),
            lengths_to_offsets(tail_blocks),
            np.uint64,
        )
        return hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and the shingle count per text."""
        hashes = self.hashes()
        counts = np.maximum(self.counts - width + 1, 0)
        combined = hashes
        for offset in range(1, width):
            combined = combined[:-1] * _HASH_MULTIPLIER + hashes[offset:]
        return mix(combined[concat_ranges(self.offsets[:-1], counts)]), counts
