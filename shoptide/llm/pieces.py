"""NumPy lookup tables for a SentencePiece model's vocabulary and valid piece transitions."""

from __future__ import annotations

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema

from shoptide.llm.arrays import HashSet, to_byte_buffers, mix, lengths_to_offsets

_SPACE_MARK = "▁"
_CHARACTER_BITS = 21
_CACHE_BITS = 18
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class Vocabulary:
    """The vocabulary of a unigram or BPE model, with the whitespace marker replaced by a plain space.

    Both model types select the piece sequence that maximises the sum of `weights`, subject to every
    adjacent pair satisfying `may_follow`. A unigram model allows every transition.
    In a BPE model all weights are zero and only one path is valid, because a sequence is the BPE
    encoding of its text if and only if every adjacent pair is the BPE encoding of its own text.
    """

    def __init__(self, model_proto: bytes) -> None:
        proto = schema.ModelProto.FromString(model_proto)
        piece_types = schema.ModelProto.SentencePiece
        supported = proto.trainer_spec.model_type in (
            schema.TrainerSpec.UNIGRAM,
            schema.TrainerSpec.BPE,
        )
        if not supported or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self._normaliser = SentencePieceProcessor(model_proto=model_proto)
        self._adds_space = proto.normalizer_spec.add_dummy_prefix
        self.unknown = self._normaliser.unk_id()
        self.has_bytes = proto.trainer_spec.byte_fallback
        self.byte_ids = np.array(
            [self._normaliser.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        texts = [
            piece.piece.replace(_SPACE_MARK, " ") * (piece.type == piece_types.NORMAL)
            for piece in proto.pieces
        ]
        surfaces = [text.encode() for text in texts]
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[self.unknown] = proto.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self.lengths = np.array([len(text) or 1 for text in texts])

        self.ids = {text: piece_id for piece_id, text in enumerate(texts) if text}
        self.weights = np.array([piece.score for piece in proto.pieces])
        self.weights[self.unknown] = self.weights.min() - 10
        self._merges = None
        if proto.trainer_spec.model_type == schema.TrainerSpec.BPE:
            self._merges = _MergeOrder(
                texts, self.ids, self.weights.tolist(), self.unknown
            )
            self.ids = {
                text: piece_id
                for text, piece_id in self.ids.items()
                if self._merges.reachable[piece_id]
            }
            self.weights = np.zeros(len(texts))
        self.longest = max(map(len, self.ids))
        self.joinable = {
            text[pos : pos + 2] for text in self.ids for pos in range(len(text) - 1)
        }
        self._always_cut = _boundary_byte_pairs(self.joinable)
        self._build_trie()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a model file. The file only needs to exist on the machine that submits the job."""
        return cls(Path(path).read_bytes())

    def normalise(self, text: str) -> str:
        """Apply the model's normaliser to the text."""
        return self._normaliser.normalize(text).replace(_SPACE_MARK, " ")

    def extend(
        self, nodes: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each trie node (root is 0) by one character; return child nodes and piece ids, -1 if absent."""
        edges = self._edges.find(
            mix((nodes << _CHARACTER_BITS | code_points).view(np.uint64))
        )
        return self._edge_nodes[edges], self._edge_pieces[edges]

    def always_cut(self, left_bytes: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that have a token boundary in every segmentation."""
        return self._always_cut.take(left_bytes.astype(np.uint16) << 8 | right_bytes)

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``right_ids`` may directly follow its counterpart in ``left_ids``."""
        return (
            self._merges.stay_apart(left_ids, right_ids)
            if self._merges
            else np.ones(len(left_ids), bool)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids. Null and out-of-range ids map to the unknown token, invalid bytes to U+FFFD."""
        return [self.without_added_space(text) for text in self.spell(ids)]

    def without_added_space(self, text: str) -> str:
        """Strip the dummy prefix space added by the normaliser."""
        return text.removeprefix(" ") if self._adds_space else text

    def spell(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to normalised text, keeping any dummy prefix."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self.unknown
        )
        data, offsets = to_byte_buffers(self._surfaces.take(flat_ids))
        text_offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            _decode_bytes(data[start:stop].tobytes())
            for start, stop in pairwise(text_offsets)
        ]

    def _build_trie(self) -> None:
        prefixes = sorted(
            {text[:size] for text in self.ids for size in range(1, len(text) + 1)}
        )
        nodes = {prefix: node_id for node_id, prefix in enumerate(["", *prefixes])}
        keys = [
            nodes[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
            for prefix in prefixes
        ]
        self._edges, order = _build_hash_index(keys)
        self._edge_nodes = np.append(order + 1, -1)
        self._edge_pieces = np.array(
            [*(self.ids.get(prefixes[index], -1) for index in order), -1], np.int32
        )


class _MergeOrder:
    """The BPE merge sequence of each piece: the first symbol, last symbol and next merge score at each stage."""

    def __init__(
        self, texts: list[str], ids: dict[str, int], scores: list[float], unk_id: int
    ) -> None:
        score_by_text = {text: scores[piece_id] for text, piece_id in ids.items()}
        stages, self.reachable, first_stages = [], [], []
        for text in texts:
            first_stages.append(len(stages))
            symbols = list(text) or [""]
            while True:
                pair_scores = [
                    score_by_text.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(pair_scores, default=-np.inf)
                stages.append(
                    (
                        ids.get(symbols[0], unk_id),
                        ids.get(symbols[-1], unk_id),
                        best_score,
                    )
                )
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.reachable.append(len(symbols) == 1)
        self._first_stage = np.array(first_stages)
        first_ids, last_ids, next_scores = zip(*stages)
        self._first = np.array(first_ids, np.int32)
        self._last = np.array(last_ids, np.int32)
        self._upcoming = np.array(next_scores, np.float32)

        merges = {
            ids[text[:pos]] << 32 | ids[text[pos:]]: score
            for text, score in score_by_text.items()
            for pos in range(1, len(text))
            if text[:pos] in ids and text[pos:] in ids
        }
        self._merges, order = _build_hash_index(list(merges))
        self._merge_scores = np.append(
            np.array(list(merges.values()))[order], -np.inf
        ).astype(np.float32)
        self._remembered = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as that same pair. Caches recent results."""
        if self._remembered is None:
            self._remembered = np.full(1 << _CACHE_BITS, -1)
        pairs = left.astype(np.int64) << 31 | right
        slots = (pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = self._remembered[slots[misses]] = pairs[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges (highest score first, leftmost on ties) and check none crosses their boundary."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(pending):
            boundary_pairs = (
                self._last[left].astype(np.int64) << 32 | self._first[right]
            )
            boundary_scores = self._merge_scores[
                self._merges.find(mix(boundary_pairs.view(np.uint64)))
            ]
            left_scores = self._upcoming[left]
            right_scores = self._upcoming[right]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_first = (left_scores >= right_scores)[active]
            pending = pending[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return is_separate


def _boundary_byte_pairs(joinable_pairs: set[str]) -> np.ndarray:
    """Build a lookup table of byte pairs where the second byte starts a character and no piece spans both."""
    table = np.ones((256, 256), bool)
    table[:, _CONTINUATION_BYTES] = False
    for left, right in joinable_pairs:
        table[left.encode()[-1], right.encode()[0]] = False
    return table.ravel()


def _build_hash_index(keys: list[int]) -> tuple[HashSet, np.ndarray]:
    """Return a set of the hashed keys and the original key index for each position in the set."""
    hashes = mix(np.array(keys, np.uint64))
    return HashSet(hashes), hashes.argsort()


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
