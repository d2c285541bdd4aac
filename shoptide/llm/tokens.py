"""SentencePiece encoding and decoding of documents.

Most documents are encoded without a shuffle. Large ones are distributed across tasks using a max-plus scan:

1. Split the document into fixed-size chunks, regardless of content. A *state* at a chunk boundary is a
   position at or just before the boundary, paired with the piece that starts at that position.
2. Compute a transfer matrix per chunk: the best score from each start state to each end state.
3. Group only these small matrices by document and multiply them to find the best state at each boundary.
4. Backtrace each chunk independently between its two boundary states.

Both paths produce the same token IDs, which match the SentencePiece library for BPE models.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    collect_list,
    flatten,
    get,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from shoptide.llm.arrays import bounded_slices, sum_segments
from shoptide.llm.batches import (
    BATCH_BYTES,
    ColumnBatch,
    map_batches,
    rebatch_by_bytes,
    valid_utf8_text,
)
from shoptide.llm.lattice import Encoder, viterbi_segment, find_best_states
from shoptide.llm.pieces import Vocabulary
from shoptide.sources.scratch import materialize_with_metrics

_ENCODING_BATCH_BYTES = 2 << 20


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    large_doc_bytes: int = 32_768,
    chunk_characters: int = 4096,
) -> DataFrame:
    """Tokenize every row into ``doc_id, token_ids, lossless``, without BOS or EOS tokens.

    ``lossless`` is true if decoding the tokens reproduces the text exactly. It is false if the model's
    normalisation alters the text, e.g. one containing the model's whitespace marker. Null text yields no
    tokens, and invalid UTF-8 is replaced with U+FFFD. Document IDs may be null or duplicated, and other
    columns are ignored. ``large_doc_bytes`` and ``chunk_characters`` only affect how the work is split.
    """
    if chunk_characters < vocabulary.longest:
        raise ValueError("a chunk must be able to hold the longest piece")
    docs = documents.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    is_large = octet_length("text") > large_doc_bytes
    encode_fn = partial(_encode_documents, vocabulary=vocabulary)
    encoded = map_batches(
        docs.filter(~is_large),
        encode_fn,
        "doc_id long, token_ids array<int>, lossless boolean",
    )

    # Materializing the chunks keeps the generated row IDs stable downstream.
    chunks, metrics = materialize_with_metrics(
        map_batches(
            docs.filter(is_large).withColumn("row", monotonically_increasing_id()),
            partial(_split_into_chunks, vocabulary=vocabulary, size=chunk_characters),
            "row long, number int, doc_id long, text string, start int, stop int, lossless boolean",
        )
    )
    if metrics["rows"]:
        encoded = encoded.unionByName(_encode_chunks(chunks, vocabulary))
    if vocabulary.has_bytes:
        return encoded
    return encoded.withColumn(
        "token_ids", _collapse_repeated_token(vocabulary.unknown, col("token_ids"))
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token IDs to text; see `Vocabulary.decode`. Null decodes to an empty string."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        parts = bounded_slices(ids.value_lengths().fill_null(0).to_numpy(), BATCH_BYTES)
        return pa.array(
            [text for part in parts for text in vocabulary.decode(ids[part])],
            pa.string(),
        )

    return arrow_udf(decode_batch, "string")(token_ids.cast("array<int>"))


def _encode_chunks(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    repartitioned = chunks.repartition("row", "number")
    transfer_fn = partial(_transfer_matrices, vocabulary=vocabulary)
    matrices = map_batches(
        repartitioned,
        transfer_fn,
        "row long, number int, shifts array<int>, matrix array<double>",
    )
    boundaries = matrices.groupBy("row").applyInArrow(
        _find_best_boundaries, "row long, number int, head int, tail int"
    )
    encoded_chunks = map_batches(
        repartitioned.join(boundaries, ["row", "number"]),
        partial(_backtrace, vocabulary=vocabulary),
        "row long, number int, doc_id long, ids array<int>, lossless boolean",
    )
    sorted_chunks = sort_array(collect_list(struct("number", "ids")))
    return (
        encoded_chunks.groupBy("row", "doc_id")
        .agg(
            flatten(sorted_chunks["ids"]).alias("token_ids"),
            bool_and("lossless").alias("lossless"),
        )
        .drop("row")
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[ColumnBatch]:
    encoder = Encoder(vocabulary)
    for batch in rebatch_by_bytes(batches, "text", _ENCODING_BATCH_BYTES):
        texts = batch["text"].to_pylist()
        ids = encoder([vocabulary.normalise(text) for text in texts])
        lossless = [
            text == decoded for text, decoded in zip(texts, vocabulary.decode(ids))
        ]
        yield {"doc_id": batch["doc_id"], "token_ids": ids, "lossless": lossless}


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, size: int
) -> Iterator[ColumnBatch]:
    """Yield chunks as ``text[start:stop]``, where ``text`` overlaps each neighbour by the maximum piece length."""
    for batch in rebatch_by_bytes(batches, "text"):
        for document in batch.to_pylist():
            text = vocabulary.normalise(document["text"])
            starts = np.arange(0, max(len(text), 1), size)
            context_starts, stops = np.maximum(
                starts - vocabulary.longest, 0
            ), np.minimum(starts + size, len(text))
            doc_fields = {
                "row": document["row"],
                "doc_id": document["doc_id"],
                "lossless": vocabulary.without_added_space(text) == document["text"],
            }
            yield {
                **{name: [value] * len(starts) for name, value in doc_fields.items()},
                "number": np.arange(len(starts)),
                "text": [
                    text[start : stop + vocabulary.longest]
                    for start, stop in zip(context_starts, stops)
                ],
                "start": starts - context_starts,
                "stop": stops - context_starts,
            }


def _boundary_states(
    vocabulary: Vocabulary, text: str, boundary: int
) -> list[tuple[int, int]]:
    """Return the candidate ``(position, piece)`` states at a chunk boundary.

    A position qualifies if any piece starting there covers the character after the boundary, and is
    paired with every piece starting there. Each end of the document has one state, with wildcard piece -1.
    """
    if boundary in (0, len(text)):
        return [(boundary, -1)]
    states = []
    for start in range(max(boundary - vocabulary.longest + 1, 0), boundary + 1):
        stops = range(start + 1, min(start + vocabulary.longest, len(text)) + 1)
        pieces = {
            stop: vocabulary.ids[text[start:stop]]
            for stop in stops
            if text[start:stop] in vocabulary.ids
        }
        pieces.setdefault(start + 1, vocabulary.unknown)
        if max(pieces) > boundary:
            states += [(start, piece) for piece in pieces.values()]
    return states


def _find_safe_boundaries(
    vocabulary: Vocabulary, text: str, start: int, stop: int
) -> tuple[int, int]:
    """Return the first and last positions between ``start`` and ``stop`` that no piece can span, else ``stop``."""

    def find_first_safe(positions: range) -> int:
        return next(
            (
                pos
                for pos in positions
                if text[pos - 1 : pos + 1] not in vocabulary.joinable
            ),
            stop,
        )

    return find_first_safe(range(start + 1, stop)), find_first_safe(
        range(stop - 1, start, -1)
    )


def _transfer_matrices(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[ColumnBatch]:
    """Yield each chunk's transfer ``matrix`` and its start states' offsets from the chunk start (``shifts``).

    All paths are identical between two positions that no piece spans. That middle section would add a
    constant to every entry, so only the head and tail on either side of it are searched.
    """
    for batch in rebatch_by_bytes(batches, "text"):
        span_ids, entries, shifts = {}, [], []
        for text, start, stop in zip(
            *(batch[name].to_pylist() for name in ("text", "start", "stop"))
        ):
            sources, targets = _boundary_states(
                vocabulary, text, start
            ), _boundary_states(vocabulary, text, stop)
            head_stop, tail_start = _find_safe_boundaries(
                vocabulary, text, start, targets[0][0]
            )
            has_middle = head_stop < targets[0][0]
            spans = {}
            for left in {position for position, _ in sources}:
                for right in {position for position, _ in targets}:
                    parts = (
                        (text[left:head_stop], text[tail_start:right])
                        if has_middle
                        else [text[left:right]] * 2
                    )
                    spans[left, right] = [
                        *(span_ids.setdefault(part, len(span_ids)) for part in parts),
                        has_middle,
                    ]
            entries.append(
                np.array(
                    [
                        [*spans[a, b], src, dst]
                        for a, src in sources
                        for b, dst in targets
                    ],
                    np.int32,
                )
            )
            shifts.append([position - start for position, _ in sources])
        paths = viterbi_segment(vocabulary, pa.array(span_ids, pa.string()))
        pieces, offsets = (
            np.append(paths.values.to_numpy(), vocabulary.unknown),
            paths.offsets.to_numpy(),
        )
        scores = sum_segments(vocabulary.weights[pieces[:-1]], offsets, np.float64)

        def build_matrix(entry: np.ndarray) -> np.ndarray:
            head, tail, has_middle, src, dst = entry.T
            valid_start = (src < 0) | (pieces[offsets[head]] == src)
            valid_end = (dst < 0) | vocabulary.may_follow(
                pieces[offsets[tail + 1] - 1], dst.clip(0)
            )
            return np.where(
                valid_start & valid_end,
                scores[head] + has_middle * scores[tail],
                -np.inf,
            )

        yield {
            "row": batch["row"],
            "number": batch["number"],
            "shifts": shifts,
            "matrix": list(map(build_matrix, entries)),
        }


def _find_best_boundaries(chunks: pa.Table) -> pa.Table:
    """Return the ``head`` and ``tail`` offsets that align each chunk with its document's best path."""
    chunks = chunks.sort_by("number")
    all_shifts = chunks["shifts"].to_pylist()
    matrices = [
        flat.values.to_numpy().reshape(len(shifts), -1)
        for flat, shifts in zip(chunks["matrix"], all_shifts)
    ]
    offsets = pa.array(
        [
            shifts[i]
            for shifts, i in zip([*all_shifts, [0]], find_best_states(matrices))
        ],
        pa.int32(),
    )
    return pa.table(
        {
            "row": chunks["row"],
            "number": chunks["number"],
            "head": offsets[:-1],
            "tail": offsets[1:],
        }
    )


def _backtrace(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[ColumnBatch]:
    encoder = Encoder(vocabulary)
    for batch in rebatch_by_bytes(batches, "text", _ENCODING_BATCH_BYTES):
        chunks = batch.to_pylist()
        texts = [
            row["text"][row["start"] + row["head"] : row["stop"] + row["tail"]]
            for row in chunks
        ]
        ids = encoder(texts)
        lossless = [
            row["lossless"] and a == b
            for row, a, b in zip(chunks, texts, vocabulary.spell(ids))
        ]
        yield {
            **{name: batch[name] for name in ("row", "number", "doc_id")},
            "ids": ids,
            "lossless": lossless,
        }


def _collapse_repeated_token(token_id: int, ids: Column) -> Column:
    return F.filter(
        ids, lambda x, i: (x != token_id) | ~get(ids, i - 1).eqNullSafe(token_id)
    )
