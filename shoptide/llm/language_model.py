"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

The model uses the Chinese restaurant process (CRP) representation. Each context word has a restaurant
whose customers are the tokens that follow it. Each of its tables is a customer in a shared parent
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word. Gibbs sweeps
resample the table counts at both levels, and predictions are averaged over the sweeps after burn-in.

Nothing that grows with the corpus is broadcast or collected. The vocabulary is partitioned into
*stripes*, and the bigrams into a grid of *cells* keyed by the stripes of their two words. This limits
skew by spreading each frequent word over a whole row and column. Cells are conditionally independent
given one auxiliary gamma variable per context and per word, so each sweep shuffles those variables
from the stripes to the cells and aggregates the table counts back.

During scoring, each *block* of documents deduplicates its bigrams and looks them up in the cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftright,
    zeroifnull,
)

from shoptide.llm.arrays import (
    bounded_slices,
    run_start_mask,
    find,
    lengths_to_offsets,
    sum_segments,
)
from shoptide.llm.batches import (
    BATCH_BYTES,
    ColumnBatch,
    byte_lengths,
    map_batches,
    rebatch_by_bytes,
    text,
)
from shoptide.llm.parcels import (
    PARCELS,
    Records,
    partition_records,
    cogroup_and_apply,
    serialize_records,
    shuffle_blocks,
    deserialize_records,
)
from shoptide.llm.seating import sample_table_counts
from shoptide.llm.words import NOT_SPACE, Words
from shoptide.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

_BLOCK_BYTES = 8 << 20
_LOOKUPS_PER_BATCH = 1 << 17
_END_TOKEN = 0
_SECOND_TOKEN_MASK = 0xFFFFFFFF

# Maximum number of frequent words encoded by rank, which compresses far better than a hash.
_MAX_SHORT_CODES = 1 << 20


@dataclass(frozen=True)
class ModelConfig:
    """Prior hyperparameters for both levels, Gibbs sampler settings and bigram partition sizing."""

    discount: float = 0.8
    strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    cell_tokens: int = 2_000_000
    min_stripes: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0 and self.samples > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and strength and samples must be positive"
            )


@dataclass(frozen=True)
class _ParentTotals:
    """Customer and table counts of the parent restaurant after one sweep."""

    customers: int
    tables: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored as materialized cells and stripes. ``tokens`` is the training token count."""

    tokens: int
    _coder: _WordEncoder
    _grid: _BigramGrid
    _dishes: DataFrame
    _seating: DataFrame
    _stripes: DataFrame
    _parents: tuple[_ParentTotals, ...]

    @classmethod
    def train(
        cls, documents: DataFrame, settings: ModelConfig = ModelConfig()
    ) -> LanguageModel:
        """Train on every token in the ``text`` column. Training is deterministic.

        Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which
        also serves as the context of its first word. Null texts are treated as empty.
        """
        texts = documents.select(text().alias("text"))
        partial_counts = map_batches(texts, _count_words, "hash long, count long")
        word_counts, totals = materialize_with_metrics(
            partial_counts.groupBy("hash").agg(F.sum("count").alias("count")),
            tokens=zeroifnull(F.sum("count")),
        )
        num_stripes = max(
            math.ceil(math.sqrt(totals["tokens"] / settings.cell_tokens)),
            settings.min_stripes,
        )
        encoder = _WordEncoder.of_commonest(word_counts)
        grid = _BigramGrid(num_stripes, totals["rows"], settings)

        by_stripe = shuffle_blocks(
            _map_to_messages(word_counts, partial(grid.send_words, encoder)),
            num_stripes,
        )
        stripes = materialize(
            cogroup_and_apply(grid.open_stripe, _STRIPES_SCHEMA, words=by_stripe)
        )
        by_cell = shuffle_blocks(
            _map_to_messages(texts, partial(grid.send_bigrams, encoder)), num_stripes**2
        )
        cells = materialize(
            cogroup_and_apply(
                grid.open_cell,
                _CELLS_SCHEMA,
                bigrams=by_cell,
                **grid.spread(stripes, "words"),
            )
        )
        delete_materialized(word_counts)

        seating = cells
        parent_totals = [_ParentTotals(totals["tokens"], totals["rows"])]
        for sweep in range(settings.burn_in + settings.samples):
            stale_dfs = [stripes, seating] if sweep else [stripes]
            draws = grid.spread(stripes, "context_draws", "word_draws")
            resample = partial(grid.reseat_cell, sweep, parent_totals[-1])
            seating = materialize(
                cogroup_and_apply(
                    resample,
                    _SEATING_SCHEMA,
                    shared=_column_to_messages(seating, "shared"),
                    **draws,
                )
            )
            partial_sums = {
                "by_context": _column_to_messages(
                    seating, "by_context", floor(col("key") / num_stripes)
                ),
                "by_word": _column_to_messages(
                    seating, "by_word", col("key") % num_stripes
                ),
            }
            resample = partial(grid.reseat_stripe, sweep, parent_totals[-1])
            stripes, metrics = materialize_with_metrics(
                cogroup_and_apply(
                    resample,
                    _STRIPES_SCHEMA,
                    words=_column_to_messages(stripes, "words"),
                    **partial_sums,
                ),
                **{name: zeroifnull(F.sum(name)) for name in ("customers", "tables")},
            )
            parent_totals.append(_ParentTotals(metrics["customers"], metrics["tables"]))
            delete_materialized(*stale_dfs)
        return cls(
            totals["tokens"],
            encoder,
            grid,
            cells,
            seating,
            stripes,
            tuple(parent_totals[-settings.samples :]),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for every row.

        ``score`` is the log10 probability of the text under this model, and ``base_score`` is its log10
        probability under a unigram model with add-one smoothing. A null text is treated as empty and
        contains only the end token. IDs may be null or duplicated, and other columns are ignored.
        A model trained on an empty corpus scores every text as 0.
        """
        grid = self._grid
        input_df = documents.select(col("doc_id").cast("long"), text().alias("text"))
        blocks = map_batches(
            input_df, self._coder.blocks, "doc_ids array<long>, records binary"
        )
        blocks, num_blocks = _renumber_blocks(
            materialize(blocks.withColumn("key", monotonically_increasing_id()))
        )
        lookup_results = cogroup_and_apply(
            partial(grid.answer, self._parents, num_blocks),
            PARCELS,
            asked=shuffle_blocks(
                _map_to_messages(blocks, grid.send_questions), grid.side**2
            ),
            dishes=_column_to_messages(self._dishes, "dishes"),
            shared=_column_to_messages(self._seating, "shared"),
            **grid.spread(self._stripes, "words"),
        )
        block_scores = cogroup_and_apply(
            partial(grid.add_up, self.tokens),
            "key long, n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>",
            answers=shuffle_blocks(materialize(lookup_results), num_blocks),
            block=blocks,
        )
        columns = [col("doc_ids").alias("doc_id"), *block_scores.columns[1:]]
        scores = block_scores.join(blocks.select("key", "doc_ids"), "key").select(
            inline(arrays_zip(*columns))
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


_STRIPES_SCHEMA = "key long, words binary, context_draws binary, word_draws binary, customers long, tables long"
_CELLS_SCHEMA = "key long, dishes binary, shared binary"
_SEATING_SCHEMA = "key long, shared binary, by_context binary, by_word binary"


@dataclass(frozen=True)
class _WordEncoder:
    """Encodes frequent words as their frequency rank, and all others as their hash with the sign bit set."""

    hashes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of_commonest(cls, word_counts: DataFrame) -> _WordEncoder:
        histogram = (
            word_counts.groupBy(floor(log2("count")).alias("bits")).count().collect()
        )
        thresholds = (
            bits
            for bits in range(64)
            if sum(n for bucket, n in histogram if bucket >= bits) <= _MAX_SHORT_CODES
        )
        frequent_words = word_counts.filter(
            floor(log2("count")) >= next(thresholds)
        ).toArrow()
        hashes = frequent_words.sort_by(
            [("count", "descending"), ("hash", "ascending")]
        )["hash"].to_numpy()
        return cls(np.sort(hashes), hashes.argsort().astype(np.int32))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        codes = hashes | np.iinfo(np.int64).min
        order = hashes.argsort()
        indices = find(self.hashes, hashes[order])
        codes[order[indices >= 0]] = self.ranks[indices[indices >= 0]]
        return codes

    def block(self, texts: pa.Array) -> Records:
        """Encode texts as sorted distinct word ``codes``, ``tokens`` indexing into them, and per-text ``lengths``."""
        tokens, lengths = _hash_tokens(texts)
        codes, indices = np.unique(
            self.codes(tokens.dictionary.to_numpy()), return_inverse=True
        )
        return {
            "codes": codes,
            "tokens": indices.astype(np.int32)[tokens.indices.to_numpy()],
            "lengths": lengths,
        }

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            yield {
                "doc_ids": [batch["doc_id"].to_pylist()],
                "records": [serialize_records(self.block(batch["text"]))],
            }


@dataclass(frozen=True)
class _BigramGrid:
    """Per-stripe and per-cell operations. Both identify a word by its index within its stripe."""

    side: int
    vocabulary: int
    settings: ModelConfig

    def spread(
        self, stripes: DataFrame, context_col: str, word_col: str | None = None
    ) -> dict[str, DataFrame]:
        """Replicate each stripe's ``context_col`` across its grid row and ``word_col`` across its grid column."""
        replicated = stripes.withColumn(
            "other", explode(sequence(lit(0), lit(self.side - 1)))
        )
        return {
            "contexts": _column_to_messages(
                replicated, context_col, col("key") * self.side + col("other")
            ),
            "words": _column_to_messages(
                replicated,
                word_col or context_col,
                col("other") * self.side + col("key"),
            ),
        }

    def send_words(
        self, encoder: _WordEncoder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        for batch in batches:
            codes = encoder.codes(batch["hash"].to_numpy())
            yield from partition_records(
                {"code": codes, "count": batch["count"].to_numpy()},
                codes % self.side,
                self.side,
            )

    def send_bigrams(
        self, encoder: _WordEncoder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            block = encoder.block(batch["text"])
            pairs, counts = np.unique(_build_bigrams(block), return_counts=True)
            yield from self._to_cells(block, pairs, count=counts.astype(np.int32))

    def send_questions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for key, payload in zip(batch["key"].to_pylist(), batch["records"]):
                block = deserialize_records(payload.as_py())
                pairs = np.sort(_build_bigrams(block))
                pairs = pairs[run_start_mask(pairs)]
                # Sort by cell so that each message has consecutive request IDs, which compress very well.
                pairs = pairs[self._cells(block, pairs).argsort(kind="stable")]
                request_ids = np.arange(len(pairs), dtype=np.int32)
                last_request_ids = np.zeros(len(block["codes"]), np.int32)
                np.maximum.at(last_request_ids, pairs & _SECOND_TOKEN_MASK, request_ids)
                metadata = {
                    "block_key": np.full_like(request_ids, key),
                    "wants_count": last_request_ids[pairs & _SECOND_TOKEN_MASK]
                    == request_ids,
                }
                yield from self._to_cells(block, pairs, number=request_ids, **metadata)

    def add_up(
        self, total_tokens: int, key: int, block: Records, answers: Records
    ) -> Iterator[dict]:
        """Aggregate a block's bigram lookup results into per-document token counts and scores."""
        pairs, token_to_pair = np.unique(_build_bigrams(block), return_inverse=True)
        pair_indices = self._cells(block, pairs).argsort(kind="stable")[
            answers["number"]
        ]
        log_probs = np.empty(len(pairs), np.float32)
        log_probs[pair_indices] = answers["log"]
        counts = np.bincount(pairs[pair_indices] & _SECOND_TOKEN_MASK, answers["count"])
        base_log_probs = np.log10((counts + 1) / (total_tokens + self.vocabulary + 1))
        offsets = lengths_to_offsets(block["lengths"])
        yield {
            "key": key,
            "n_tokens": block["lengths"],
            "n_known": sum_segments((counts > 0)[block["tokens"]], offsets),
            "base_score": sum_segments(
                base_log_probs[block["tokens"]], offsets, np.float64
            ),
            "score": sum_segments(log_probs[token_to_pair], offsets, np.float64),
        }

    def open_stripe(self, key: int, words: Records) -> Iterator[dict]:
        """Aggregate a stripe's word counts and initialize the chain with one context-level table per customer."""
        order = words["code"].argsort()
        run_starts = np.flatnonzero(run_start_mask(words["code"][order]))
        words = {
            "code": words["code"][order[run_starts]],
            "count": np.add.reduceat(words["count"][order], run_starts),
        }
        yield self._stripe(
            key,
            words,
            words["count"],
            words["count"],
            np.ones(len(run_starts)),
            self._random(0, key),
        )

    def open_cell(
        self, key: int, bigrams: Records | None = None, **stripes: Records
    ) -> Iterator[dict]:
        """Count a cell's bigrams: all in ``dishes``, and repeated ones, whose table counts can vary, in ``shared``."""
        if bigrams:
            context_idx = _lookup_stripe_indices(
                stripes["contexts"], bigrams.pop("context")
            )
            pairs = _pack_bigrams(
                context_idx,
                _lookup_stripe_indices(stripes["words"], bigrams.pop("word")),
            )
            order = pairs.argsort()
            run_starts = np.flatnonzero(run_start_mask(pairs[order]))
            pairs = pairs[order[run_starts]]
            counts = np.add.reduceat(
                bigrams["count"][order], run_starts, dtype=np.int64
            )
            repeated = {
                "step": np.diff(pairs[counts > 1], prepend=0),
                "count": counts[counts > 1],
            }
            all_bigrams = {"step": np.diff(pairs, prepend=0), "count": counts}
            yield {
                "key": key,
                "dishes": serialize_records(all_bigrams),
                "shared": serialize_records(
                    {**repeated, "table_sum": 0 * repeated["count"]}
                ),
            }

    def reseat_cell(
        self,
        sweep: int,
        parent: _ParentTotals,
        key: int,
        shared: Records | None = None,
        **draws: Records,
    ) -> Iterator[dict]:
        """Resample the table counts of repeated bigrams and emit how many customers joined an existing table."""
        if shared:
            context_idx, word_idx = np.divmod(shared["step"].cumsum(), 1 << 32)
            rates = draws["contexts"]["draw"][context_idx] * self._from_parent(
                draws["words"]["draw"][word_idx], parent
            )
            tables = sample_table_counts(
                shared["count"],
                rates,
                self.settings.discount,
                self._random(1, key, sweep),
            )
            shared["table_sum"] += tables * (sweep >= self.settings.burn_in)
            extra_customers = shared["count"] - tables
            sums = {
                "by_context": _pack_sparse_sums(context_idx, extra_customers),
                "by_word": _pack_sparse_sums(word_idx, extra_customers),
            }
            yield {"key": key, "shared": serialize_records(shared), **sums}

    def reseat_stripe(
        self,
        sweep: int,
        parent: _ParentTotals,
        key: int,
        words: Records,
        **sums: Records,
    ) -> Iterator[dict]:
        """Aggregate the cells' table counts and resample the parent restaurant's table counts for this stripe."""
        counts = words["count"]
        discount = self.settings.discount
        rng = self._random(2, key, sweep)
        extra_by_context, extra_by_word = (
            _to_dense_sums(sums.get(name), len(counts))
            for name in ("by_context", "by_word")
        )
        parent_draw = self._random(3, sweep).gamma(
            self.settings.strength / discount + parent.tables
        )
        rates = np.full(len(counts), discount * parent_draw / (self.vocabulary + 1))
        tables = sample_table_counts(counts - extra_by_word, rates, discount, rng)
        if (sample := sweep - self.settings.burn_in) >= 0:
            sample_counts = {
                "in_context": extra_by_context,
                "of_word": extra_by_word,
                "tables": tables,
            }
            words |= {
                f"{name} {sample}": _downcast_counts(values)
                for name, values in sample_counts.items()
            }
        yield self._stripe(
            key, words, counts - extra_by_context, counts - extra_by_word, tables, rng
        )

    def answer(
        self,
        parent_totals: tuple[_ParentTotals, ...],
        num_blocks: int,
        key: int,
        asked: Records | None = None,
        **model: Records,
    ) -> Iterator[dict]:
        """Emit each requested bigram's log10 mean predictive probability and, if flagged, its second word's count."""
        if not asked:
            return
        discount = self.settings.discount
        strength = self.settings.strength
        contexts = model.get("contexts")
        words = model.get("words")
        context_idx = _lookup_stripe_indices(contexts, asked.pop("context"))
        word_idx = _lookup_stripe_indices(words, asked.pop("word"))
        pairs = np.zeros(0, np.int64)
        discounted_counts = np.zeros(1)
        if bigrams := model.get("dishes"):
            pairs = bigrams.pop("step").cumsum()
            discounted_counts = np.append(bigrams.pop("count") - discount, 0)
            discounted_counts[discounted_counts > 1] -= discount * (
                model["shared"]["table_sum"] / len(parent_totals) - 1
            )
        backoffs, parent_probs = [], []
        for sample, parent in enumerate(parent_totals):
            tables = _get_padded_column(contexts, "count") - _get_padded_column(
                contexts, f"in_context {sample}"
            )
            customers = _get_padded_column(words, "count") - _get_padded_column(
                words, f"of_word {sample}"
            )
            backoffs.append((strength + discount * tables) / len(parent_totals))
            parent_probs.append(
                self._from_parent(
                    customers
                    - discount * _get_padded_column(words, f"tables {sample}"),
                    parent,
                )
            )
        denominators = strength + _get_padded_column(contexts, "count")
        counts = _downcast_counts(_get_padded_column(words, "count"))
        for records in model.values():
            records.clear()

        log_probs = np.empty(len(word_idx), np.float32)
        for start in range(0, len(word_idx), _LOOKUPS_PER_BATCH):
            chunk = slice(start, start + _LOOKUPS_PER_BATCH)
            mass = discounted_counts[
                find(pairs, _pack_bigrams(context_idx[chunk], word_idx[chunk]))
            ]
            for backoff, parent_prob in zip(backoffs, parent_probs):
                mass += backoff[context_idx[chunk]] * parent_prob[word_idx[chunk]]
            log_probs[chunk] = np.log10(mass / denominators[context_idx[chunk]])
        results = {
            "number": asked["number"],
            "log": log_probs,
            "count": counts[word_idx] * asked["wants_count"],
        }
        yield from partition_records(results, asked["block_key"], num_blocks)

    def _from_parent(self, mass: np.ndarray, parent: _ParentTotals) -> np.ndarray:
        """Return word probabilities under the parent restaurant, given each word's mass at its tables."""
        backoff_mass = self.settings.strength + self.settings.discount * parent.tables
        return (mass + backoff_mass / (self.vocabulary + 1)) / (
            self.settings.strength + parent.customers
        )

    def _stripe(
        self,
        key: int,
        words: Records,
        context_tables: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray,
        rng: np.random.Generator,
    ) -> dict:
        discount = self.settings.discount
        context_draws = discount * rng.gamma(
            self.settings.strength / discount + context_tables
        )
        return {
            "key": key,
            "words": serialize_records(words),
            "context_draws": serialize_records(
                {"draw": context_draws.astype(np.float32)}
            ),
            "word_draws": serialize_records(
                {"draw": rng.gamma(customers - discount * tables).astype(np.float32)}
            ),
            "customers": int(customers.sum()),
            "tables": int(tables.sum()),
        }

    def _to_cells(
        self, block: Records, pairs: np.ndarray, **values: np.ndarray
    ) -> Iterator[dict]:
        records = {
            "context": block["codes"][pairs >> 32],
            "word": block["codes"][pairs & _SECOND_TOKEN_MASK],
            **values,
        }
        return partition_records(records, self._cells(block, pairs), self.side**2)

    def _cells(self, block: Records, pairs: np.ndarray) -> np.ndarray:
        stripes = (block["codes"] % self.side).astype(np.min_scalar_type(self.side**2))
        return stripes[pairs >> 32] * self.side + stripes[pairs & _SECOND_TOKEN_MASK]

    def _random(self, *stream_ids: int) -> np.random.Generator:
        """Return an RNG seeded per unit of work, so that task retries are deterministic."""
        return np.random.default_rng([self.settings.seed, *stream_ids])


def _hash_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded token hashes of all texts and the token count of each text."""
    hashes, lengths = [], []
    for chunk in bounded_slices(byte_lengths(texts), BATCH_BYTES):
        words = Words.split(pc.ascii_lower(texts[chunk]), NOT_SPACE)
        hashes.append(
            np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
        )
        lengths.append(words.counts + 1)
    return pa.array(np.concatenate(hashes)).dictionary_encode(), np.concatenate(lengths)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        tokens, _ = _hash_tokens(batch["text"])
        yield {
            "hash": tokens.dictionary,
            "count": np.bincount(tokens.indices.to_numpy()),
        }


def _build_bigrams(block: Records) -> np.ndarray:
    """Pair each token with its predecessor. The first token wraps around to the block's final end token."""
    return _pack_bigrams(np.roll(block["tokens"], 1), block["tokens"])


def _pack_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-1 - int(counts.max(initial=0))))


def _lookup_stripe_indices(stripe: Records | None, codes: np.ndarray) -> np.ndarray:
    """Return the index of each code in the stripe, or -1 if it is missing."""
    stripe_codes = pa.array(stripe["code"] if stripe else [], pa.int64())
    return pc.index_in(codes, stripe_codes).fill_null(-1).to_numpy()


def _get_padded_column(stripe: Records | None, name: str) -> np.ndarray:
    """Return a stripe column with a trailing zero, so that index -1 (a missing word) maps to 0."""
    return np.append(stripe[name], 0) if stripe else np.zeros(1, np.int64)


def _pack_sparse_sums(indices: np.ndarray, values: np.ndarray) -> bytes:
    sums = np.bincount(indices, values).astype(np.int64)
    return serialize_records({"place": np.flatnonzero(sums), "sum": sums[sums > 0]})


def _to_dense_sums(sums: Records | None, size: int) -> np.ndarray:
    return (
        np.bincount(sums["place"], sums["sum"], size).astype(np.int64)
        if sums
        else np.zeros(size, np.int64)
    )


def _column_to_messages(
    df: DataFrame, name: str, key: Column | None = None
) -> DataFrame:
    """Select a serialized column as ``(key, records)`` messages."""
    return df.select(
        (col("key") if key is None else key).alias("key"), col(name).alias("records")
    )


def _map_to_messages(
    df: DataFrame, emit_messages: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]
) -> DataFrame:
    def to_column_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            {name: [value] for name, value in message.items()}
            for message in emit_messages(batches)
        )

    return map_batches(df, to_column_batches, PARCELS)


def _renumber_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Make ``monotonically_increasing_id`` keys contiguous, and return the blocks and their count."""
    partition_id = shiftright("key", 33)
    row_index = col("key") % (1 << 33)
    counts = blocks.groupBy(partition_id.alias("task")).count().toArrow()
    offsets = lengths_to_offsets(
        np.bincount(counts["task"].to_numpy(), counts["count"].to_numpy()).astype(
            np.int64
        )
    )
    return blocks.withColumn(
        "key", lit(offsets)[partition_id.cast("int")] + row_index
    ), int(offsets[-1])
