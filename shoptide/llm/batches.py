"""Helpers for running numpy code on DataFrames in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from shoptide.llm.arrays import bounded_slices

# Small enough for numpy's temporary arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 20

ColumnBatch = Mapping[str, object]


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8 bytes converted to replacement characters."""
    return make_valid_utf8(text())


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def text_udf(
    func: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on chunks of about `BATCH_BYTES`, sized by the first column."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = bounded_slices(byte_lengths(columns[0]), BATCH_BYTES)
        results = (
            pa.array(func(*(column[chunk] for column in columns)), arrow_type)
            for chunk in chunks
        )
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings from column name to array or list."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(apply, schema)


def release_memory() -> None:
    """Release unused memory to the OS so idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to at most ``max_bytes`` of ``column`` each. An oversized value gets its own batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        lengths = byte_lengths(batch[column]) + 1
        for chunk in bounded_slices(lengths, max(max_bytes // 8, 1)):
            chunk_bytes = lengths[chunk].sum()
            if buffer and buffered_bytes + chunk_bytes > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[chunk])
            buffered_bytes += chunk_bytes
    if buffer:
        yield pa.concat_batches(buffer)
