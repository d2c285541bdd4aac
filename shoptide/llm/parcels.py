"""Shuffle large numbers of small numeric records as compressed columnar blocks.

One row per token would produce shuffle files several times the size of the corpus. Instead, all of a
task's records for one ``key`` are serialized into a single row, called a *block*.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptide.llm.arrays import run_start_mask
from shoptide.llm.batches import release_memory

PARCELS = "key long, records binary"

# Maximum number of blocks per batch of records. Larger key ranges take multiple shuffle rounds.
FAN_OUT = 256

Records = dict[str, np.ndarray]


def serialize_records(records: Records) -> bytes:
    """Serialize the arrays as a JSON header followed by their zstd-compressed byte planes."""
    header = json.dumps(
        [(name, values.dtype.str, len(values)) for name, values in records.items()]
    )
    planes = (
        np.ascontiguousarray(v).view(np.uint8).reshape(-1, v.itemsize).T
        for v in records.values()
    )
    body = pa.compress(
        b"".join(plane.tobytes() for plane in planes), "zstd", asbytes=True
    )
    return header.encode() + b"\n" + body


def deserialize_records(payload: bytes) -> Records:
    """Deserialize a payload produced by `serialize_records`."""
    header, _, body = payload.partition(b"\n")
    layout = [
        (name, np.dtype(dtype), length) for name, dtype, length in json.loads(header)
    ]
    sizes = [dtype.itemsize * length for _, dtype, length in layout]
    planes = np.split(
        np.frombuffer(pa.decompress(body, sum(sizes), "zstd"), np.uint8),
        np.cumsum(sizes),
    )
    return {
        name: plane.reshape(dtype.itemsize, length).T.flatten().view(dtype)
        for plane, (name, dtype, length) in zip(planes, layout)
    }


def partition_records(
    records: Records, keys: np.ndarray, key_count: int
) -> Iterator[dict]:
    """Partition records into blocks for `shuffle_blocks`. Keys must be less than ``key_count``."""
    return _split(
        {**records, "key": keys.astype(np.int32)}, _key_spans_per_round(key_count)[0]
    )


def shuffle_blocks(blocks: DataFrame, key_count: int) -> DataFrame:
    """Shuffle blocks from `partition_records` until each holds one key, keeping intermediate blocks large."""
    for span, next_span in pairwise(_key_spans_per_round(key_count)):
        salted = blocks.withColumn(
            "key", col("key") * span + pmod(xxhash64("records"), span)
        )
        blocks = cogroup_and_apply(
            partial(_repartition_records, span=next_span), PARCELS, records=salted
        )
    return blocks


def cogroup_and_apply(
    func: Callable[..., Iterable[dict]], schema: str, **inputs: DataFrame
) -> DataFrame:
    """Cogroup ``inputs`` by key and return the rows yielded by ``func(key, **records)`` for each group.

    Each input containing the key is passed by name, with all its records for that key in arbitrary order.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        rows = list(func(group["key"][0].as_py(), **_group_records_by_input(group)))
        release_memory()
        return pa.Table.from_pylist(rows, arrow_schema)

    key = col("key").cast("long")
    tagged_dfs = (
        df.select(key, lit(name).alias("input"), "records")
        for name, df in inputs.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("key")
        .applyInArrow(apply_to_group, schema)
    )


def _key_spans_per_round(key_count: int) -> list[int]:
    """Return the number of keys a block covers in each shuffle round."""
    spans = [1]
    while spans[0] * FAN_OUT < key_count:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _split(records: Records, span: int) -> Iterator[dict]:
    block_keys = records["key"] // span
    order = (block_keys % FAN_OUT).astype(np.uint16).argsort(kind="stable")
    for indices in np.split(order, np.flatnonzero(run_start_mask(block_keys[order])))[
        1:
    ]:
        block_records = {
            name: values[indices]
            for name, values in records.items()
            if span > 1 or name != "key"
        }
        yield {
            "key": int(block_keys[indices[0]]),
            "records": serialize_records(block_records),
        }


def _repartition_records(key: int, records: Records, span: int) -> Iterator[dict]:
    return _split(records, span)


def _group_records_by_input(group: pa.Table) -> dict[str, Records]:
    parts_by_input = {}
    for name, payload in zip(group["input"].to_pylist(), group["records"]):
        parts_by_input.setdefault(name, []).append(deserialize_records(payload.as_py()))
    return {
        name: _concat_records(parts) if len(parts) > 1 else parts[0]
        for name, parts in parts_by_input.items()
    }


def _concat_records(parts: list[Records]) -> Records:
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }
