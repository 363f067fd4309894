"""Utilities for running vectorized kernels over blocks of texts on executors."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

BLOCK_BYTES = 256 * 1024

# Serialize this package's code with each task so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles as ``value``.

    Broadcasts use standard pickle, which would omit this package's class definitions.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, sending it once to each executor."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_kernel(
    docs: DataFrame,
    kernel: Callable[[pa.Array], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``kernel``, which maps a block of non-null texts to columns keyed by name."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_struct_array(kernel(block))
            for texts in batches
            for block in iter_text_blocks(texts, block_bytes)
        )

    return with_struct_fields(docs, arrow_udf(apply_kernel, schema)("text"), schema)


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema).names}
    )


def to_struct_array(columns: dict) -> pa.StructArray:
    return pa.record_batch(columns).to_struct_array()


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield blocks of consecutive texts of at most ``block_bytes`` in total, replacing nulls with empty strings.

    A text that exceeds the limit gets its own block.
    """
    for block_slice in iter_text_slices(texts, block_bytes):
        yield texts[block_slice].fill_null("")


def iter_text_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes
    )


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized element gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes. On bytes, ``split``, ``strip`` and ``lower`` only handle ASCII characters."""
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + length)`` into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum ``values`` along the first axis between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    return sums
