"""Batch rows for the kernels, as size-bounded chunks or as complete groups of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.ragged import changes

CHUNK_SIZE = 1 << 20

ArrayKernel = Callable[[pa.Array], pa.Array]
BatchKernel = Callable[[pa.RecordBatch], pa.RecordBatch]


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def portions(sizes: np.ndarray, limit: int = CHUNK_SIZE) -> list[slice]:
    """Split rows into contiguous slices, each no larger than `limit` plus its last row's size."""
    starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // limit))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def release_memory() -> None:
    """Release unused memory to the OS. A worker would otherwise retain it between tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_utf8(values: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD, since Spark strings can contain arbitrary bytes."""
    try:
        values.validate(full=True)
    except pa.ArrowInvalid:
        raw = values.cast(pa.binary()).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in raw], pa.string()
        )
    return values


def make_column_udf(
    make_kernel: Callable[[], ArrayKernel],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over one string or list column. The kernel is built once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for row_slice in portions(value_lengths(batch), chunk_size):
                yield kernel(sanitize_utf8(batch[row_slice]))

    return F.arrow_udf(apply, return_type)


def map_chunks(
    df: DataFrame,
    payload_col: str,
    kernel: BatchKernel,
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply `kernel` to chunks of rows with about `chunk_size` bytes in `payload_col`."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in portions(value_lengths(batch[payload_col]), chunk_size):
                yield kernel(batch[row_slice])

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    payload_col: str,
    kernel: BatchKernel,
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Shuffle by the integer `key` and apply `kernel` to chunks of complete groups, sorted by key.

    Small groups are batched into one kernel call. The caller must bound the size of each group.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            for row_slice in portions(value_lengths(batch[payload_col]), chunk_size):
                chunk = pa.concat_batches([*pending, batch[row_slice]])
                keys = chunk[key].to_numpy()
                last_group_start = int(np.searchsorted(keys, keys[-1]))
                pending = [chunk[last_group_start:]]
                if last_group_start:
                    yield kernel(chunk[:last_group_start])
        yield from map(kernel, pending)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert numeric or boolean columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
