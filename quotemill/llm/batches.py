"""Utilities for running NumPy code over Arrow batches in bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

# Vectorized code needs tens of bytes of working memory per byte of input text.
_SLICE_BYTES = 1 << 20


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields columns as lists or arrays of any type.

    Invalid UTF-8 in string columns is replaced with U+FFFD before it is passed to ``work``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in work(
            _repair_batch(batch) for batch in batches if batch.num_rows
        ):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # The worker is reused, and its next task may need this memory for NumPy rather than Arrow.
        pa.default_memory_pool().release_unused()
        # Memory freed by NumPy would otherwise count against the executor in all later stages.
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def _repair_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    def repair_utf8(values: pa.Array) -> pa.Array:
        try:
            values.validate(full=values.type in (pa.string(), pa.large_string()))
        except pa.ArrowInvalid:
            raw = values.cast(pa.large_binary()).to_pylist()
            return pa.array(
                [text and text.decode(errors="replace") for text in raw], values.type
            )
        return values

    return pa.RecordBatch.from_arrays(
        list(map(repair_utf8, batch.columns)), schema=batch.schema
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object along with its code. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def split_batches_by_size(
    batches: Batches, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches.

    Yields each batch with its group offsets. The caller must ensure that groups are small.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        is_group_start = np.zeros(batch.num_rows, bool)
        is_group_start[0] = True
        for column in pa.Table.from_batches([batch.select(keys)]).flatten().columns:
            is_group_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        starts = np.flatnonzero(is_group_start)
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        pending = [batch.slice(starts[-1])]
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including the end, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def stable_order(numbers: np.ndarray) -> np.ndarray:
    """Return the stable argsort of small integers, downcasting so NumPy can use radix sort."""
    downcast = numbers.astype(np.min_scalar_type(numbers.max(initial=0)), copy=False)
    return downcast.argsort(kind="stable")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))
