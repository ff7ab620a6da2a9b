"""NumPy and Arrow helpers for batch processing inside Spark tasks."""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from tallybox import sizing

# Maximum bytes of text a task processes at a time, unless a single document is larger.
TEXT_SLICE_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_BYTES_PER_ROW = 256

BATCH_LIMIT = sizing.BATCH_LIMIT_CONF
# Spark includes the row that exceeds the limit in the batch, so leave headroom to avoid a tiny third slice.
_BATCH_BYTES = 7 * TEXT_SLICE_BYTES // 4

_Part = TypeVar("_Part", np.ndarray, pa.RecordBatch)


def limit_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to two text slices; see :func:`tallybox.sizing.limit_arrow_batch_size`."""
    sizing.limit_arrow_batch_size(spark, _BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose item sizes sum to at most ``max_size``; an oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(
    texts: pa.Array, target_bytes: int = TEXT_SLICE_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``target_bytes`` each."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, target_bytes
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks, and both allocators would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes``."""
    for batch in batches:
        for rows in slice_texts(batch["text"], target_bytes):
            yield batch[rows]
    release_memory()


def map_texts(
    batches: Iterable[pa.Array],
    func: Callable[[pa.Array], np.ndarray],
    result_type: pa.DataType,
) -> Iterator[pa.Array]:
    """Apply ``func`` slice by slice, yielding one array per input batch with one value per text."""
    for texts in batches:
        yield pa.chunked_array(
            [func(texts[rows]) for rows in slice_texts(texts)], result_type
        ).combine_chunks()
    release_memory()


def buffer_parts(parts: Iterable[_Part], min_items: int) -> Iterator[list[_Part]]:
    """Buffer small arrays or batches, flushing once they total ``min_items`` and at the end of the input."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part)
        if n_buffered >= min_items:
            yield buffer
            buffer, n_buffered = [], 0
    if buffer:
        yield buffer


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of batches per key. The input must be sorted by ``key_cols``, which must be non-null."""

    def split_by_key() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            keys = columns(batch, *key_cols)
            for start, stop in itertools.pairwise(
                [*find_run_starts(*keys), len(batch)]
            ):
                yield [key[start] for key in keys], batch.slice(start, stop - start)

    for _, group in itertools.groupby(
        split_by_key(), key=lambda keyed_batch: keyed_batch[0]
    ):
        yield (batch for _, batch in group)


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. A change in any key array starts a new run."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order; several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package with its code. Each Python worker deserialises it once and caches it."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
