"""Helpers for running NumPy and Arrow kernels on a task's texts in slices of about one megabyte.

A *ragged* array is a pair of flat values and ``offsets``, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import gc
import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 2**20


def slice_by_bytes(values: pa.Array, size: int = _SLICE_BYTES) -> list[slice]:
    """Split a non-null string or binary array into slices of about ``size`` bytes.

    Values are never split, so a slice can exceed ``size`` by up to one value.
    """
    starts = lengths_to_offsets(compute.binary_length(values).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def apply_in_slices(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = _SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to ``columns`` as an Arrow UDF, yielding each slice's result immediately.

    Slices are determined by calling ``slice_by_bytes`` on the first column.

    Also sets the session's Arrow batch byte limit if it is unset. Otherwise Spark would send 10,000 texts per
    batch, and both the JVM (off-heap) and the Python worker would hold several copies of them.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Objects from earlier stages are kept alive by reference cycles, and array code rarely triggers the GC.
        gc.collect()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_bytes(arrays[0], size):
                yield kernel(*(array[row_slice] for array in arrays))
        # Release scratch memory that Arrow's allocator would otherwise retain; the worker's next task may need it.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(*columns)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily builds and caches ``factory(*args)`` on each Python worker.

    ``args`` are broadcast, so they must be of bounded size. The result is cached inside the broadcast value,
    which a worker retains between the tasks that use it.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_ragged(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-null string or binary array as a ragged byte array, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_byte_mask(chars: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that marks the ASCII characters in ``chars``."""
    return np.isin(np.arange(256), list(chars.encode()))


def _build_whitespace_end_mask() -> np.ndarray:
    """Build a boolean lookup table that marks the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_ENDS_WHITESPACE = _build_whitespace_end_mask()
_IS_LETTER = build_byte_mask(string.ascii_letters)


def split_word_chunks(texts: pa.Array, punctuation: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of binary chunks, at boundaries that tokens in common vocabularies never span.

    A boundary is where a space or line feed follows a word, or an ASCII character in ``punctuation`` follows a letter.
    """
    data, offsets = to_ragged(texts)
    positions = np.flatnonzero(build_byte_mask(f" \n{punctuation}").take(data[2:])) + 2
    follows_word = ~_ENDS_WHITESPACE[data[positions - 2], data[positions - 1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        build_byte_mask(punctuation)[data[positions]],
        _IS_LETTER[data[positions - 1]],
        follows_word,
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)
