"""Vectorized memoization over arrays of keys, with a fixed memory footprint."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import compute

from keytide.llm.kernels import to_ragged

_HASH_MULTIPLIERS = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)


class DirectMappedCache:
    """A direct-mapped cache for a function from arrays of non-empty binary keys to arrays of binary values.

    Each slot points to the latest entry whose key hashed to it. Keys are compared in full, so a collision only
    causes recomputation. The cache is cleared when it exceeds ``max_entries`` or runs out of buffer space.
    """

    def __init__(self, max_entries: int):
        self._slots = np.zeros(4 * max_entries, np.int32)
        self._keys = _BinaryBuffer(max_entries)
        self._values = _BinaryBuffer(max_entries)

    def results(self, func: Callable[[pa.Array], pa.Array], keys: pa.Array) -> pa.Array:
        """Return ``func(keys)``, computing only cache misses. ``func`` must not vary; ``keys`` should be distinct."""
        data, offsets = to_ragged(keys)
        byte_positions = (
            np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        ).astype(np.uint8)
        hashes = np.add.reduceat(
            _HASH_MULTIPLIERS.take(byte_positions) * data, offsets[:-1], dtype=np.uint32
        )
        slots = hashes.astype(np.int64) * len(self._slots) >> 32
        entry_indices = self._slots[slots]
        is_miss = np.array(compute.not_equal(self._keys.take(entry_indices), keys))
        new_keys = keys.filter(is_miss)
        new_values = func(new_keys)
        results = compute.replace_with_mask(
            self._values.take(entry_indices), is_miss, new_values
        )
        if self._keys.can_take(new_keys) and self._values.can_take(new_values):
            self._slots[slots[is_miss]] = self._keys.count + np.arange(len(new_keys))
            self._keys.extend(new_keys)
            self._values.extend(new_values)
        else:
            self._slots[:], self._keys.count, self._values.count = 0, 1, 1
        return results


class _BinaryBuffer:
    """Preallocated storage for binary values. Entry 0 is an empty sentinel that marks an unused slot."""

    def __init__(self, max_rows: int, bytes_per_row: int = 20):
        self._offsets = np.zeros(max_rows + 1, np.int32)
        self._data = np.empty(max_rows * bytes_per_row, np.uint8)
        self.count = 1

    def can_take(self, values: pa.Array) -> bool:
        has_row_capacity = self.count + len(values) < len(self._offsets)
        return (
            has_row_capacity
            and len(to_ragged(values)[0]) <= len(self._data) - self._offsets[self.count]
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), end = to_ragged(values), self._offsets[self.count]
        self._data[end : end + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = end + offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)
