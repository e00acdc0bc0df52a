"""Small NumPy and Arrow helpers for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

CHUNK_BYTES = 1 << 18
ROW_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31


class RollingHash:
    """Karp-Rabin hashes of any stretches of a sequence of unsigned integers, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.cumulative_sum(
            _powers(HASH_BASE, len(values)) * values, include_initial=True
        )
        self._shifts = _powers(INVERSE_HASH_BASE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end with the row at which the lengths in ``column`` reach ``size``."""
    held, room = [], size
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        bounds = lengths_to_offsets(
            measure(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(int(bounds.searchsorted(bounds[start] + room)), len(batch))
            held.append(batch[start:end])
            room -= bounds[end] - bounds[start]
            start = end
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given ranges of integers, one after another."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def hash_with_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes, each changed by how often it has come before, so that all differ."""
    starts = run_starts(np.sort(hashes))
    if len(starts) == len(hashes):
        return hashes
    occurrences = np.empty_like(hashes)
    copies = np.diff(starts, append=len(hashes))
    occurrences[hashes.argsort(kind="stable")] = np.arange(len(hashes)) - starts.repeat(
        copies
    )
    return hashes ^ mix64(hashes * occurrences)


def list_array(lists: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more arrays of 64-bit integers as an Arrow column of signed lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(values) for values in lists]),
        np.concatenate(lists).view(np.int64),
    )


def gather_lists(numbers: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """Replace each of the ``numbers`` by all elements of the list that has this number."""
    chosen = lists.take(numbers.values)
    return pa.ListArray.from_arrays(chosen.offsets.take(numbers.offsets), chosen.values)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers byte plane by byte plane, so that small values take little room."""
    narrow = values.astype(np.min_scalar_type(values.max(initial=0)))
    stream = zstandard.ZstdCompressor(level=1).compressobj(narrow.nbytes)
    planes = narrow.view(np.uint8).reshape(-1, narrow.itemsize).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([narrow.itemsize]), *blocks, stream.flush()])


def unpack(packed: pa.BinaryScalar, dtype: type = np.int64) -> np.ndarray:
    """The integers that ``pack`` compressed."""
    content = packed.as_buffer()
    planes = np.frombuffer(zstandard.decompress(content[1:]), np.uint8).reshape(
        content[0], -1
    )
    return (
        np.stack(list(planes), axis=1)
        .ravel()
        .view(f"u{content[0]}")
        .astype(dtype, copy=False)
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.broadcast_to(np.uint64(base), count).cumprod()
