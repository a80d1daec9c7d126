"""Ragged NumPy arrays stored as flat values and offsets, and compact serialization for shuffles."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

_ARRAY_HEADER = struct.Struct("<3s?I")

# Use the fastest level, with the minimum match length lowered to about one word.
_COMPRESSION = zstandard.ZstdCompressionParameters.from_level(1, min_match=5)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis; empty segments sum to zero."""
    values = values.astype(np.int64) if values.dtype == bool else values
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def run_heads(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices, without sorting the full input."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse.astype(np.int32)[encoded.indices.to_numpy()]


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices, in ascending order. Keys must be non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_heads(keys[order]))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices of total size at most ``limit``, excluding their last item."""
    starts = np.flatnonzero(run_heads(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the SplitMix64 finalizer, which mixes all bits uniformly."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize flat arrays into one compressed value to reduce per-row shuffle overhead.

    Ascending integers are delta-encoded. Each byte plane is compressed as a separate block, so
    unused high bytes take almost no space.
    """
    stream = zstandard.ZstdCompressor(compression_params=_COMPRESSION).compressobj()
    chunks = []
    for array in map(np.array, arrays):
        ascending = array.dtype.kind in "iu" and bool((array[1:] >= array[:-1]).all())
        if ascending:
            array[1:] = np.diff(array)
        header = _ARRAY_HEADER.pack(array.dtype.str.encode(), ascending, len(array))
        chunks.append(stream.compress(header))
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            chunks.append(stream.compress(np.ascontiguousarray(plane)))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays serialized by ``pack``."""
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays, offset = [], 0
    while offset < len(raw):
        dtype_code, ascending, length = _ARRAY_HEADER.unpack_from(raw, offset)
        offset += _ARRAY_HEADER.size
        array = np.empty(length, dtype_code.decode())
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            plane[:] = np.frombuffer(raw, np.uint8, length, offset)
            offset += length
        arrays.append(np.cumsum(array, dtype=array.dtype) if ascending else array)
    return arrays
