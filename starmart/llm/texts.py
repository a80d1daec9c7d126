"""Columnar batches of UTF-8 texts and their words that avoid per-string Python objects."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import run_heads

WHITE_SPACE = b" \t\n\v\f\r"


def byte_set(members: Iterable[int]) -> bytes:
    """Return a translation table that maps the given bytes to 1 and all others to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


NOT_WHITE_SPACE = byte_set(set(range(256)) - set(WHITE_SPACE))
_ASCII_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow view of the strings."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def translated(self, table: bytes) -> "Texts":
        """Map every byte through a 256-entry translation table."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return self.translated(_ASCII_LOWER)

    def run_heads(self) -> np.ndarray:
        """Return a mask of the bytes that start a string or differ from the previous byte."""
        is_run_start = run_heads(self.data)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return is_run_start


@dataclass(frozen=True)
class Words:
    """A ragged array of words; text ``i`` contains ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Split texts into words: maximal runs of the bytes in the given ``byte_set`` table."""
        word_mask = texts.translated(word_bytes)
        starts = np.flatnonzero(word_mask.run_heads())
        runs = Texts(texts.data, np.append(starts, len(texts.data))).to_arrow()
        word_indices = np.flatnonzero(word_mask.data[starts])
        return cls(
            runs.take(word_indices),
            np.searchsorted(starts[word_indices], texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return hashes[encoded.indices.to_numpy()]


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
