"""Tokenize text and extract word-shape features: ``Miller`` is ``Aa``, ``221B`` is ``9A``."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import lengths_to_offsets, run_heads
from starmart.llm.texts import WHITE_SPACE, Texts

# Each feature is an (attribute, relative token offset) pair. Context is limited to the same line.
FEATURES = (
    *(("shape", offset) for offset in (-2, 0, 2)),
    *(("sized_shape", offset) for offset in (-2, -1, 0, 1, 2)),
    *(("word", offset) for offset in (-3, -2, -1, 0, 1, 2)),
)

_BYTE_CLASSES = bytes.maketrans(
    f"{ascii_lowercase}_{ascii_uppercase}{digits}".encode()
    + WHITE_SPACE
    + bytes(range(128, 256)),
    b"a" * 27 + b"A" * 26 + b"9" * 10 + b" " * len(WHITE_SPACE) + b"a" * 128,
)
# (low, high, byte width, class), matched against the first two bytes of a UTF-8 character.
# Covers Latin-1 uppercase letters, Latin-1 symbols, and quotes and dashes.
_MULTIBYTE_CLASSES = (
    (0xC380, 0xC39E, 2, "A"),
    (0xC2A0, 0xC2BF, 2, " "),
    (0xE280, 0xE280, 3, '"'),
)
_COLLAPSE_ALPHANUMERIC = bytes.maketrans(b"A9", b"aa")
_SHAPE_RUNS = 3
_MIXED_SHAPE = 0xFFFFFF
_LENGTH_BUCKETS = np.searchsorted([1, 2, 3, 4, 5, 8, 15, 19, 31], np.arange(33))


@dataclass(frozen=True)
class Tokens:
    """Token byte spans. A token is a run of alphanumerics or of one other visible character."""

    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    attributes: dict[str, pa.Array]

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Tokenize texts, treating each line with at least one token as a sequence."""
        byte_classes = _classify_bytes(texts)
        run_starts = np.flatnonzero(byte_classes.run_heads())
        run_classes = Texts(
            byte_classes.data[run_starts], np.searchsorted(run_starts, texts.offsets)
        )
        run_bounds = np.append(
            np.flatnonzero(run_classes.translated(_COLLAPSE_ALPHANUMERIC).run_heads()),
            len(run_starts),
        )
        byte_bounds = np.append(run_starts, len(texts.data))[run_bounds]
        token_indices = np.flatnonzero(run_classes.data[run_bounds[:-1]] != ord(" "))
        starts = byte_bounds[token_indices]
        ends = byte_bounds[token_indices + 1]

        first_run = run_bounds[token_indices]
        n_runs = np.diff(run_bounds)[token_indices]
        shapes = run_classes.data[first_run].astype(np.int32)
        for run_index in range(1, _SHAPE_RUNS):
            indices = np.flatnonzero(n_runs > run_index)
            shapes[indices] = (
                shapes[indices] << 8 | run_classes.data[first_run[indices] + run_index]
            )
        shapes[n_runs > _SHAPE_RUNS] = _MIXED_SHAPE
        length_buckets = _LENGTH_BUCKETS.take(ends - starts, mode="clip").astype(
            np.int32
        )
        attributes = {
            "shape": pa.array(shapes),
            "sized_shape": pa.array(length_buckets << 8 * _SHAPE_RUNS | shapes),
            "word": Texts(texts.lowered().data, byte_bounds)
            .to_arrow()
            .take(token_indices),
        }
        line_breaks = np.union1d(np.flatnonzero(texts.data == ord("\n")), texts.offsets)
        line_starts = np.searchsorted(starts, line_breaks)
        return cls(
            starts, ends, np.diff(line_starts[run_heads(line_starts)]), attributes
        )


@dataclass(frozen=True)
class FeatureIndex:
    """Maps features to IDs, reserving one per feature for rare values and one for line padding."""

    known: dict[str, pa.Array]

    @classmethod
    def of(cls, tokens: Tokens, min_count: int = 4) -> "FeatureIndex":
        """Build each attribute's vocabulary from values that occur at least ``min_count`` times."""
        vocabularies = {}
        for name, values in tokens.attributes.items():
            distinct_values, counts = values.value_counts().flatten()
            vocabularies[name] = distinct_values.filter(counts.to_numpy() >= min_count)
        return cls(vocabularies)

    @property
    def size(self) -> int:
        """The total number of feature IDs."""
        return sum(len(self.known[name]) + 2 for name, _ in FEATURES)

    def features(self, tokens: Tokens) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature IDs for each entry in ``FEATURES``."""
        value_ids = {
            name: pc.index_in(tokens.attributes[name], vocab)
            .fill_null(len(vocab))
            .to_numpy()
            for name, vocab in self.known.items()
        }
        line_bounds = lengths_to_offsets(tokens.line_lengths)
        base_id = 0
        for name, offset in FEATURES:
            feature_ids = np.roll(value_ids[name], -offset) + np.int64(base_id)
            base_id += len(self.known[name]) + 2
            for step in range(abs(offset)):
                pad_indices = (
                    line_bounds[:-1] + step
                    if offset < 0
                    else line_bounds[1:] - 1 - step
                )
                feature_ids[pad_indices[tokens.line_lengths > step]] = base_id - 1
            yield feature_ids


def _classify_bytes(texts: Texts) -> Texts:
    """Classify each byte. Non-ASCII is lowercase, except Latin-1 uppercase and punctuation."""
    byte_classes = texts.translated(_BYTE_CLASSES).data.copy()
    lead_positions = np.flatnonzero(texts.data[:-1] >= 0xC2)
    byte_pairs = (
        texts.data[lead_positions].astype(np.int32) << 8
        | texts.data[lead_positions + 1]
    )
    for low, high, width, char_class in _MULTIBYTE_CLASSES:
        matches = lead_positions[(byte_pairs >= low) & (byte_pairs <= high)]
        byte_classes.put(
            matches[:, None] + np.arange(width), ord(char_class), mode="clip"
        )
    return Texts(byte_classes, texts.offsets)
