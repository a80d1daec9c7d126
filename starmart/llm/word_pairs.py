"""Grid partitioning of bigrams: pairs of a word and its context (the preceding token).

A pair's context determines its row and its word determines its column. This limits skew, since even
the most frequent word is spread across a whole row or column. Words are represented by 64-bit
hashes. Pairs are shuffled as binary payloads, one per input block and cell.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import (
    factorize,
    iter_group_indices,
    lengths_to_segment_ids,
    pack,
    run_heads,
    unpack,
)
from starmart.llm.tasks import (
    batch_by_size,
    map_batches,
    chunk_batches,
    shuffle_via_hubs,
    targets_per_hub,
)
from starmart.llm.texts import Texts, Words

# End-of-text token, also the first word's context. Words contain no whitespace, so none equals it.
BOUNDARY = np.uint64(xxh3_64_intdigest(b"\n"))

_BLOCK_TOKENS = 1 << 21


@dataclass(frozen=True)
class Grid:
    """Partitions pairs into ``side`` x ``side`` cells, and unigrams into as many hash ranges."""

    side: int

    @classmethod
    def sized_for(cls, texts_df: DataFrame, cell_bytes: int) -> "Grid":
        """Return a grid with about one cell per ``cell_bytes`` of text."""
        total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls(math.isqrt(total_bytes // cell_bytes) + 1)

    def ranges(self, hashes: np.ndarray) -> np.ndarray:
        """Return the range partition id of each hash, preserving hash order."""
        return ((hashes >> 32) * self.side**2 >> 32).astype(np.int32)

    def cells(self, pairs: "Pairs") -> np.ndarray:
        """Return the cell id of each pair."""
        rows, columns = (
            self.ranges(hashes) // self.side for hashes in (pairs.contexts, pairs.words)
        )
        return rows[pairs.context_of] * self.side + columns[pairs.word_of]


class Pairs(NamedTuple):
    """Dictionary-encoded bigrams.

    ``contexts`` and ``words`` hold sorted distinct hashes. ``context_of`` and ``word_of`` hold each
    pair's indices into them.
    """

    contexts: np.ndarray
    context_of: np.ndarray
    words: np.ndarray
    word_of: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """A composite integer key per pair that sorts by context, then by word."""
        return self.context_of.astype(np.int64) << 32 | self.word_of

    def take(self, indices: np.ndarray) -> "Pairs":
        """Return the pairs at ``indices``, dropping unused dictionary entries."""
        used_contexts, context_codes = factorize(self.context_of[indices])
        used_words, word_codes = factorize(self.word_of[indices])
        return Pairs(
            self.contexts[used_contexts],
            context_codes,
            self.words[used_words],
            word_codes,
        )

    def summed(self, *counts: np.ndarray) -> tuple:
        """Return the distinct pairs sorted by key, followed by each count array summed by pair."""
        order = np.argsort(self.keys)
        run_starts = np.flatnonzero(run_heads(self.keys[order]))
        unique_pairs = self._replace(
            context_of=self.context_of[order[run_starts]],
            word_of=self.word_of[order[run_starts]],
        )
        return unique_pairs, *(
            np.add.reduceat(values[order], run_starts, dtype=np.int64)
            for values in counts
        )

    def places_of(self, other: "Pairs") -> np.ndarray:
        """Return the indices of ``other`` in these pairs, which must be a sorted superset of it."""
        context_codes = np.searchsorted(self.contexts, other.contexts)[other.context_of]
        word_codes = np.searchsorted(self.words, other.words)[other.word_of]
        keys, inverse = np.unique(context_codes << 32 | word_codes, return_inverse=True)
        return np.searchsorted(self.keys, keys)[inverse]

    @classmethod
    def stacked(cls, parts: list["Pairs"]) -> "Pairs":
        """Concatenate ``parts`` in order, merging their dictionaries."""

        def merge_dictionaries(
            hashes: tuple[np.ndarray, ...], codes: tuple[np.ndarray, ...]
        ) -> tuple:
            unique_hashes, merged_codes = factorize(np.concatenate(hashes))
            code_maps = np.split(merged_codes, np.cumsum(list(map(len, hashes)))[:-1])
            return unique_hashes, np.concatenate(list(map(np.take, code_maps, codes)))

        contexts, context_codes, words, word_codes = zip(*parts)
        return cls(
            *merge_dictionaries(contexts, context_codes),
            *merge_dictionaries(words, word_codes),
        )


def unpack_pairs(parcel: pa.BinaryScalar) -> tuple:
    """Deserialize a payload into its ``Pairs``, followed by any remaining arrays."""
    arrays = unpack(parcel.as_py())
    return Pairs(*arrays[:4]), *arrays[4:]


def count_pairs(texts_df: DataFrame, grid: Grid) -> DataFrame:
    """Count pairs in rows where ``training`` is true. Pairs seen only in other rows get count 0.

    Returns ``cell``, ``tokens`` (the cell's token count across all rows) and ``parcel`` (its sorted
    pairs and their counts, serialized).
    """
    stride = targets_per_hub(grid.side**2)

    def pack_payloads(stride: int, pairs: Pairs, *counts: np.ndarray) -> pa.RecordBatch:
        pairs, train_counts, other_counts = pairs.summed(*counts)
        cells, group_indices = zip(*iter_group_indices(grid.cells(pairs) // stride))
        payloads = [
            pack(*pairs.take(rows), train_counts[rows], other_counts[rows])
            for rows in group_indices
        ]
        return pa.record_batch({"cell": list(cells), "parcel": payloads})

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, lengths, pairs in _blocks(batches):
            is_training = np.repeat(docs["training"].to_numpy(), lengths)
            yield pack_payloads(stride, pairs, is_training, ~is_training)

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_payloads(1, *_concat_payloads(map(unpack_pairs, batch["parcel"])))
            for batch in batches
        )

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            acc = [
                Pairs.summed(
                    *_concat_payloads([*acc, *map(unpack_pairs, batch["parcel"])])
                )
            ]
        [(pairs, train_counts, other_counts)] = acc
        columns = {
            "tokens": [train_counts.sum() + other_counts.sum()],
            "parcel": [pack(*pairs, train_counts)],
        }
        yield pa.record_batch({"cell": batch["cell"][:1], **columns})

    payloads_df = map_batches(
        texts_df.select("training", "text"), route_batches, "cell long, parcel binary"
    )
    payloads_df = (
        shuffle_via_hubs(payloads_df, "cell", repack) if stride > 1 else payloads_df
    )
    return payloads_df.groupBy("cell").applyInArrow(
        aggregate_counts, "cell long, tokens long, parcel binary"
    )


def route_tokens(
    texts_df: DataFrame, grid: Grid, slices_per_cell: dict[int, int]
) -> DataFrame:
    """Route each token to its grid cell, salting hot cells according to ``slices_per_cell``.

    Returns ``cell``, ``slice`` (the salt), ``block`` (the input block id) and ``parcel``, a payload
    with the tokens' pairs and each source text's ``id``, ``version`` and token run length.
    """
    stride = targets_per_hub(grid.side**2)

    def pack_payloads(
        stride: int,
        pairs: Pairs,
        ids: np.ndarray,
        versions: np.ndarray,
        lengths: np.ndarray,
    ) -> pa.RecordBatch:
        segment_ids = lengths_to_segment_ids(lengths)
        records = []
        block_id = xxh3_64_intdigest(ids.tobytes() + versions.tobytes()) >> 1
        for cell, rows in iter_group_indices(grid.cells(pairs) // stride):
            num_slices = slices_per_cell.get(cell, 1) if stride == 1 else 1
            for slice_idx, slice_rows in enumerate(
                np.array_split(rows, min(num_slices, len(rows)))
            ):
                doc_indices, run_lengths = np.unique(
                    segment_ids[slice_rows], return_counts=True
                )
                payload = pack(
                    *pairs.take(slice_rows),
                    ids[doc_indices],
                    versions[doc_indices],
                    run_lengths,
                )
                records.append(
                    (cell, (block_id + slice_idx) % num_slices, block_id, payload)
                )
        columns = list(map(list, zip(*records)))
        return pa.record_batch(columns, names=["cell", "slice", "block", "parcel"])

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, lengths, pairs in _blocks(batches):
            yield pack_payloads(
                stride,
                pairs,
                docs["id"].to_numpy(),
                docs["version"].to_numpy(),
                lengths,
            )

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_payloads(1, *_concat_payloads(map(unpack_pairs, batch["parcel"])))
            for batch in batches
        )

    input_df = texts_df.select("id", "version", "text")
    payloads_df = map_batches(
        input_df, route_batches, "cell long, slice long, block long, parcel binary"
    )
    return shuffle_via_hubs(payloads_df, "cell", repack) if stride > 1 else payloads_df


def _concat_payloads(payloads: Iterable[tuple]) -> tuple:
    parts, *columns = zip(*payloads)
    return Pairs.stacked(parts), *map(np.concatenate, columns)


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, Pairs]]:
    """Yield the non-text columns, per-row token counts and pairs for each block of rows."""

    def tokenize(
        batch: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        words = Words.of(Texts.of(batch["text"]).lowered())
        # Copy the columns, since a view would keep the batch's text buffers in memory.
        metadata = batch.drop_columns("text").take(np.arange(len(batch)))
        return (
            metadata,
            words.counts + 1,
            np.insert(words.hashes(), words.offsets[1:], BOUNDARY),
        )

    chunks = map(tokenize, chunk_batches(batches))
    for block in batch_by_size(chunks, lambda chunk: len(chunk[2]), _BLOCK_TOKENS):
        docs, lengths, tokens = zip(*block)
        vocab, tokens = factorize(np.concatenate(tokens))
        block.clear()
        pairs = Pairs(vocab, np.roll(tokens, 1), vocab, tokens)
        yield pa.Table.from_batches(docs), np.concatenate(lengths), pairs
