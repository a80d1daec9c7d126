"""Split texts into excerpts so that identical byte windows can be shuffled to the same partition.

A window's anchor is its minimizer, the smallest hash of its 16-byte substrings, so it depends only
on the window's content. Adjacent windows usually share an anchor and are grouped into one excerpt
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). Every
window belongs to exactly one excerpt.

Excerpts are Arrow tables of ``doc_id``, ``version``, ``start``, ``anchor`` and ``text``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import (
    factorize,
    lengths_to_segment_ids,
    ranges,
    run_heads,
    splitmix64,
)
from starmart.llm.suffix_sort import HashedText, hash_bases
from starmart.llm.texts import Texts

ANCHOR_BYTES = 16

# Two odd hash multipliers with well-mixed bits.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def extract_excerpts(sections: pa.RecordBatch, window_bytes: int) -> pa.Table:
    """Split rows of ``doc_id``, ``version``, ``start`` and ``text`` into excerpts.

    Each text must be at least ``window_bytes`` long.
    """
    texts = Texts.of(sections["text"])
    anchors = _compute_anchors(texts.data, window_bytes)
    boundaries = np.append(run_heads(anchors), True)
    start_limits = texts.offsets[1:] - window_bytes + 1
    boundaries[texts.offsets[:-1]] = boundaries[start_limits] = True
    boundaries = np.flatnonzero(boundaries)
    row_indices = np.searchsorted(texts.offsets, boundaries[:-1], side="right") - 1
    valid_indices = np.flatnonzero(boundaries[:-1] < start_limits[row_indices])

    heads = Texts(texts.data, boundaries).to_arrow().take(valid_indices)
    tails = _substrings(texts.data, boundaries[valid_indices + 1], window_bytes - 1)
    text = pc.binary_join_element_wise(heads, tails, pa.scalar(b"", pa.large_binary()))
    starts = boundaries[valid_indices]
    row_indices = row_indices[valid_indices]
    return _build_excerpt_table(
        sections,
        row_indices,
        starts - texts.offsets[row_indices],
        anchors[starts],
        text,
    )


def split_into_windows(excerpts: pa.Table, window_bytes: int) -> pa.Table:
    """Return one excerpt per window, using the hash of the whole window as its anchor."""
    texts = Texts.of(excerpts["text"])
    counts = texts.lengths - window_bytes + 1
    starts = ranges(texts.offsets[:-1], counts)
    anchors = HashedText(texts.data, next(hash_bases())).hashes(starts, window_bytes)
    text = _substrings(texts.data, starts, window_bytes)
    return _build_excerpt_table(
        excerpts, lengths_to_segment_ids(counts), ranges(0, counts), anchors, text
    )


def flag_duplicates(excerpts: pa.Table) -> np.ndarray:
    """Return a mask of excerpts whose text equals that of an excerpt with a smaller ``doc_id``."""
    _, anchor_codes = factorize(excerpts["anchor"].to_numpy())
    is_candidate = np.bincount(anchor_codes)[anchor_codes] > 1
    encoded = excerpts["text"].filter(is_candidate).combine_chunks().dictionary_encode()
    doc_ids = excerpts["doc_id"].to_numpy()[is_candidate]
    text_codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    is_duplicate = np.zeros(len(excerpts), bool)
    is_duplicate[is_candidate] = doc_ids > min_doc_ids[text_codes]
    return is_duplicate


def _compute_anchors(data: np.ndarray, window_bytes: int) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    min_hashes = uint64_view[:-8] * _MULTIPLIERS[0]
    min_hashes ^= uint64_view[8:]
    min_hashes *= _MULTIPLIERS[1]
    covered_bytes = ANCHOR_BYTES
    while covered_bytes < window_bytes:
        step = min(covered_bytes - ANCHOR_BYTES + 1, window_bytes - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes += step
    return min_hashes


def _substrings(data: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    windows = sliding_window_view(data, length)[starts]
    return Texts(windows.ravel(), np.arange(len(starts) + 1) * length).to_arrow()


def _build_excerpt_table(
    source: pa.Table | pa.RecordBatch,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    text: pa.Array,
) -> pa.Table:
    return pa.table(
        {
            "doc_id": source["doc_id"].take(row_indices),
            "version": source["version"].take(row_indices),
            "start": source["start"].to_numpy()[row_indices] + offsets.astype(np.int32),
            "anchor": splitmix64(anchors).view(np.int64),
            "text": text,
        }
    )
