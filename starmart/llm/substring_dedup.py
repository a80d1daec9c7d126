"""Exact substring deduplication across documents, using suffix arrays within each shard.

1. Split texts into excerpts and shard them by anchor, so identical windows are co-located.
2. Resolve exact duplicate excerpts as early as possible, both before and after the shuffle. Even a
   passage shared by a third of all documents is shuffled only once per input block.
3. Mitigate skew from hot anchors, whose distinct excerpts would overload a shard, by splitting
   those excerpts into individual windows.
4. Sort the candidate suffixes in each shard so identical windows are adjacent, then mark all
   occurrences as duplicates except those with the smallest ``doc_id``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    bounded_slices,
    iter_group_indices,
    pack,
    ranges,
    run_heads,
    unpack,
)
from starmart.llm.documents import has_unique_ids, text_or_empty, text_version
from starmart.llm.excerpts import (
    ANCHOR_BYTES,
    extract_excerpts,
    flag_duplicates,
    split_into_windows,
)
from starmart.llm.spans import let, merge_spans
from starmart.llm.suffix_sort import HashedText, hash_bases, sort_suffixes
from starmart.llm.tasks import (
    batch_by_size,
    map_batches,
    chunk_batches,
    shuffle_via_hubs,
    targets_per_hub,
)
from starmart.llm.texts import Texts
from starmart.operators.joins import skew_safe_join
from starmart.storage.scratch import materialize, releasing_shuffles

# Caps the hot anchor list at 8 MB. The list only affects where windows are compared.
MAX_HOT_ANCHORS = 1 << 20

_SECTION_BYTES = 1 << 18
_SORTS_PER_SHARD = 32
_SAMPLES_PER_SHARD = 256
_RANGE_COLUMNS = ["doc_id", "version", "start", "end"]


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 1 << 24
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed UTF-8
    byte ranges) and ``kept`` (the remaining bytes; a span boundary may split a character). Matches
    are computed on the original input and never cross document boundaries. Substrings that repeat
    only within one document are retained.

    Nothing is removed from null, empty or short texts, and there is no length limit. Rows sharing
    an id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Extra columns are ignored. ``shard_bytes`` controls how much data a task holds at a
    time and does not affect the result. ``docs`` must be materialized or sorted so that a retried
    task reads its rows in the same order.
    """
    if min_bytes < ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {ANCHOR_BYTES}")
    ids_are_unique = has_unique_ids(docs)
    version = text_version(ids_are_unique)
    text = text_or_empty().cast("binary")
    texts_df = docs.select("doc_id", version.alias("version"), text.alias("text"))
    distinct_df = (
        texts_df
        if ids_are_unique
        else texts_df.distinct().sortWithinPartitions("doc_id", "version")
    )
    with releasing_shuffles(docs.sparkSession):
        ranges_df = _find_duplicate_ranges(
            _split_into_sections(distinct_df, min_bytes), min_bytes, shard_bytes
        )
        spans_df = materialize(merge_spans(ranges_df, ["doc_id", "version"]))
    spans = F.coalesce("spans", F.array())
    return skew_safe_join(texts_df, spans_df, ["doc_id", "version"]).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        let(F.col("text"), lambda text: _remove_spans(text, spans)).alias("kept"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def _split_into_sections(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Split long texts into sections that overlap by ``window_size - 1`` bytes."""
    eligible_df = texts_df.where(
        f"doc_id IS NOT NULL AND length(text) >= {window_size}"
    )
    starts = F.expr(
        f"explode(sequence(0, length(text) - {window_size}, {_SECTION_BYTES}))"
    )
    return eligible_df.withColumn("start", starts).selectExpr(
        "bigint(doc_id) AS doc_id",
        "version",
        "start",
        f"substring(text, start + 1, {_SECTION_BYTES + window_size - 1}) AS text",
    )


@dataclass(frozen=True)
class _RoutingPlan:
    window: int
    shard_bytes: int
    shards: int
    crowded_anchors: np.ndarray


def _find_duplicate_ranges(
    sections_df: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    routing = _plan_routing(sections_df, window_size, shard_bytes)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for duplicate_ranges in _search_shard(batches, routing):
            yield pa.record_batch(duplicate_ranges, names=_RANGE_COLUMNS)

    stride = targets_per_hub(routing.shards)
    route_batches = partial(_route_sections, routing=routing, stride=stride)
    payloads_df = map_batches(
        sections_df, route_batches, "shard long, settled boolean, parcel binary"
    )
    if stride > 1:
        payloads_df = shuffle_via_hubs(
            payloads_df, "shard", partial(_forward, routing=routing)
        )
    return payloads_df.groupBy("shard").applyInArrow(
        find_duplicates, "doc_id long, version long, start int, end int"
    )


def _plan_routing(
    sections_df: DataFrame, window_size: int, shard_bytes: int
) -> _RoutingPlan:
    """Estimate the shard count and detect hot anchors from a systematic sample of excerpts."""
    stride = max(shard_bytes // (_SAMPLES_PER_SHARD * window_size), 1)

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _SECTION_BYTES):
            excerpts = extract_excerpts(batch, window_size)
            anchors = excerpts["anchor"].to_numpy()[::stride]
            byte_weights = np.full(
                len(anchors), _lengths(excerpts).sum() / len(anchors)
            )
            yield pa.record_batch([anchors, byte_weights], names=["anchor", "bytes"])

    sample_df = map_batches(sections_df, sample_anchors, "anchor long, bytes double")
    sizes_df = sample_df.rollup("anchor").agg(F.sum("bytes").alias("bytes"))
    hot_anchors_df = sizes_df.where(F.col("bytes") > shard_bytes / _SORTS_PER_SHARD)
    top_anchors = (
        hot_anchors_df.orderBy(F.desc("bytes")).limit(MAX_HOT_ANCHORS).toArrow()
    )
    num_shards = int(pc.max(top_anchors["bytes"]).as_py() or 0) // shard_bytes + 1
    return _RoutingPlan(
        window_size,
        shard_bytes,
        num_shards,
        top_anchors["anchor"].drop_null().to_numpy(),
    )


def _route_sections(
    batches: Iterator[pa.RecordBatch], routing: _RoutingPlan, stride: int
) -> Iterator[pa.RecordBatch]:
    """Convert blocks of sections into shuffle payloads, one per group of ``stride`` shards."""
    tables = (
        extract_excerpts(batch, routing.window)
        for batch in chunk_batches(batches, _SECTION_BYTES)
    )
    for block in batch_by_size(
        tables, lambda excerpts: excerpts.nbytes, 2 * routing.shard_bytes
    ):
        yield from _route_block(_concat_and_release(block), routing, stride)


def _route_block(
    excerpts: pa.Table, routing: _RoutingPlan, stride: int
) -> Iterator[pa.RecordBatch]:
    is_duplicate = flag_duplicates(excerpts)
    is_hot = ~is_duplicate & np.isin(
        excerpts["anchor"].to_numpy(), routing.crowded_anchors
    )
    yield _pack_payloads(
        excerpts, ~is_duplicate & ~is_hot, is_duplicate, routing.shards, stride
    )
    hot_excerpts = excerpts.filter(is_hot)
    for row_slice in bounded_slices(_lengths(hot_excerpts), _SECTION_BYTES):
        windows = split_into_windows(hot_excerpts[row_slice], routing.window)
        is_duplicate = flag_duplicates(windows)
        yield _pack_payloads(
            windows, ~is_duplicate, is_duplicate, routing.shards, stride
        )


def _concat_and_release(tables: list[pa.Table]) -> pa.Table:
    """Concatenate the tables, clear the input list and release unused Arrow memory."""
    combined = pa.concat_tables(tables).combine_chunks()
    tables.clear()
    pa.default_memory_pool().release_unused()
    return combined


def _forward(
    batches: Iterator[pa.RecordBatch], routing: _RoutingPlan
) -> Iterator[pa.RecordBatch]:
    """Merge a hub's payloads and repack them by destination shard."""
    for block in batch_by_size(
        batches, lambda batch: batch.nbytes, routing.shard_bytes // 4
    ):
        payloads = pa.concat_batches(block)
        yield payloads.filter(payloads["settled"])
        if tables := list(
            map(
                _unpack_payload,
                payloads["parcel"].filter(pc.invert(payloads["settled"])),
            )
        ):
            excerpts = _concat_and_release(tables)
            is_duplicate = flag_duplicates(excerpts)
            yield _pack_payloads(
                excerpts, ~is_duplicate, is_duplicate, routing.shards, 1
            )


def _unpack_payload(parcel: pa.BinaryScalar) -> pa.Table:
    *columns, offsets, data = unpack(parcel.as_py())
    names = [*_RANGE_COLUMNS[:3], "anchor", "text"]
    return pa.table([*columns, Texts(data, offsets).to_arrow()], names=names)


def _pack_payloads(
    excerpts: pa.Table,
    should_send: np.ndarray,
    is_duplicate: np.ndarray,
    num_shards: int,
    stride: int,
) -> pa.RecordBatch:
    """Serialize the excerpts selected by ``should_send`` into one payload per target.

    Known duplicates are sent as byte ranges to an arbitrary shard, in a payload flagged ``settled``.
    Each anchor is replaced by its bucket id, which identifies the suffix array it belongs to.
    """
    bucket_ids = excerpts["anchor"].to_numpy() % (num_shards * _SORTS_PER_SHARD)
    doc_ids, versions, starts = (
        excerpts[name].to_numpy() for name in _RANGE_COLUMNS[:3]
    )
    targets = [int(bucket_ids.sum() % num_shards)]
    payloads = [pack(*_excerpt_ranges(excerpts, is_duplicate))]
    should_send = np.flatnonzero(should_send)
    for shard, group_indices in iter_group_indices(
        bucket_ids[should_send] // (_SORTS_PER_SHARD * stride)
    ):
        rows = should_send[group_indices]
        texts = Texts.of(excerpts["text"].take(rows))
        content = bucket_ids[rows], texts.offsets, texts.data
        targets.append(shard)
        payloads.append(pack(doc_ids[rows], versions[rows], starts[rows], *content))
    is_resolved = np.arange(len(payloads)) == 0
    return pa.record_batch(
        {"shard": targets, "settled": is_resolved, "parcel": payloads}
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], routing: _RoutingPlan
) -> Iterator[list[np.ndarray]]:
    """Yield a shard's duplicate byte ranges, deduplicating the buffer whenever it fills up."""
    buffer, new_bytes = [], 0
    for batch in batches:
        for is_resolved, payload in zip(batch["settled"], batch["parcel"]):
            if is_resolved.as_py():
                yield unpack(payload.as_py())
                continue
            buffer.append(_unpack_payload(payload))
            new_bytes += buffer[-1]["text"].nbytes
            if new_bytes > 2 * routing.shard_bytes:
                excerpts = _concat_and_release(buffer)
                is_duplicate = flag_duplicates(excerpts)
                buffer = [excerpts.filter(~is_duplicate)]
                new_bytes = 0
                yield _excerpt_ranges(excerpts, is_duplicate)
    if buffer:
        shard = _concat_and_release(buffer)
        for _, rows in iter_group_indices(shard["anchor"].to_numpy()):
            excerpts = shard.take(rows)
            is_duplicate = flag_duplicates(excerpts)
            yield _excerpt_ranges(excerpts, is_duplicate)
            yield _find_repeated_windows(excerpts.filter(~is_duplicate), routing.window)


def _find_repeated_windows(excerpts: pa.Table, window_size: int) -> list[np.ndarray]:
    """Use a suffix array to find windows that also occur under a smaller ``doc_id``."""
    rows, offsets = _find_candidate_windows(excerpts, window_size)
    if not len(rows):
        return _to_document_ranges(excerpts, rows, offsets, window_size)
    candidate_rows, rows = np.unique(rows, return_inverse=True)
    excerpts = excerpts.take(candidate_rows)
    texts = Texts.of(excerpts["text"])
    suffixes, is_run_start = sort_suffixes(
        texts.data, texts.offsets[rows] + offsets, window_size
    )

    doc_ids = np.repeat(excerpts["doc_id"].to_numpy(), texts.lengths)[suffixes]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    duplicate_starts = np.sort(suffixes[doc_ids > min_doc_ids])
    rows = np.searchsorted(texts.offsets, duplicate_starts, side="right") - 1
    return _to_document_ranges(
        excerpts, rows, duplicate_starts - texts.offsets[rows], window_size
    )


def _find_candidate_windows(
    excerpts: pa.Table, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excerpt index and offset of each window that may be a duplicate.

    A window can only match if another document has a window with the same hash prefix.
    """
    texts = Texts.of(excerpts["text"])
    starts = ranges(texts.offsets[:-1], texts.lengths - window_size + 1)
    hashes = (
        HashedText(texts.data, next(hash_bases()))
        .hashes(starts, window_size)
        .view(np.int64)
    )
    offset_mask = (1 << len(texts.data).bit_length()) - 1
    packed_keys = np.sort(hashes & ~offset_mask | starts)
    is_run_start = run_heads(packed_keys & ~offset_mask)
    packed_keys = packed_keys[~(is_run_start & np.append(is_run_start[1:], True))]

    is_run_start = run_heads(packed_keys & ~offset_mask)
    starts = packed_keys & offset_mask
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    group_ids = np.cumsum(is_run_start)
    is_cross_doc = np.isin(
        group_ids,
        group_ids[run_heads(excerpts["doc_id"].to_numpy()[rows]) & ~is_run_start],
    )
    candidates = np.flatnonzero(is_cross_doc)[
        np.argsort(rows[is_cross_doc], kind="stable")
    ]
    return rows[candidates], (starts - texts.offsets[rows])[candidates]


def _lengths(excerpts: pa.Table) -> np.ndarray:
    return pc.binary_length(excerpts["text"]).to_numpy()


def _excerpt_ranges(excerpts: pa.Table, mask: np.ndarray) -> list[np.ndarray]:
    return _to_document_ranges(
        excerpts, np.flatnonzero(mask), 0, _lengths(excerpts)[mask]
    )


def _to_document_ranges(
    excerpts: pa.Table,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray | int,
) -> list[np.ndarray]:
    """Convert excerpt ranges to document ranges, merging consecutive ones that touch or overlap."""
    doc_ids, versions, starts = (
        excerpts[name].to_numpy()[rows] for name in _RANGE_COLUMNS[:3]
    )
    starts = (starts + offsets).astype(np.int32)
    ends = (starts + lengths).astype(np.int32)
    is_new_range = run_heads(doc_ids) | run_heads(versions)
    is_new_range[1:] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    return [
        doc_ids[is_new_range],
        versions[is_new_range],
        starts[is_new_range],
        ends[np.roll(is_new_range, -1)],
    ]
