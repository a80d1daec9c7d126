"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their positions in the window. A document
span that contains enough of them must contain at least one from any sufficiently large subset, so
only a window's rarest shingles, its prefix, are joined (Chaudhuri et al., "A primitive operator for
similarity joins in data cleaning", 2006). Frequencies are counted over all documents. Length and
position filters then prune candidate alignments, and the rest are verified by comparing words.

Both scans prefilter shingles with a size-capped bitmap before any shuffle. A benchmark that
saturates the bitmap slows the job down but does not change the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import lengths_to_offsets, ranges, splitmix64
from starmart.llm.documents import ROW_KEY, row_key, unused_name
from starmart.llm.spans import merge_spans, total_length
from starmart.llm.tasks import map_batches, chunk_batches, make_text_udf
from starmart.llm.texts import Texts, Words, byte_set, list_array
from starmart.operators.joins import skew_safe_join
from starmart.storage.scratch import materialize

WORD_BYTES = byte_set([*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)])

# Cap the bitmap at 32 MB.
MAX_BITMAP_BITS = 1 << 28
_BITS_PER_SHINGLE = 4096

_PROBES_SCHEMA = (
    "array<struct<shingle: long, position: long, first: long, context: array<binary>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Match every document against the windows of a benchmark with ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a
    document span of the same length that has at least a ``min_containment`` fraction of its
    shingles at the same positions; 1.0 requires a word-for-word match.

    For each input row, returns ``doc_id``, ``n_words``, ``spans`` (the merged word ranges of
    matches), ``n_hit`` (their word count), ``item_ids`` (distinct, sorted) and ``row_key``. Null
    and empty texts have no words or windows. Rows with null or duplicate ids are evaluated
    independently. An item with a null id can match but is not listed. Extra columns are ignored.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "Windows and shingles need a word, and containment must lie in (0, 1]"
        )
    spark = docs.sparkSession
    item_windows = materialize(
        _extract_benchmark_windows(benchmark, window_words, shingle_words)
    )
    windows = item_windows.select("words", "width", "shingles").distinct()
    window_shingles = windows.selectExpr(
        "words", "width", "posexplode(shingles) AS (place, shingle)"
    )
    empty_filter = ShingleFilter.sized_for(item_windows)
    frequencies = _count_shingles(docs, empty_filter.with_shingles(window_shingles))
    prefixes = materialize(
        _prefixes(
            skew_safe_join(window_shingles, frequencies, "shingle"), min_containment
        )
    )

    broadcast_filter = spark.sparkContext.broadcast(
        empty_filter.with_shingles(prefixes)
    )
    probe_udf = make_text_udf(
        spark,
        lambda: partial(
            _extract_probes, wanted=broadcast_filter.value, reach=window_words
        ),
        f"struct<n_words: long, probes: {_PROBES_SCHEMA}>",
    )
    doc_probes = docs.select(
        row_key().alias(ROW_KEY), probe_udf(F.col("text")).alias("found")
    )
    doc_probes = materialize(doc_probes.select(ROW_KEY, "found.*"))
    matches = materialize(_find_verified_matches(doc_probes, prefixes))

    matched_windows = matches.select(ROW_KEY, "words").distinct()
    matched_items = skew_safe_join(
        matched_windows, item_windows.select("words", "item_id"), "words", "inner"
    )
    item_ids = matched_items.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits = merge_spans(matches, [ROW_KEY]).join(item_ids, ROW_KEY)
    spans = F.coalesce("spans", F.array())
    return skew_safe_join(doc_probes.drop("probes"), hits, ROW_KEY).select(
        f"{ROW_KEY}.doc_id",
        "n_words",
        spans.alias("spans"),
        total_length(spans).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ROW_KEY,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    join_key = unused_name(docs, ROW_KEY)
    hits = find_contamination(docs, benchmark, **options).where("n_hit > 0")
    contaminated = materialize(hits.select(F.col(ROW_KEY).alias(join_key)).distinct())
    return skew_safe_join(
        docs.withColumn(join_key, row_key()), contaminated, join_key, "anti"
    ).drop(join_key)


@dataclass(frozen=True)
class ShingleFilter:
    """A bitmap membership filter for shingles, with no false negatives and few false positives."""

    widths: tuple[int, ...]
    bitmap: np.ndarray

    @classmethod
    def sized_for(cls, windows: DataFrame) -> "ShingleFilter":
        """Return an empty filter sized for the shingles of the given windows."""
        counts = dict(windows.groupBy("width").count().collect())
        n_bits = min(
            _BITS_PER_SHINGLE << sum(counts.values()).bit_length(), MAX_BITMAP_BITS
        )
        return cls(tuple(counts), np.zeros(n_bits // 64, np.int64))

    def with_shingles(self, rows: DataFrame) -> "ShingleFilter":
        """Return a new filter of the same size, populated from the ``shingle`` column."""
        slot = F.expr(f"shiftright(shingle, 6) & {len(self.bitmap) - 1} AS slot")
        bits = F.expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits")
        bits_by_slot = rows.groupBy(slot).agg(bits).toArrow()
        bitmap = np.zeros_like(self.bitmap)
        bitmap[bits_by_slot["slot"].to_numpy()] = bits_by_slot["bits"].to_numpy()
        return ShingleFilter(self.widths, bitmap)

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indices (ascending) and hashes of the shingles that pass."""
        hashes = words.hashes()
        candidates = [np.zeros((2, 0), np.int64)]
        for width in self.widths:
            shingles = _shingle_hashes(hashes, width)
            bits = self.bitmap[(shingles >> 6) & (len(self.bitmap) - 1)]
            starts = np.flatnonzero((bits >> (shingles & 63)) & 1)
            starts = starts[
                starts + width
                <= words.offsets[np.searchsorted(words.offsets, starts, side="right")]
            ]
            candidates.append(np.stack([starts, shingles[starts]]))
        starts, shingles = np.hstack(candidates)
        order = np.argsort(starts, kind="stable")
        return starts[order], shingles[order]


def _words(texts: Texts) -> Words:
    return Words.of(texts.lowered(), WORD_BYTES)


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, ignoring text boundaries."""
    hashes = word_hashes
    for step in range(1, width):
        hashes = splitmix64(hashes) + np.roll(word_hashes, -step)
    return hashes.view(np.int64)


def _extract_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct windows: ``item_id``, ``words``, ``width`` and ``shingles``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, 1 << 18):
            words = _words(Texts.of(batch["text"]))
            hashes = words.hashes()
            sizes = np.minimum(words.counts, window_words)
            for size in np.unique(sizes[sizes > 0]).tolist():
                item_indices = np.flatnonzero(sizes == size)
                width = min(size, shingle_words)
                counts = words.counts[item_indices] - size + 1
                word_indices = ranges(words.offsets[item_indices], counts)[
                    :, None
                ] + np.arange(size)
                shingles = _shingle_hashes(hashes, width)[
                    word_indices[:, : size - width + 1]
                ]
                row_offsets = np.arange(len(word_indices) + 1)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(
                            np.repeat(item_indices, counts)
                        ),
                        "words": _word_lists(
                            words, word_indices.ravel(), row_offsets * size
                        ),
                        "width": np.full(len(word_indices), width, np.int32),
                        "shingles": list_array(
                            shingles.ravel(), row_offsets * shingles.shape[1]
                        ),
                    }
                )

    items = benchmark.selectExpr("item_id", "string(text) AS text")
    schema = f"item_id {items.dtypes[0][1]}, words array<binary>, width int, shingles array<long>"
    return map_batches(items, extract_windows, schema).distinct()


def _count_shingles(docs: DataFrame, shingle_filter: ShingleFilter) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(shingle_filter)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            _, shingles = broadcast_filter.value.passing(
                _words(Texts.of(batch["text"]))
            )
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)),
                names=["shingle", "times"],
            )

    texts = docs.selectExpr("string(text) AS text")
    partial_counts = map_batches(texts, count_per_batch, "shingle long, times long")
    return partial_counts.groupBy("shingle").agg(F.sum("times").alias("frequency"))


def _prefixes(window_shingles: DataFrame, min_containment: float) -> DataFrame:
    """Select each window's rarest shingles: one more than the number a match may be missing."""
    entry = "struct(coalesce(frequency, 0) AS frequency, shingle, place)"
    ordered = window_shingles.groupBy("words", "width").agg(
        F.expr(f"sort_array(collect_list({entry})) AS members"),
        F.expr(f"int(ceil({min_containment!r}BD * count(*))) AS required"),
    )
    prefix = "slice(members, 1, size(members) - required + 1)"
    return ordered.selectExpr("words", "width", "required", f"inline({prefix})").drop(
        "frequency"
    )


def _extract_probes(texts: Texts, wanted: ShingleFilter, reach: int) -> pa.Array:
    """Return each text's word count and candidate prefix shingles with their context words."""
    words = _words(texts)
    positions, shingles = wanted.passing(words)
    text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    text_start = words.offsets[text_indices]
    text_end = words.offsets[text_indices + 1]
    context_start = np.maximum(positions - reach + 1, text_start)
    sizes = np.minimum(positions + reach, text_end) - context_start
    context = _word_lists(
        words, ranges(context_start, sizes), lengths_to_offsets(sizes)
    )
    probes = pa.StructArray.from_arrays(
        [shingles, positions - text_start, context_start - text_start, context],
        ["shingle", "position", "first", "context"],
    )
    probes_per_text = list_array(probes, np.searchsorted(positions, words.offsets))
    return pa.StructArray.from_arrays(
        [words.counts, probes_per_text], ["n_words", "probes"]
    )


def _word_lists(
    words: Words, word_indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return list_array(words.values.take(word_indices).cast(pa.binary()), offsets)


def _find_verified_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to prefixes and verify the candidate matches.

    Returns ``row_key``, ``start``, ``end`` and ``words``.
    """
    probes = doc_probes.selectExpr(ROW_KEY, "n_words", "inline(probes)")
    candidates = skew_safe_join(probes, prefixes, "shingle", "inner").selectExpr(
        "*", "position - place AS start", "position - place + size(words) AS end"
    )
    length_filter = "n_words >= size(words)"
    position_filter = "start >= 0 AND end <= n_words"
    containment_check = """size(filter(
        sequence(1, size(words) - width + 1),
        i -> slice(words, i, width) = slice(context, int(start - first) + i, width)
    )) >= required"""
    verified = candidates.where(
        f"if({length_filter} AND {position_filter}, {containment_check}, false)"
    )
    return verified.select(ROW_KEY, "start", "end", "words").distinct()
