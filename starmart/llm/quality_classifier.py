"""Score document quality with a factorization machine over word, structure and metadata features.

Features are extracted on the executors. The model is fitted on a bounded sample of the labelled
documents, has a fixed size of 8 MB, and scores all documents without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_heads,
    splitmix64,
    segment_sums,
)
from starmart.llm.factorization import FactorizationMachine, SparseRows
from starmart.llm.tasks import make_text_udf
from starmart.llm.texts import Texts, Words, byte_set, list_array

HASH_BUCKETS = 1 << 18

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@^_`|~\\/[]{}",
    b"\n",
)
_NOT_NEWLINE = byte_set(set(range(256)) - set(b"\n"))

# Feature layout: a bias term and the text statistics, followed by hashed metadata and words.
NUM_STATISTICS = len(_BYTE_CLASSES) + 8
_NUM_DENSE_FEATURES = 1 + NUM_STATISTICS


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorization machine, its standardization parameters and metadata expressions."""

    machine: FactorizationMachine
    means: np.ndarray
    spreads: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    max_entries: int = 5_000_000,
) -> QualityClassifier:
    """Train a document quality classifier on ``labels`` (``doc_id`` and ``label``, 0 or 1).

    ``metadata`` lists SQL expressions over ``docs`` to use as categorical features. The training
    sample is the first ``max_rows`` labels ordered by id hash, truncated to at most ``max_entries``
    feature entries in total. Null labels and labels with no matching document are skipped, and
    multiple labels for one id are averaged. With no labels, every score is 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    labels_by_doc = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.avg("label").alias("label"))
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    inputs = docs.select(
        "doc_id", "text", _encode_categories(metadata).alias("categories")
    )
    row_type = "struct<indices: array<int>, values: array<float>>"
    featurize_udf = make_text_udf(docs.sparkSession, lambda: _feature_lists, row_type)
    examples = inputs.join(F.broadcast(sampled_labels), "doc_id").select(
        id_hash.alias("draw"),
        "label",
        featurize_udf(F.col("text"), F.col("categories")).alias("row"),
    )
    sort_keys = ["draw", F.xxhash64("row")]
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = examples.orderBy(*sort_keys).limit(max_rows)
    candidates = candidates.withColumn(
        "entries", F.sum(F.size("row.indices")).over(cumulative_window)
    )
    sample = (
        candidates.where(F.col("entries") <= max_entries)
        .select("label", "row.*")
        .toArrow()
    )

    indices, values = (sample[name].combine_chunks() for name in ("indices", "values"))
    features = SparseRows(
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
        lengths_to_offsets(indices.value_lengths().to_numpy()),
    )
    statistics = (
        features.values[_statistic_indices(features)]
        if len(sample)
        else np.zeros((1, NUM_STATISTICS))
    )
    means = statistics.mean(axis=0)
    scales = statistics.std(axis=0) + 0.05
    model = FactorizationMachine.fit(
        _standardize(features, means, scales),
        sample["label"].to_numpy(),
        _NUM_DENSE_FEATURES + HASH_BUCKETS,
    )
    return QualityClassifier(model, means, scales, tuple(metadata))


def with_quality_scores(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or replace ``score``, the predicted probability of label 1 for the full text.

    The score depends only on the text and the classifier's metadata, so duplicate rows get the same
    score. Null text is treated as empty, null metadata is its own category, and there is no length
    limit.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(texts: Texts, categories: Texts) -> pa.Array:
        model = broadcast_classifier.value
        features = _standardize(
            extract_features(texts, categories), model.means, model.spreads
        )
        return pa.array(model.machine.probabilities(features))

    score_udf = make_text_udf(docs.sparkSession, lambda: score_batch, "double")
    return docs.withColumn(
        "score", score_udf(F.col("text"), _encode_categories(classifier.metadata))
    )


def extract_features(texts: Texts, categories: Texts) -> SparseRows:
    """Build a sparse feature vector from each text's statistics, categories and words."""
    words = Words.of(texts.lowered())
    tags = Words.of(categories, _NOT_NEWLINE)
    hashes = words.hashes()
    # Hash words into even buckets and categories into odd buckets.
    bag = _hashed_bag_of_words(hashes << 1, words.counts)
    dense = np.column_stack(
        [np.ones(len(texts)), *_compute_text_statistics(texts, words, hashes, bag)]
    )
    widths = np.full(len(texts), _NUM_DENSE_FEATURES)
    dense_block = SparseRows(
        ranges(0, widths), dense.ravel(), lengths_to_offsets(widths)
    )
    return _hstack_sparse(
        dense_block, _hashed_bag_of_words(tags.hashes() | 1, tags.counts), bag
    )


def _encode_categories(metadata: Sequence[str]) -> Column:
    tags = (
        F.concat_ws("=", F.lit(index), F.expr(sql))
        for index, sql in enumerate(metadata)
    )
    return F.concat_ws("\n", *tags)


def _feature_lists(texts: Texts, categories: Texts) -> pa.Array:
    features = extract_features(texts, categories)
    lists = [
        list_array(features.indices, features.offsets),
        list_array(features.values, features.offsets),
    ]
    return pa.StructArray.from_arrays(lists, ["indices", "values"])


def _hashed_bag_of_words(hashes: np.ndarray, counts: np.ndarray) -> SparseRows:
    """Return the square roots of each text's relative bucket frequencies (unit L2 norm)."""
    buckets = (hashes & (HASH_BUCKETS - 1)).astype(np.int64)
    keys, bucket_counts = np.unique(
        lengths_to_segment_ids(counts) * HASH_BUCKETS + buckets, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(counts) + 1) * HASH_BUCKETS)
    frequencies = bucket_counts / np.repeat(counts, np.diff(offsets))
    return SparseRows(
        _NUM_DENSE_FEATURES + (keys & (HASH_BUCKETS - 1)), np.sqrt(frequencies), offsets
    )


def _compute_text_statistics(
    texts: Texts, words: Words, hashes: np.ndarray, bag: SparseRows
) -> list:
    n_bytes = np.maximum(texts.lengths, 1)
    n_words = np.maximum(words.counts, 1)
    word_lengths = Texts.of(words.values).lengths
    repeats_previous = ~(
        run_heads(hashes) | run_heads(lengths_to_segment_ids(words.counts))
    )
    lines = Words.of(texts, _NOT_NEWLINE)
    line_text_indices = lengths_to_segment_ids(lines.counts)
    _, unique_indices = np.unique(
        lines.hashes() + splitmix64(line_text_indices.view(np.uint64)),
        return_index=True,
    )
    n_duplicate_lines = lines.counts - np.bincount(
        line_text_indices[unique_indices], minlength=len(texts)
    )

    def compute_byte_fraction(byte_class: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            texts.translated(byte_set(byte_class)).data.view(bool)
        )
        return np.diff(np.searchsorted(positions, texts.offsets)) / n_bytes

    return [
        *(np.sqrt(compute_byte_fraction(byte_class)) for byte_class in _BYTE_CLASSES),
        np.log1p(words.counts),
        10 / (10 + words.counts),
        np.log1p(segment_sums(word_lengths, words.offsets) / n_words),
        segment_sums((word_lengths > 1) & (word_lengths <= 3), words.offsets) / n_words,
        np.diff(bag.offsets) / n_words,
        np.sqrt(segment_sums(np.square(np.square(bag.values)), bag.offsets)),
        segment_sums(repeats_previous, words.offsets) / n_words,
        n_duplicate_lines / np.maximum(lines.counts, 1),
    ]


def _hstack_sparse(*blocks: SparseRows) -> SparseRows:
    offsets = sum(block.offsets for block in blocks)
    stacked = SparseRows(
        np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32), offsets
    )
    starts = offsets[:-1]
    for block in blocks:
        positions = ranges(starts, np.diff(block.offsets))
        stacked.indices[positions], stacked.values[positions] = (
            block.indices,
            block.values,
        )
        starts = starts + np.diff(block.offsets)
    return stacked


def _statistic_indices(features: SparseRows) -> np.ndarray:
    return features.offsets[:-1, None] + np.arange(1, _NUM_DENSE_FEATURES)


def _standardize(
    features: SparseRows, means: np.ndarray, scales: np.ndarray
) -> SparseRows:
    values = features.values.copy()
    indices = _statistic_indices(features)
    values[indices] = (values[indices] - means) / scales
    return features._replace(values=values)
