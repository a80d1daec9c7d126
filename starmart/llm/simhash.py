"""Near-duplicate detection using SimHash fingerprints and BK-trees.

1. Each text gets a 64-bit fingerprint, and identical fingerprints are deduplicated.
2. Fingerprints within the radius agree on some of their bit ranges, so they share one of a few
   blocking keys (Manku et al., "Detecting near-duplicates for web crawling", 2007). Keys are
   hash-partitioned into shards, and a shard skewed by many near duplicates is split into blocks.
3. Each block is indexed as a forest of BK-trees, one tree per key.
4. Every forest is joined to the blocks of its shard, which query it. Spark broadcasts the forests
   if their stored size is under the broadcast threshold, and shuffles them otherwise.
5. A search returns spanning edges, not all matching pairs. Star contraction merges them into
   connected components.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.arrays import lengths_to_segment_ids, pack, ranges, unpack
from starmart.llm.bk_tree import BITS, Forest
from starmart.llm.documents import ROW_KEY, row_key, unused_name
from starmart.llm.tasks import map_batches, make_text_udf
from starmart.llm.texts import Texts, Words
from starmart.operators.components import find_component_roots
from starmart.operators.joins import skew_safe_join
from starmart.operators.ordered import top_n_per_group
from starmart.storage.scratch import materialize, scratch_folder

SEED = 42

# Keys are made long enough for a tree to hold about this many unrelated fingerprints at most.
_TREE_SIZE = 256
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1 << 15,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``is_first`` and ``row_key`` per row.

    Words are delimited by ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is one shingle. A fingerprint bit is set if it is set in more than half
    of the shingles' XXH64 hashes, so a tie gives 0, and null and empty texts have fingerprint 0.
    Fingerprints match if their Hamming distance is at most ``max_distance``, and no match is
    missed.

    ``component_id`` is the smallest ID in the connected component, and ``is_first`` marks that row.
    Rows with null or duplicate IDs are matched like any other: null IDs sort last, and ties are
    broken by a hash of the text. Other columns are ignored. ``block_size`` bounds the number of
    fingerprints indexed or searched together, and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"Shingles need a word, and the distance must lie in 0 to {BITS - 1}"
        )
    spark = docs.sparkSession
    simhash = make_text_udf(
        spark, lambda: partial(fingerprints_of, width=shingle_words), "long"
    )
    rows = materialize(
        docs.select(
            row_key().alias(ROW_KEY), simhash(F.col("text")).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col(f"{ROW_KEY}.doc_id").isNull().alias("unnamed"), ROW_KEY)
    fingerprints = rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))

    folder = scratch_folder(spark, "forests")
    forests = _build_block_forests(
        fingerprints.select("fingerprint"), rows.count(), max_distance, block_size
    )
    roots = find_component_roots(
        _find_duplicate_edges(materialize(forests, folder), max_distance)
    )
    folder.discard()

    with_roots = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_keys = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return skew_safe_join(
        rows,
        skew_safe_join(with_roots.drop("first"), canonical_keys, "root"),
        "fingerprint",
    ).selectExpr(
        f"{ROW_KEY}.doc_id",
        "fingerprint",
        f"first.{ROW_KEY}.doc_id AS component_id",
        f"first.{ROW_KEY} = {ROW_KEY} AS is_first",
        ROW_KEY,
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, with all its columns."""
    key_col = unused_name(docs, ROW_KEY)
    groups = near_duplicate_groups(docs, **options)
    canonical_keys = (
        groups.where("is_first").select(F.col(ROW_KEY).alias(key_col)).distinct()
    )
    deduplicated = top_n_per_group(
        docs.withColumn(key_col, row_key()),
        [key_col],
        [key_col],
        1,
        unused_name(docs, "rank"),
    )
    return deduplicated.join(canonical_keys, key_col, "semi").drop(
        key_col, unused_name(docs, "rank")
    )


def fingerprints_of(texts: Texts, width: int) -> pa.Array:
    """Return the SimHash of each text over shingles of ``width`` words, as a signed integer."""
    words = Words.of(texts.lowered())
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    delimited = Texts.of(pc.binary_join_element_wise(words.values, empty, space))
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    first_word = ranges(words.offsets[:-1], shingle_counts)
    text_ids = lengths_to_segment_ids(shingle_counts)
    starts = delimited.offsets[first_word].tolist()
    ends = (
        delimited.offsets[np.minimum(first_word + width, words.offsets[text_ids + 1])]
        - 1
    ).tolist()
    data = delimited.data.tobytes()
    shingle_hashes = (
        xxh64_intdigest(data[start:end], SEED) for start, end in zip(starts, ends)
    )
    hashes = np.fromiter(shingle_hashes, "<u8", len(starts))

    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(text_ids * 256 + byte, minlength=256 * len(texts))
        bit_counts.append(histograms.reshape(-1, 256) @ _BITS_OF_BYTE)
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def build_blocking_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that fingerprints within the radius are equal under at least one.

    The bits are split into ranges. At most ``radius`` ranges can differ, so each combination of all
    but ``radius`` ranges forms a mask. Larger inputs use more ranges, giving more and longer keys.
    """
    key_bits = math.log2(max(n_fingerprints / _TREE_SIZE, 1))
    n_ranges = radius + 1
    while n_ranges < BITS and BITS * (n_ranges - radius) / n_ranges < key_bits:
        n_ranges += 1
    boundaries = [1 << (BITS * i // n_ranges) for i in range(n_ranges + 1)]
    bit_ranges = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = [sum(subset) for subset in combinations(bit_ranges, n_ranges - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_block_forests(
    fingerprints: DataFrame, max_fingerprints: int, radius: int, block_size: int
) -> DataFrame:
    """Build one forest per block, returning ``shard``, ``block`` and the serialized ``forest``."""
    masks = build_blocking_masks(max_fingerprints, radius)
    n_shards = 2 * len(masks) * max_fingerprints // block_size + 1
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    keyed = fingerprints.withColumn("key", F.explode(F.array(*keys)))
    keyed = keyed.withColumn("shard", F.pmod("key", F.lit(n_shards)))
    block_counts = keyed.groupBy("shard").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_blocks = skew_safe_join(
        keyed, block_counts.where("blocks > 1"), "shard"
    ).selectExpr(
        "shard",
        "pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS block",
        "key",
        "fingerprint",
    )
    return with_blocks.groupBy("shard", "block").applyInArrow(
        _build_forest, "shard long, block long, forest binary"
    )


def _build_forest(block: pa.Table) -> pa.Table:
    forest = Forest.build(
        block["key"].to_numpy(), block["fingerprint"].to_numpy().view(np.uint64)
    )
    return block.select(["shard", "block"])[:1].append_column(
        "forest", [[pack(*forest)]]
    )


def _find_duplicate_edges(forests: DataFrame, radius: int) -> DataFrame:
    """Query each forest with its own fingerprints and those of later blocks in the same shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(batch["forest"], batch["queries"]):
                forest, queries = (Forest(*unpack(value.as_py())) for value in packed)
                yield pa.record_batch(
                    _spanning_edges(forest, queries, radius), names=["a", "b"]
                )

    queries = forests.selectExpr("shard", "block AS query_block", "forest AS queries")
    block_pairs = skew_safe_join(queries, forests, "shard", "inner").where(
        "block <= query_block"
    )
    repartitioned = block_pairs.repartition("shard", "block", "query_block")
    return map_batches(
        repartitioned.select("forest", "queries"), search, "a long, b long"
    )


def _spanning_edges(forest: Forest, queries: Forest, radius: int) -> list[np.ndarray]:
    """Return edges linking each fingerprint to the smallest one in its connected component."""
    all_fingerprints = np.concatenate([forest.fingerprints, queries.fingerprints])
    fingerprints, node_ids = np.unique(all_fingerprints, return_inverse=True)
    roots = np.arange(len(fingerprints))
    for query_idx, match_idx in forest.search(
        queries.keys, queries.fingerprints, radius
    ):
        left = roots[node_ids[len(forest.keys) + query_idx]]
        right = roots[node_ids[match_idx]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
            left, right = roots[left], roots[right]
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return [
        fingerprints[non_roots].view(np.int64),
        fingerprints[roots[non_roots]].view(np.int64),
    ]
