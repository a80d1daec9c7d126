import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm.bk_tree import Forest
from starmart.llm.simhash import (
    drop_near_duplicates,
    build_blocking_masks,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_text,
    split_words,
    with_edge_case_rows,
)


def simhash(text):
    words = split_words(text)
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows, radius):
    fingerprints = [simhash(text) for _, text in rows]
    expected = Counter()
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        visited, frontier = set(), {fingerprint}
        while frontier:
            visited |= frontier
            frontier = {
                b
                for a in frontier
                for b in fingerprints
                if (a ^ b).bit_count() <= radius
            } - visited
        member_ids = [
            key
            for (key, _), other in zip(rows, fingerprints)
            if other in visited and key is not None
        ]
        expected[
            doc_id,
            fingerprint - (fingerprint >> 63 << 64),
            min(member_ids, default=None),
        ] += 1
    return expected


@pytest.mark.parametrize("radius, block_size", [(4, 1 << 15), (3, 8)])
def test_groups_match_brute_force(spread_spark, radius, block_size):
    # The texts are overlapping sliding windows, so groups form through transitive matches.
    words = generate_text(1, 900, 5000).split()
    texts = [" ".join(words[start : start + 300]) for start in range(0, 420, 6)]
    texts += (
        [generate_text(seed, seed) for seed in range(8)]
        + [texts[9].upper()] * 30
        + [generate_text(3, 12_000)]
    )
    random.Random(0).shuffle(texts)
    rows = with_edge_case_rows(texts)
    groups = near_duplicate_groups(documents(spread_spark, rows), 4, radius, block_size)
    assert to_multiset(groups, "doc_id", "fingerprint", "component_id") == brute_force(
        rows, radius
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    docs = documents(
        spark, [(5, a), (2, a.upper()), (2, a.upper()), (None, a), (7, b), (None, c)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated, "doc_id", "text", "rank") == Counter(
        [(2, a.upper(), "extra"), (7, b, "extra"), (None, c, "extra")]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_forest_search_returns_exact_neighbors_with_same_key(radius):
    rng = np.random.default_rng(radius)
    fingerprints, queries = rng.integers(1 << 11, size=(2, 900), dtype=np.uint64) << 53
    keys = rng.integers(3, size=900)
    query_keys = rng.integers(4, size=900)
    forest = Forest.build(keys, fingerprints)
    actual = [
        pair
        for pairs in forest.search(query_keys, queries, radius)
        for pair in zip(*pairs)
    ]
    in_radius = np.bitwise_count(queries[:, None] ^ forest.fingerprints) <= radius
    assert sorted(actual) == list(
        zip(*np.nonzero(in_radius & (query_keys[:, None] == forest.keys)))
    )


@pytest.mark.parametrize(
    "fingerprints, tables", [(0, 5), (10**6, 5), (10**8, 15), (10**10, 35)]
)
def test_four_bit_flips_leave_at_least_one_blocking_key_unchanged(fingerprints, tables):
    masks = build_blocking_masks(fingerprints, 4)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped == 0 for mask in masks)
