import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.bin_packing import plan_bins, reduce_by_dominance
from starmart.llm.packing import assign_sequences, pack_documents
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_text,
    with_edge_case_rows,
)

TOKENIZER = "byte_bpe_50k.json"


def optimal_bin_count(sizes, capacity):
    @cache
    def search(remaining, residuals):
        if not remaining:
            return len(residuals)
        candidates = [(*residuals, capacity - remaining[0])]
        candidates += [
            (*residuals[:i], residual - remaining[0], *residuals[i + 1 :])
            for i, residual in enumerate(residuals)
            if residual >= remaining[0]
        ]
        return min(
            search(remaining[1:], tuple(sorted(candidate))) for candidate in candidates
        )

    return search(tuple(sorted(sizes, reverse=True)), ())


def best_fit_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return loads


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), max_size=9) | st.lists(st.integers(7, 15), max_size=9)
)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), 30)
    unpacked = list(Counter(remaining).elements())
    assert Counter(
        [*unpacked, *(size for bin_, n in fixed for size in bin_ * n)]
    ) == Counter(sizes)
    assert sum(copies for _, copies in fixed) + optimal_bin_count(
        unpacked, 30
    ) == optimal_bin_count(sizes, 30)


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    fixed, remaining = reduce_by_dominance(
        {99: 5, 70: 2, 30: 2, 45: 1, 28: 1, 26: 1}, 100
    )
    assert (fixed, remaining) == ([((99,), 5), ((70, 30), 2), ((45, 28, 26), 1)], {})


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 25), max_size=12))
def test_plan_matches_best_fit_decreasing_after_reduction(histogram):
    bins, placed = defaultdict(list), Counter()
    for placement in plan_bins(histogram, 50):
        assert placement.first_item == placed[placement.size]
        placed[placement.size] = placement.end_item
        for item in range(placement.end_item - placement.first_item):
            bin_index, slot = divmod(item, placement.per_bin)
            assert placement.offset + slot * placement.size == sum(
                bins[placement.first_bin + bin_index]
            )
            bins[placement.first_bin + bin_index].append(placement.size)
    fixed, remaining = reduce_by_dominance(histogram, 50)
    loads = [sum(sizes) for sizes, copies in fixed for _ in range(copies)]
    loads += best_fit_loads(Counter(remaining).elements(), 50)
    assert placed == histogram and sorted(bins) == list(range(len(bins)))
    assert sorted(map(sum, bins.values())) == sorted(loads)


def test_plan_size_is_bounded_for_large_item_counts():
    rng = random.Random(0)
    assert (
        len(
            plan_bins({size: rng.randrange(1, 10**12) for size in range(1, 2049)}, 2048)
        )
        < 20_000
    )


def test_packing_preserves_token_ids_of_every_document(spread_spark):
    texts = [generate_text(seed, 3 * seed) for seed in range(1, 30)] + [
        "same text"
    ] * 40
    texts += [
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "a<|endoftext|> <|endoftext|>b",
        generate_text(0, 20_000),
    ]
    rows = with_edge_case_rows(texts)
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(TOKENIZER, [text for _, text in rows])
    ):
        ids = [*ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[doc_id, piece_index, tuple(ids[max(end - 64, 0) : end])] += 1

    sequences = pack_documents(documents(spread_spark, rows), TOKENIZER, 64).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(ids)
            == sequence.length
            == sum(piece.length for piece in sequence.pieces)
            <= 64
        )
        for piece in sequence.pieces:
            actual[
                piece.doc_id,
                piece.piece,
                tuple(ids[piece.offset : piece.offset + piece.length]),
            ] += 1
    assert actual == expected
    assert len(sequences) <= sum(sequence.length for sequence in sequences) / 64 + 2


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), TOKENIZER).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    pieces = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, int(:length) AS length", {"length": length}
    )
    with pytest.raises(ValueError, match="between 1 and 10"):
        assign_sequences(pieces, 10)
