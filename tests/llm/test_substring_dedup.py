import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.substring_dedup import remove_repeated_substrings
from starmart.llm.suffix_sort import hash_bases, sort_suffixes
from tests.llm.corpus import to_multiset, documents, generate_text, with_edge_case_rows


def brute_force(rows, window_size=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            min_doc_ids.setdefault(text[start : start + window_size], doc_id)
    expected = Counter()
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[text[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        retained_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        expected[doc_id, len(text), spans, retained_bytes] += 1
    return expected


def run_deduplication(spark, rows, **options):
    result = remove_repeated_substrings(documents(spark, rows), **options)
    return to_multiset(result, "doc_id", "n_bytes", "spans", "kept")


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 4096}, {"min_bytes": 16}])
def test_deduplication_matches_brute_force(spread_spark, monkeypatch, options):
    # Lower the fan-out limit so the small-shard case also exercises routing through hubs.
    monkeypatch.setattr("starmart.llm.tasks.MAX_FAN_OUT", 4)
    passage = generate_text(0, 60, 5000)
    rng = random.Random(1)
    texts = [
        f"{generate_text(seed, 12)} {passage[rng.randrange(99) :]} {seed}"
        for seed in range(1, 40)
    ]
    texts += [passage] * 20 + [
        "a" * 300,
        "a" * 49,
        "a" * 50,
        "ab " * 90,
        "é" * 60,
        "xé" + "é" * 30,
    ]
    texts += [f"<{passage[:length]}>" for length in (49, 50, 51)] + [
        passage[:25],
        passage[25:50],
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    assert run_deduplication(spread_spark, rows, **options) == brute_force(
        rows, options.get("min_bytes", 50)
    )


def test_finds_matches_across_chunk_boundaries_in_long_text(spark):
    long_text = generate_text(5, 110_000, 50_000)
    rows = [
        (1, long_text[262_120:262_170]),
        (2, long_text),
        (3, long_text[-70_000:] + "!"),
    ]
    assert run_deduplication(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_table_and_null_or_short_texts(spark, rows):
    assert run_deduplication(spark, rows) == brute_force(rows)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=8, max_size=120), st.integers(1, 8)
)
def test_sorts_suffixes_lexicographically(values, depth):
    data = np.array(values, np.uint8)
    text = bytes(values)
    suffixes, is_new_prefix = sort_suffixes(
        data, np.arange(len(data) - depth + 1), depth
    )
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(data) - depth + 1))
    assert prefixes == sorted(prefixes)
    assert is_new_prefix.sum() == len(set(prefixes))


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so "xbaz" collides with "xabz".
    data = np.frombuffer(b"xbazxabz", np.uint8)
    starts = np.array([0, 4])
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(data, starts, 4, bases=[1])
    suffixes, is_new_prefix = sort_suffixes(
        data, starts, 4, bases=[1, next(hash_bases())]
    )
    assert suffixes.tolist() == [4, 0] and is_new_prefix.all()
