import math
import re
from collections import Counter

import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import to_multiset, documents, generate_text, with_edge_case_rows

BENCHMARK_TEXT = generate_text(1, 25, 5000)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT[20:]),
    (10, BENCHMARK_TEXT[20:]),
    (3, "Été, two!"),
    (4, "solo"),
    (5, None),
]
BENCHMARK_ITEMS += [
    (6, "?!"),
    (None, "an item with no id"),
    (7, "la " * 12),
    (8, generate_text(8, 40, 5000)),
]


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, containment):
    words = extract_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = extract_words(item)
        window_size, ngram_size = min(len(item), 10), min(len(item), 3)
        offsets = range(window_size - ngram_size + 1)
        for item_start in range(len(item) - window_size + 1 if window_size else 0):
            for doc_start in range(len(words) - window_size + 1):
                item_window, doc_window = (
                    item[item_start : item_start + window_size],
                    words[doc_start : doc_start + window_size],
                )
                num_matches = sum(
                    item_window[i : i + ngram_size] == doc_window[i : i + ngram_size]
                    for i in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    item_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(item_ids - {None}))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id long, text string")


@pytest.mark.parametrize("containment, bitmap_bits", [(1.0, 1 << 20), (0.6, 64)])
def test_hits_match_brute_force_even_with_saturated_bitmap(
    spread_spark, monkeypatch, containment, bitmap_bits
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    item_words = BENCHMARK_TEXT.split()
    texts = [
        BENCHMARK_TEXT.upper(),
        f"{generate_text(2, 30)} {'-'.join(item_words[3:13])}. {generate_text(3, 9)} {BENCHMARK_TEXT}",
    ]
    texts += [
        " ".join(part)
        for part in (
            item_words[:9],
            item_words[9:14],
            [*item_words[:5], "x", *item_words[6:11]],
        )
    ]
    texts += [
        "Été two",
        "été two",
        "solo solos solo",
        "An item with no ID",
        "la " * 30,
        generate_text(4, 99),
    ]
    rows = with_edge_case_rows(texts)
    actual = find_contamination(
        documents(spread_spark, rows),
        benchmark(spread_spark),
        min_containment=containment,
    )
    assert to_multiset(actual, "doc_id", "n_words", "n_hit", "item_ids") == Counter(
        (doc_id, *brute_force(text, containment)) for doc_id, text in rows
    )


def test_drops_only_contaminated_rows_including_match_at_end_of_long_text(spark):
    long_text = generate_text(5, 400_000)
    docs = documents(
        spark,
        [
            (1, f"{long_text} {BENCHMARK_TEXT}"),
            (1, long_text),
            (2, None),
            (None, BENCHMARK_TEXT),
            (None, "ok"),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS[:1]))
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs, "doc_id", "text") == Counter(
        [(1, long_text), (2, None), (None, "ok")]
    )


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, BENCHMARK_TEXT)], [])]
)
def test_empty_tables(spark, rows, items):
    actual = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert to_multiset(actual, "n_hit", "spans", "item_ids") == Counter(
        [(0, (), ())] * len(rows)
    )
