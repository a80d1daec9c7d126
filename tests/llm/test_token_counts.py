import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.texts import Texts
from starmart.llm.token_counts import MergeTable, TokenCounter, with_token_counts
from starmart.llm.tokenizing import Encoder
from tests.llm.corpus import (
    to_multiset,
    documents,
    reference_token_ids,
    generate_text,
    with_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"aAe Σß'’sS1٣.\n\t\r\x1c\x85\xa0   　́İ🙂漢<|",
    *(
        "aaa",
        "  ",
        "!?",
        "#",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
texts = st.lists(
    st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    max_size=5,
)


@cache
def kernel(kind, name):
    return kind(Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(texts)
def test_counts_and_ids_match_reference_tokenizer(name, samples):
    batch = Texts.of(pa.array(samples, pa.string()))
    expected = reference_token_ids(name, samples)
    assert kernel(TokenCounter, name)(batch).to_pylist() == list(map(len, expected))
    encoded = kernel(Encoder, name)(batch).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_counts_bytes_and_tokens_per_document(spark):
    rows = with_edge_case_rows(
        [
            generate_text(1, 50_000),
            "a" * 100_001,
            generate_text(2, 2000).replace(" ", ""),
        ]
    )
    actual = with_token_counts(documents(spark, rows), "word_bpe_49k.json")
    expected_ids = reference_token_ids("word_bpe_49k.json", [text for _, text in rows])
    assert to_multiset(actual, "doc_id", "n_bytes", "n_tokens", "score") == Counter(
        (doc_id, len((text or "").encode()), len(ids), "extra")
        for (doc_id, text), ids in zip(rows, expected_ids)
    )


def test_empty_table(spark):
    assert with_token_counts(documents(spark, []), "word_bpe_49k.json").collect() == []


def test_rejects_unsupported_tokenizer_models():
    with pytest.raises(ValueError, match="Only BPE"):
        MergeTable({"type": "BPE", "byte_fallback": True})
