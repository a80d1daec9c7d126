"""Test the corpus reports and pipeline on realistic tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm import queries
from tests.comparison import assert_meets_specification, assert_same_rows, run_sql
from tests.llm import test_substring_dedup
from tests.llm.corpus import to_multiset, documents, reference_token_ids, generate_text
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import simhash


@pytest.fixture(scope="module")
def texts(small_location):
    table = pq.read_table(f"{small_location}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def checksums(doc_id, text):
    ids = np.array(
        [*reference_token_ids(queries.PACKING_TOKENIZER, [text])[0], 0], "<u4"
    )
    ends = reversed(range(len(ids), 0, -2048))
    return [
        (doc_id, max(end - 2048, 0), zlib.crc32(ids[max(end - 2048, 0) : end]))
        for end in ends
    ]


def test_benchmark_overlap(spark, small_location):
    assert_meets_specification(queries.benchmark_overlap, spark, small_location)


def test_quality_verdicts(spark, small_location):
    statement = (
        Path(queries.__file__).parent / "sql" / "quality_measures.sql"
    ).read_text()
    expected = run_sql(small_location, statement)
    actual = queries.quality_verdicts(spark, small_location)
    assert_same_rows(actual.select(*expected.column_names), expected)


def test_repeated_substrings(spark, small_location, texts):
    assert to_multiset(
        queries.repeated_substrings(spark, small_location), "*"
    ) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in test_substring_dedup.brute_force(
            texts.items()
        )
    )


def test_token_counts(spark, small_location, texts):
    counts = map(
        len, reference_token_ids(queries.COUNTING_TOKENIZER, list(texts.values()))
    )
    assert to_multiset(queries.token_counts(spark, small_location), "*") == Counter(
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(texts.items(), counts)
    )


def test_simhash_groups(spark, small_location, texts):
    actual = to_multiset(
        queries.simhash_groups(spark, small_location), "doc_id", "fingerprint"
    )
    assert actual == Counter(
        (doc_id, f"{simhash(text):016x}") for doc_id, text in texts.items()
    )


def test_personal_data_spans(spark, small_location, texts):
    for row in queries.personal_data_spans(spark, small_location).collect():
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized.encode()) and row.spans.startswith(
            serialized
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)


def test_predicts_held_out_quality_labels(spark, sample_location):
    labels = spark.read.parquet(f"{sample_location}/labels.parquet")
    held_out = queries.quality_scores(spark, sample_location).where("held_out")
    confusion_matrix = to_multiset(
        held_out.join(labels, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label]


def write_corpus(spark, folder, rows, benchmark_text):
    docs = documents(spark, rows).selectExpr(
        "*", "'aa' AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    benchmark = documents(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The low-quality texts, leaked benchmark item and email address are synthetic.
    clean = {seed: generate_text(seed, 150 * seed, 5000) for seed in range(1, 13)}
    benchmark_text = generate_text(77, 15, 5000)
    pii_template = f"{generate_text(22, 200, 5000)} write to {{}} today"
    rows = [*clean.items(), (1, clean[1]), (13, None), (14, ""), (15, "spam " * 200)]
    rows += [
        (16, generate_text(16, 200).replace(" ", "$$$ ")),
        (17, clean[12] + " more"),
        (None, clean[2]),
    ]
    rows += [
        (21, f"{generate_text(21, 200, 5000)} {benchmark_text}"),
        (22, pii_template.format("zq@example.org")),
    ]
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, benchmark_text)
    )
    expected_texts = {**clean, 22: pii_template.format("[EMAIL]")}
    assert to_multiset(pieces, "doc_id", "start", "ids_crc32") == Counter(
        piece for row in expected_texts.items() for piece in checksums(*row)
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], "an item")
    ).isEmpty()
