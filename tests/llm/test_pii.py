import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.crf import ChainModel
from starmart.llm.pii import fit_tagger, find_pattern_spans, redact_pii, with_pii_spans
from starmart.llm.pii_examples import generate_labelled_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text

# All names, addresses, numbers and keys in this file are synthetic test data.
CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a_@.+- (0é1",
    "255",
    "256",
    "007.",
    "1.2.3.4",
    "b@c.d",
    CARD_NUMBER,
    "+49 30 1234",
]

LENGTHS = np.array([3, 1, 5, 2])
FEATURES = list(np.random.default_rng(0).integers(6, size=(2, 11)))
MODEL = ChainModel(*np.split(np.random.default_rng(1).normal(size=(9, 3)), [6]))


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_labelled_examples(spark))


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        doubled = [
            d * 2 if i % 2 else d for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def path_scores(model):
    """Yield the scores of all possible label paths for each sequence."""
    for emissions in np.split(model.emissions(FEATURES), np.cumsum(LENGTHS)[:-1]):
        yield {
            path: emissions[range(len(path)), path].sum()
            + model.transitions[path[:-1], path[1:]].sum()
            for path in product(range(3), repeat=len(emissions))
        }


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_viterbi_finds_highest_scoring_path():
    expected = [
        label for scores in path_scores(MODEL) for label in max(scores, key=scores.get)
    ]
    assert MODEL.decode(FEATURES, LENGTHS).tolist() == expected


def test_gradients_match_finite_differences():
    labels = np.arange(11) % 3
    directions = np.split(np.random.default_rng(2).normal(size=(9, 3)), [6])

    def loss(step):
        perturbed = ChainModel(
            MODEL.weights + step * directions[0],
            MODEL.transitions + step * directions[1],
        )
        paths = np.split(labels, np.cumsum(LENGTHS)[:-1])
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(path)]
            for scores, path in zip(path_scores(perturbed), paths)
        )

    directional_derivative = sum(
        (g * d).sum()
        for g, d in zip(MODEL.gradients(FEATURES, labels, LENGTHS), directions)
    )
    assert directional_derivative == pytest.approx((loss(1e-6) - loss(-1e-6)) / 2e-6)


def test_detects_spans_in_held_out_examples(spark, tagger):
    held_out = generate_labelled_examples(spark, 600, seed=1).withColumnRenamed(
        "spans", "labelled"
    )
    rows = with_pii_spans(held_out, tagger).collect()
    kinds = {"name", "address", "secret", "ssn"}
    expected, actual = (
        {(row.text, span) for row in rows for span in row[column] if span.kind in kinds}
        for column in ("labelled", "spans")
    )
    assert len(expected & actual) > 0.95 * len(expected | actual) > 250


def test_spans_use_code_point_offsets_and_list_regex_matches_first(spark, tagger):
    text = "🙂 ask Dr. Zoë Quill at 10.0.0.1 or é@x.y zq@example.org"
    [row] = with_pii_spans(documents(spark, [(1, text)]), tagger).collect()
    assert [(span.kind, text[span.start : span.end]) for span in row.spans] == [
        ("email", "zq@example.org"),
        ("ip", "10.0.0.1"),
        ("name", "Zoë Quill"),
    ]


def test_redaction_changes_only_pii(spark, tagger):
    long_text = generate_text(1, 20_000)
    redactions = {
        f"{long_text} pay with {CARD_NUMBER} now": f"{long_text} pay with [CARD] now",
        'use token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here': 'use token = "[SECRET]" here',
        "at 12 Tansy Lane now\ncall +1 (555) 555-0100": "at [ADDRESS] now\ncall [PHONE]",
        "overlap 1.2.3.4@example.org ends": "overlap [EMAIL] ends",
    }
    unchanged = [
        *EDGE_CASE_TEXTS,
        "Version 4.0 of 2021-05-17. See Page 12.",
        "@ " + "a" * 300_000,
        "7" * 300_000,
    ]
    rows = [(None, text) for text in [*redactions, *redactions, *unchanged]]
    docs = documents(spark, rows)
    redacted = redact_pii(docs, tagger)
    assert redacted.columns == docs.columns
    assert to_multiset(redacted, "text", "spans") == Counter(
        (redactions.get(t, t), "extra") for _, t in rows
    )


def test_empty_tables(spark):
    untrained = fit_tagger(generate_labelled_examples(spark, 0))
    assert with_pii_spans(documents(spark, []), untrained).collect() == []
    for text, spans in {None: (), "Dr. Ada Quill a@b.c": (("email", 14, 19),)}.items():
        actual = with_pii_spans(documents(spark, [(1, text)]), untrained)
        assert to_multiset(actual, "spans") == {(spans,): 1}


def test_rejects_training_data_over_max_bytes(spark):
    with pytest.raises(ValueError, match="more than 100"):
        fit_tagger(generate_labelled_examples(spark, 10), max_bytes=100)
