from itertools import combinations

import numpy as np
import pytest

from starmart.functions.frames import create_literal_df
from starmart.llm.factorization import FactorizationMachine, SparseRows
from starmart.llm.quality_classifier import fit_quality_classifier, with_quality_scores
from tests.llm.corpus import documents, generate_text, with_edge_case_rows

ROWS = SparseRows(
    np.array([0, 2, 3, 1, 2]), np.array([1, 0.5, -2, 3, 1]), np.array([0, 3, 3, 5])
)
FM_MODEL = FactorizationMachine(np.random.default_rng(0).normal(size=(4, 4)))


def test_linear_time_logits_match_pairwise_sum():
    def compute_pairwise_logit(row):
        terms = FM_MODEL.parameters[row.indices] * row.values[:, None]
        return terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))

    assert FM_MODEL.logits(ROWS) == pytest.approx(
        [compute_pairwise_logit(ROWS.take(np.array([i]))) for i in range(3)]
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])
    direction = np.random.default_rng(1).normal(size=(4, 4))

    def loss(step):
        logits = FactorizationMachine(FM_MODEL.parameters + step * direction).logits(
            ROWS
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    active_indices, gradient = FM_MODEL.gradient(ROWS, labels)
    assert (gradient * direction[active_indices]).sum() == pytest.approx(
        (loss(1e-6) - loss(-1e-6)) / 2e-6
    )


def test_learns_interaction_between_word_and_metadata(spark):
    # Neither the word nor the section is predictive alone, so no linear model can fit the labels.
    rows = [
        (i, ("recipe", "theorem")[i % 2], ("food", "math")[i // 2 % 2])
        for i in range(200)
    ]
    labels = [(i, int(i % 2 == i // 2 % 2)) for i in range(200)]
    docs = documents(spark, rows, "doc_id long, text string, section string")
    train_labels = create_literal_df(spark, labels[:100], "doc_id long, label int")
    scored = with_quality_scores(
        docs, fit_quality_classifier(docs, train_labels, ["section"], max_rows=60)
    )
    assert sorted((row.doc_id, round(row.score)) for row in scored.collect()) == labels


def test_classifies_held_out_texts_and_scores_edge_case_rows(spark):
    # Synthetic texts, half of them deliberately corrupted.
    transforms = (str, str, str.upper, lambda text: text.replace(" ", " | "))
    texts = [
        transforms[seed % 4](generate_text(seed, 30 + seed)) for seed in range(120)
    ] + [generate_text(0, 400_000)]
    rows = with_edge_case_rows(texts)
    labels = [
        (doc_id, int((doc_id - 1) % 4 < 2)) for doc_id in range(3, 121) if doc_id % 3
    ]
    train_labels = create_literal_df(
        spark, [*labels, labels[0], (3, None), (None, 1)], "doc_id long, label int"
    )
    docs = documents(spark, rows)
    scored = with_quality_scores(
        docs, fit_quality_classifier(docs, train_labels)
    ).collect()

    scores = {(row.text or "", row.score) for row in scored}
    assert len(scored) == len(rows) and len(scores) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)
    held_out = range(2, 120, 3)
    assert [dict(scores)[texts[seed]] > 0.7 for seed in held_out] == [
        s % 4 < 2 for s in held_out
    ]


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_are_one_half_without_labels(spark, rows):
    docs = documents(spark, rows)
    labels = create_literal_df(spark, [], "doc_id long, label int")
    scored = with_quality_scores(docs, fit_quality_classifier(docs, labels))
    assert [row.score for row in scored.collect()] == [0.5] * len(rows)
