import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.language_model import SamplerConfig, score_documents
from starmart.llm.seating import PitmanYor, log_stirling
from tests.llm.corpus import documents, generate_text, split_words, with_edge_case_rows

END_TOKEN = "\n"
FAST_SAMPLER = SamplerConfig(
    PitmanYor(0.6, 1.0), PitmanYor(0.5, 1.0), burn_in=1, samples=2
)


def tokenize_text(text):
    return [*split_words(text), END_TOKEN]


def generate_markov_text(seed, num_words):
    """Generate text from a 30-word Markov chain with three possible successors per word."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(num_words):
        state = (7 * state + rng.choice((1, 1, 1, 2, 5))) % 30
        words.append(f"w{state}")
    return " ".join(words)


class ReferenceRestaurant:
    """Standard Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(self, prior, parent, rng, uniform_prob=None):
        self.prior = prior
        self.parent = parent
        self.chance = rng
        self.uniform = uniform_prob
        self.tables = defaultdict(list)

    def weights(self, word):
        base_prob = self.parent.predict(word) if self.parent else self.uniform
        num_tables = sum(map(len, self.tables.values()))
        new_table_weight = (
            self.prior.concentration + self.prior.discount * num_tables
        ) * base_prob
        return [size - self.prior.discount for size in self.tables[word]] + [
            new_table_weight
        ]

    def predict(self, word):
        num_customers = sum(map(sum, self.tables.values()))
        return sum(self.weights(word)) / (self.prior.concentration + num_customers)

    def seat(self, word):
        weights = self.weights(word)
        tables = self.tables[word]
        [table_index] = self.chance.choices(range(len(weights)), weights)
        if table_index == len(tables):
            tables.append(0)
            if self.parent:
                self.parent.seat(word)
        tables[table_index] += 1

    def leave(self, word):
        tables = self.tables[word]
        [table_index] = self.chance.choices(range(len(tables)), tables)
        tables[table_index] -= 1
        if not tables[table_index]:
            del tables[table_index]
            if self.parent:
                self.parent.leave(word)


def extract_bigrams(text):
    tokens = tokenize_text(text)
    return list(zip([END_TOKEN, *tokens], tokens))


def test_scores_match_sequential_gibbs_sampler(spark):
    texts = [generate_markov_text(seed, 40) for seed in range(12)]
    train_bigrams = [bigram for text in texts[3:] for bigram in extract_bigrams(text)]
    rng = random.Random(0)
    root = ReferenceRestaurant(
        FAST_SAMPLER.root, None, rng, 1 / (len({word for _, word in train_bigrams}) + 1)
    )
    context_models = defaultdict(
        lambda: ReferenceRestaurant(FAST_SAMPLER.contexts, root, rng)
    )
    mean_probs = Counter()
    for sweep in range(12):
        for context, word in train_bigrams:
            if sweep:
                context_models[context].leave(word)
            context_models[context].seat(word)
        for context, word in {
            bigram for text in texts for bigram in extract_bigrams(text)
        }:
            mean_probs[context, word] += context_models[context].predict(word) / 12

    docs = documents(spark, list(enumerate(texts)))
    for row in score_documents(
        docs, F.col("doc_id") >= 3, FAST_SAMPLER, waves=1
    ).collect():
        expected = sum(
            math.log10(mean_probs[bigram])
            for bigram in extract_bigrams(texts[row.doc_id])
        )
        assert row.score == pytest.approx(expected, rel=0.04)
        assert row.score > 0.7 * row.unigram_score
        assert row.perplexity == pytest.approx(10 ** (-row.score / 41))


def test_counts_are_exact_with_skewed_grid_cell_and_edge_case_rows(
    spread_spark, monkeypatch
):
    monkeypatch.setattr("starmart.llm.tasks.MAX_FAN_OUT", 4)
    rows = with_edge_case_rows(
        [generate_text(seed, 60) for seed in range(12)] + ["la La " * 2000]
    )
    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id and doc_id % 3
        for token in tokenize_text(text)
    )
    scored = score_documents(
        documents(spread_spark, rows),
        F.col("doc_id") % 3 > 0,
        FAST_SAMPLER,
        cell_bytes=2500,
    ).collect()

    def compute_expected(doc_id, text):
        counts = [train_counts[token] for token in tokenize_text(text)]
        unigram_score = sum(
            math.log10((c + 1) / (train_counts.total() + len(train_counts) + 1))
            for c in counts
        )
        return (
            doc_id,
            len(counts),
            np.count_nonzero(counts),
            train_counts.total(),
            round(unigram_score, 6),
        )

    assert Counter(
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.unigram_score, 6),
        )
        for row in scored
    ) == Counter(compute_expected(*row) for row in rows)
    assert all(-math.inf < row.score < 0 for row in scored)


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    sampler = SamplerConfig(burn_in=0, samples=1)
    scored = score_documents(
        documents(spark, rows), F.lit(False), sampler, waves=1
    ).collect()
    actual = [(row.score, row.unigram_score, row.n_known) for row in scored]
    assert actual == [(0, 0, 0)] * len(rows)


def test_predictive_probabilities_sum_to_one():
    customer_counts = np.array([5, 1, 0])
    table_counts = np.array([2, 1, 0])
    parent_probs = np.array([0.2, 0.3, 0.5])
    assert PitmanYor(0.7, 3.0).predict(
        customer_counts, table_counts, 6, 3, parent_probs
    ).sum() == pytest.approx(1)


def test_generalized_stirling_numbers_for_three_customers():
    assert np.exp(log_stirling(0.25, 3)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize(
    "customers, pull", [(2, 0.3), (40, 5.0), (700, 30.0), (700, 400.0)]
)
def test_sampled_table_counts_match_exact_mean_and_std(customers, pull):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(0.7, customers)[customers] + table_counts * math.log(
        pull
    )
    probs = (
        np.exp(log_weights - log_weights.max())
        / np.exp(log_weights - log_weights.max()).sum()
    )
    mean = probs @ table_counts
    samples = PitmanYor(0.7, 1.0).draw_tables(
        np.full(20_000, customers), np.full(20_000, pull), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1
    )
