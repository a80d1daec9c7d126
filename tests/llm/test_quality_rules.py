import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm.quality_rules import (
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon_distance,
    with_quality_verdicts,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_text,
    split_words,
    with_edge_case_rows,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SCHEMA_WITH_LANGUAGE = "doc_id long, text string, lang string"


def brute_force(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def to_synthetic_language(text):
    return text.translate(str.maketrans("etaoinshrdlu", "uledhtaoinsr"))


@pytest.fixture(scope="module")
def references(spark):
    rows = [(seed, generate_text(seed, 300), "aa") for seed in range(15)]
    rows += [
        (seed, to_synthetic_language(generate_text(seed, 300)), "bb")
        for seed in range(15, 30)
    ]
    return fit_language_profiles(
        documents(spark, [*rows, (30, "too few", "cc")], SCHEMA_WITH_LANGUAGE)
    )


def test_metrics_match_brute_force(spark):
    distinct_words = [f"w{i}" for i in range(40)]
    at_limit = " ".join(["a b c d e", *distinct_words, "a b c d e"])
    texts = [
        at_limit,
        at_limit.replace(" w7", ""),
        "a a a a a a",
        "a a a a a",
        generate_text(1, 30_000, 20),
    ]
    texts += [
        "x\nx\n \n \n\n\nx \ny\nx",
        "<b>#1 & $2 | 3% *</b>!",
        " ".join(distinct_words[:10]),
    ]
    rows = with_edge_case_rows(texts)
    verdicts = with_quality_verdicts(documents(spark, rows))
    assert to_multiset(verdicts, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )
    assert verdicts.where("base_failed AND kept").isEmpty()
    assert "Python" not in verdicts._jdf.queryExecution().executedPlan().toString()


def test_drops_language_profile_outliers_but_keeps_short_texts(spark, references):
    clean = generate_text(99, 400)
    # Synthetic texts, some of them deliberately corrupted.
    cases = {
        "clean": (clean, "aa", True),
        "symbols": (clean.replace(" ", "### "), "aa", False),
        "shouted": (clean.upper(), "aa", False),
        "wrong language": (clean, "bb", False),
        "no language": (clean, None, True),
        "rare language": (clean, "cc", True),
        "symbols without a language": (clean.replace(" ", "### "), None, False),
        "too short for words": (generate_text(99, 60), "bb", True),
        "too short for classes": (generate_text(99, 12).upper(), "aa", True),
    }
    rows = [(name, text, language) for name, (text, language, _) in cases.items()]
    docs = documents(spark, rows, "doc_id string, text string, lang string")
    filtered = drop_low_quality(docs, references)
    assert filtered.columns == docs.columns
    assert to_multiset(filtered, "doc_id", "kept") == {
        (name, "extra"): 1 for name in cases if cases[name][2]
    }


def test_profiles_hold_distributions_for_languages_with_enough_data(references):
    profiles = {row.language: row for row in references.collect()}
    assert profiles.keys() == {"", "aa", "bb"} and profiles[""].words is None
    counts = Counter(
        word for seed in range(15) for word in generate_text(seed, 300).split()
    )
    assert profiles["aa"].word_shares[:-1] == pytest.approx(
        [counts[w] / 4500 for w in profiles["aa"].words]
    )
    assert profiles["aa"].words[0] == counts.most_common(1)[0][0]
    assert (
        sum(profiles["aa"].word_shares)
        == pytest.approx(1)
        == sum(profiles["aa"].class_shares)
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = [
        jensen_shannon_distance(F.lit(left), F.lit(right)) for left, right in pairs
    ]
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(expected)


def test_empty_table(spark):
    assert with_quality_verdicts(documents(spark, [], SCHEMA_WITH_LANGUAGE)).isEmpty()
