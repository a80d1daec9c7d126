"""Quality rules based on repetition counts and each text's distance from its language profile.

Two histograms of a text are compared with its language profile by Jensen-Shannon distance: its
character classes, and its use of the language's most common words. A short text has a noisy
histogram, so each check requires a minimum length and allows for the expected sampling noise.

Only built-in Spark expressions are used, and document text is never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import text_or_empty, unused_name
from starmart.llm.spans import let
from starmart.operators.ordered import top_n_per_group
from starmart.storage.scratch import materialize

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")

_WHITE_SPACE = " \t\n\v\f\r"
_REPEAT_WINDOW = 5

# Characters are counted by stripping these patterns in order, so later patterns scan less text.
_CHARACTER_PATTERNS = {
    "plain": f" {ascii_lowercase}",
    "counted": "#*$%&|<>",
    "letter": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "punctuation": r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
    "capital": r"\p{Lu}\p{Lt}",
    "space": _WHITE_SPACE,
    "digit": r"\p{N}",
}

# Key of the profile pooled over all languages, the fallback for unknown or rare languages.
_POOLED_LANGUAGE = ""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality rules. Distances range from 0 to 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.18
    min_chars_for_classes: int = 150
    max_word_distance: float = 0.2
    min_words_for_common: int = 100


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 16,
    min_documents: int = 10,
    max_languages: int = 1000,
) -> DataFrame:
    """Fit reference profiles for the languages in ``lang`` from all documents.

    Returns ``language``, ``class_shares``, ``words`` and ``word_shares``, whose last entry covers
    all other words. Class shares are medians over the non-empty texts, for robustness to outliers.
    A language gets its own row if it has at least ``min_documents`` and is among the
    ``max_languages`` largest. The others fall back to the row for language '', which has the class
    shares of all documents and no words.
    """
    texts = docs.select(
        _language(docs).alias("language"), text_or_empty().alias("text")
    )
    with_pooled = F.explode(
        F.array_distinct(F.array("language", F.lit(_POOLED_LANGUAGE)))
    )

    # With shares rounded to thousandths, an exact median needs at most 1,001 counters.
    shares = let(_character_counts(F.col("text"))["classes"], _normalize_counts)
    doc_shares = texts.where("text != ''").select(
        "language", F.explode(F.array(shares)).alias("of")
    )
    medians = [
        F.median(F.rint(F.col("of")[i] * 1000)) for i in range(len(CHARACTER_CLASSES))
    ]
    class_stats = doc_shares.withColumn("language", with_pooled).groupBy("language")
    class_stats = class_stats.agg(
        F.count("*").alias("texts"), F.array(*medians).alias("medians")
    )
    eligible = class_stats.where(F.col("texts") >= min_documents).orderBy(
        F.desc("texts"), "language"
    )

    labelled_texts = texts.where(F.col("language") != _POOLED_LANGUAGE)
    words = labelled_texts.select(
        "language", F.explode(_words(F.col("text"))).alias("word")
    )
    # The explode keeps this regex after the aggregation, so it runs once per distinct word.
    word = F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+$"), F.col("word"))
    counts = (
        words.groupBy("language", "word")
        .count()
        .withColumn("word", F.explode(F.array(word)))
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    alphabetic = counts.where("word IS NOT NULL")
    top_words = top_n_per_group(
        alphabetic, ["language"], [F.desc("count"), "word"], common_words, "rank"
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word", "count")))
    word_stats = (
        top_words.groupBy("language")
        .agg(ranked.alias("common"))
        .join(totals, "language")
    )

    profiles = eligible.limit(max_languages + 1).join(word_stats, "language", "left")
    return materialize(
        profiles.select(
            "language",
            _normalize_counts(F.col("medians")).alias("class_shares"),
            F.col("common.word").alias("words"),
            _normalize_counts(
                _append_remainder(F.col("common.count"), F.col("total"))
            ).alias("word_shares"),
        )
    )


def with_quality_verdicts(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add document-level quality metrics and a verdict, replacing columns of the same names.

    Words are delimited by ASCII whitespace. The columns are:

    - ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words`` (words inside a 5-gram that
      occurs more than once in the text);
    - ``base_failed``: too few words, or too many repeated words;
    - ``class_distance`` and ``word_distance``: null if the text is too short for the check or there
      is no profile, in which case the check passes;
    - ``kept``: all checks passed. A value exactly at a threshold passes.

    Null and empty texts have no words and fail. A null or missing ``lang`` falls back to the pooled
    profile. Every row, including duplicates, is evaluated independently. If ``profiles`` is
    omitted, they are fitted on ``docs``.
    """
    verdict_col = unused_name(docs, "verdict")
    evaluated = _with_verdict(docs, profiles, thresholds, verdict_col)
    fields = evaluated.schema[verdict_col].dataType.names
    return evaluated.withColumns(
        {name: F.col(verdict_col)[name] for name in fields}
    ).drop(verdict_col)


def drop_low_quality(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``with_quality_verdicts``, preserving the input schema."""
    verdict_col = unused_name(docs, "verdict")
    return (
        _with_verdict(docs, profiles, thresholds, verdict_col)
        .where(f"{verdict_col}.kept")
        .drop(verdict_col)
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.abs(_sum(terms)) / 2)


def _with_verdict(
    docs: DataFrame,
    profiles: DataFrame | None,
    thresholds: QualityThresholds,
    output_col: str,
) -> DataFrame:
    profiles = fit_language_profiles(docs) if profiles is None else profiles
    # All tasks share one scalar map, bounded in size by the number of languages and common words.
    entry = F.struct("language", F.struct("class_shares", "words", "word_shares"))
    by_language = profiles.agg(F.map_from_entries(F.collect_list(entry))).scalar()
    profile_col = unused_name(docs, "reference")
    text = text_or_empty()
    matched, pooled = (
        F.try_element_at(by_language, key)
        for key in (_language(docs), F.lit(_POOLED_LANGUAGE))
    )
    features = F.struct(
        _words(text).alias("words"), _character_counts(text).alias("characters")
    )
    metrics = let(
        features,
        lambda bound: _compute_metrics(text, bound, F.col(profile_col), thresholds),
    )
    verdict = let(
        metrics, lambda bound: _apply_thresholds(bound, F.col(profile_col), thresholds)
    )
    # Spark inlines an expression into every filter on its fields. A generator prevents that.
    with_profile = docs.withColumn(
        profile_col, F.explode(F.array(F.coalesce(matched, pooled)))
    )
    return with_profile.withColumn(output_col, F.explode(F.array(verdict))).drop(
        profile_col
    )


def _compute_metrics(
    text: Column, features: Column, profile: Column, thresholds: QualityThresholds
) -> Column:
    words = features["words"]
    class_counts = features["characters"]["classes"]
    n_words = F.size(words).cast("long")
    n_chars = _sum(class_counts).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]"))
    class_distance = jensen_shannon_distance(
        _normalize_counts(class_counts), profile["class_shares"]
    )
    word_shares = let(_word_counts(words, profile["words"]), _normalize_counts)
    word_distance = jensen_shannon_distance(word_shares, profile["word_shares"])
    return F.struct(
        n_words.alias("n_words"),
        (n_chars - class_counts[CHARACTER_CLASSES.index("space")]).alias("word_chars"),
        features["characters"]["symbols"].cast("long").alias("n_symbols"),
        let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        F.when(n_chars >= thresholds.min_chars_for_classes, class_distance).alias(
            "class_distance"
        ),
        F.when(n_words >= thresholds.min_words_for_common, word_distance).alias(
            "word_distance"
        ),
    )


def _apply_thresholds(
    metrics: Column, profile: Column, thresholds: QualityThresholds
) -> Column:
    def exceeds_threshold(
        distance_field: str, threshold: float, shares_field: str
    ) -> Column:
        # Twice the expected divergence of an equally long sample of words from the profile itself.
        noise = F.try_divide(
            F.size(profile[shares_field]) - 1, 4 * math.log(2) * metrics["n_words"]
        )
        return F.ifnull(
            metrics[distance_field] > F.sqrt(threshold**2 + noise), F.lit(False)
        )

    is_repetitive = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < thresholds.min_words) | is_repetitive
    class_failed = exceeds_threshold(
        "class_distance", thresholds.max_class_distance, "class_shares"
    )
    word_failed = exceeds_threshold(
        "word_distance", thresholds.max_word_distance, "word_shares"
    )
    passed = ~(base_failed | class_failed | word_failed)
    return metrics.withField("base_failed", base_failed).withField("kept", passed)


def _language(docs: DataFrame) -> Column:
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    return F.coalesce(lang, F.lit(_POOLED_LANGUAGE))


def _words(text: Column) -> Column:
    # Splitting on a single character is much faster than splitting on a regex.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _character_counts(text: Column) -> Column:
    """Return a struct of counts per character class (``classes``) and of tracked ``symbols``."""

    def strip_and_count(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(remaining))
        return let(
            F.regexp_replace(remaining, f"[{patterns[0]}]+", ""),
            lambda rest: F.array_prepend(
                strip_and_count(rest, patterns[1:]),
                F.length(remaining) - F.length(rest),
            ),
        )

    def sum_by_class(counts: Column) -> Column:
        n = {
            name: counts[i]
            for i, name in enumerate([*_CHARACTER_PATTERNS, "other", "blank"])
        }
        class_counts = {
            **n,
            "letter": n["plain"] - n["blank"] + n["letter"],
            "space": n["blank"] + n["space"],
            "symbol": n["counted"] + n["other"],
        }
        histogram = F.array(*(class_counts[name] for name in CHARACTER_CLASSES))
        return F.struct(histogram.alias("classes"), n["counted"].alias("symbols"))

    n_spaces = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(" "), F.lit(""))
    )
    return let(
        F.array_append(
            strip_and_count(text, list(_CHARACTER_PATTERNS.values())), n_spaces
        ),
        sum_by_class,
    )


def _word_counts(words: Column, vocab: Column) -> Column:
    """Return the count of each word in ``vocab``, followed by the out-of-vocabulary count."""

    def lookup_ranks(vocab_csv: Column) -> Column:
        return F.array_remove(
            F.transform(words, lambda word: F.find_in_set(word, vocab_csv)), 0
        )

    def count_ranks(ranks: Column) -> Column:
        counts = F.transform(
            vocab, lambda _, i: F.size(ranks) - F.size(F.array_remove(ranks, i + 1))
        )
        return F.concat(counts, F.array(F.size(words) - F.size(ranks)))

    return let(let(F.array_join(vocab, ","), lookup_ranks), count_ranks)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n) per text.

    Hashes identify candidate duplicates, which are then verified by comparing their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def count_covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return _sum(F.transform(gaps, lambda gap: F.least(gap, F.lit(_REPEAT_WINDOW))))

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicates_by_key(starts, lambda start: hashes[start])
        repeated = _find_duplicates_by_key(
            candidates, lambda start: F.concat_ws(" ", *ngram_at(start))
        )
        return F.when(
            _count_duplicates(hashes) > 0, let(F.sort_array(repeated), count_covered)
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    return F.when(
        F.size(words) > _REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values whose key occurs more than once."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                F.get(sorted_entries, i + offset)["key"] for offset in (-1, 1)
            )
            return (entry["key"] == prev_key) | (entry["key"] == next_key)

        return F.filter(sorted_entries, is_duplicate)["value"]

    keyed = F.transform(
        values, lambda value: F.struct(key(value).alias("key"), value.alias("value"))
    )
    return let(F.sort_array(keyed), select_duplicates)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _append_remainder(counts: Column, total: Column) -> Column:
    return F.concat(counts, F.array((total - _sum(counts)).cast("long")))


def _normalize_counts(counts: Column) -> Column:
    return let(
        _sum(counts),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )
