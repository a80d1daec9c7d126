"""Report queries that run the operators with production parameters on the tables at a location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.chat import format_sections, extract_new_turns, targets
from starmart.llm.decontamination import find_contamination
from starmart.llm.documents import read_documents, read_table
from starmart.llm.language_model import score_documents
from starmart.llm.packing import assign_sequences, tokenize_and_split
from starmart.llm.pii import PATTERNS, fit_tagger, with_pii_spans
from starmart.llm.pii_examples import generate_labelled_examples
from starmart.llm.quality_classifier import fit_quality_classifier, with_quality_scores
from starmart.llm.quality_rules import with_quality_verdicts
from starmart.llm.simhash import near_duplicate_groups
from starmart.llm.spans import let, total_length
from starmart.llm.substring_dedup import remove_repeated_substrings
from starmart.llm.token_counts import with_token_counts

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
QUALITY_SCORE_THRESHOLD = 0.7


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return every document piece with its token ID checksum and its position in a sequence."""
    return build_packing_manifest(read_documents(spark, location))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents and list the pieces. A checksum replaces token IDs to avoid shuffling them."""
    pieces = tokenize_and_split(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS)
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(with_checksums, SEQUENCE_TOKENS)


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    contamination = find_contamination(
        read_documents(spark, location), read_table(spark, location, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    with_counts = with_token_counts(read_documents(spark, location), COUNTING_TOKENIZER)
    over_limit = F.col("n_tokens") > SEQUENCE_TOKENS
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, location))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def repeated_substrings(spark: SparkSession, location: str) -> DataFrame:
    """Count the bytes and spans removed as duplicates of earlier documents, and hash the rest."""
    return remove_repeated_substrings(read_documents(spark, location)).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and hash the turns and targets extracted from the resulting windows.

    A single-section conversation is hashed in the task that formats it. Hashing a longer one
    requires collecting all its sections into one value, which the formatting itself never does.
    """

    def format_turn(turn: Column) -> Column:
        return F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))

    def parse_window(window: Column) -> Column:
        return F.struct(
            F.transform(extract_new_turns(window), format_turn).alias("lines"),
            F.array_join(targets(window), "").alias("loss"),
            F.length(window["text"]).alias("chars"),
        )

    def digest_if(condition: Column, strings: Column) -> Column:
        text = F.array_join(strings, "")
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    def summarize_windows(windows: Column) -> Column:
        return F.struct(
            F.size(F.flatten(windows["lines"])).alias("n_turns"),
            F.length(F.array_join(windows["loss"], "")).alias("loss_chars"),
            F.aggregate(windows["chars"], F.lit(0), lambda a, b: a + b).alias(
                "formatted_chars"
            ),
            F.size(windows).alias("n_windows"),
            digest_if(is_whole, F.flatten(windows["lines"])).alias("lines"),
            digest_if(is_whole, windows["loss"]).alias("loss"),
        )

    is_whole = F.col("is_whole")
    summaries = F.inline(
        F.array(let(F.transform("windows", parse_window), summarize_windows))
    )
    sections = format_sections(turns).select(
        "conv_id", "is_whole", "section", summaries
    )
    count_cols = ("n_turns", "loss_chars", "formatted_chars", "n_windows")
    conversations = sections.groupBy("conv_id", "is_whole").agg(
        F.sort_array(F.collect_list(F.struct("section", "lines", "loss"))).alias(
            "parts"
        ),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        digest_if(~is_whole, F.col("parts.lines")).alias("turns_sha256"),
        "loss_chars",
        digest_if(~is_whole, F.col("parts.loss")).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's repetition counts, verdict and distances from its language profile."""
    return with_quality_verdicts(read_documents(spark, location)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "class_distance", "word_distance"),
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document with a quality classifier trained with a quarter of the IDs held out."""
    docs = read_documents(spark, location)
    labels = read_table(spark, location, "labels").where(~_is_held_out(4))
    length_bucket = "floor(log2(1 + least(n_chars, length(coalesce(text, '')))))"
    classifier = fit_quality_classifier(
        docs, labels.selectExpr("doc_id", "quality AS label"), metadata=[length_bucket]
    )
    return with_quality_scores(docs, classifier).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    tagged_docs = with_pii_spans(
        read_documents(spark, location), fit_tagger(generate_labelled_examples(spark))
    )
    return tagged_docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        _digest(format_spans(filter_spans(*PATTERNS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log probability under models trained on six sevenths of the IDs."""
    return score_documents(
        read_documents(spark, location), training=~_is_held_out(7)
    ).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens"),
        F.col("unigram_score").alias("base_score"),
        *("score", "perplexity"),
    )


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
