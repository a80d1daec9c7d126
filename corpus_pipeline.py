"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages except the last preserve the input columns; the last returns the packing manifest.
The quality rules drop null and empty texts, and near-duplicate removal also deduplicates repeated
rows. See each stage's operator for how it handles other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.documents import read_documents, read_table
from starmart.llm.pii import fit_tagger, redact_pii
from starmart.llm.pii_examples import generate_labelled_examples
from starmart.llm.quality_rules import drop_low_quality
from starmart.llm.queries import build_packing_manifest
from starmart.llm.simhash import drop_near_duplicates
from starmart.storage.scratch import materialize, releasing_shuffles, scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical for their language."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars`` if the column is present."""
    redacted = redact_pii(docs, fit_tagger(generate_labelled_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest that packs document chunks into 2,048-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        with releasing_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
