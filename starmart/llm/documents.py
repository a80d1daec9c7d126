"""Read document tables and build row keys that handle null or duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = "row_key"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents table.

    Single-file input is repartitioned, as it may hold one row group and so use only one core.
    """
    docs = read_table(spark, location, "documents")
    if len(docs.inputFiles()) == 1:
        repartitioned = docs.repartition(
            spark.sparkContext.defaultParallelism, "doc_id"
        )
        return repartitioned.sortWithinPartitions("doc_id", "text")
    return docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a non-null join key that is equal for rows with the same id and text."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether every ``doc_id`` is unique and non-null."""
    return docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def text_version(unique_ids: bool) -> Column:
    """Return a hash to distinguish texts sharing an id, or 0 to skip hashing if ids are unique."""
    return F.lit(0).cast("long") if unique_ids else F.xxhash64(text_or_empty())


def unused_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
