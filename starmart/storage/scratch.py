"""Materialize intermediate results on shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch files are read only once or twice, so Parquet dictionary encoding isn't worth the cost.
SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a folder in the warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


@lru_cache(maxsize=8)
def _session_folder(spark: SparkSession, root: str) -> OwnedFolder:
    folder = OwnedFolder(Folder(spark, root), "starmart")
    folder.discard_at_exit()
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a handle to a unique folder on shared storage that is deleted on application exit."""
    return OwnedFolder(_session_folder(spark, get_shared_root(spark)), prefix)


def materialize(df: DataFrame, parent: Folder | None = None) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    Long-running callers should pass a scratch folder as ``parent`` and delete it when done.
    """
    spark = df.sparkSession
    folder = OwnedFolder(parent, "rows") if parent else scratch_folder(spark, "rows")
    df.write.options(**SCRATCH_WRITE_OPTIONS).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in this context as soon as the query finishes.

    Otherwise they accumulate on executor disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
