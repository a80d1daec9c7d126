"""Helpers for running this package's NumPy code in Spark tasks on size-bounded batches."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import starmart
from starmart.llm.arrays import bounded_slices
from starmart.llm.texts import Texts
from starmart.session import enable_skew_join_optimization
from starmart.storage.scratch import scratch_folder

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in small chunks.
CHUNK_BYTES = 1 << 21

# Each input block produces one payload per target. Above this fan-out, payloads become too small.
MAX_FAN_OUT = 1 << 14

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextKernel = Callable[..., pa.Array]


@lru_cache(maxsize=8)
def prepare(spark: SparkSession) -> None:
    """Configure a session for this package's operators without overriding existing settings.

    A source checkout is shipped to the executors, so the library need not be installed on them.
    """
    enable_skew_join_optimization(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    package_dir = Path(starmart.__file__).parent
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(path.relative_to(package_dir.parent)), path.read_bytes()
                )
        folder = scratch_folder(spark, "code")
        folder.create_file(f"{folder.name}.zip", archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")


def make_text_udf(
    spark: SparkSession, kernel_factory: Callable[[], TextKernel], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that maps ``Texts`` to one value per text.

    ``kernel_factory`` is called once per task, so the kernel can hold a model or a cache. The
    kernel receives one ``Texts`` argument per input column.
    """
    prepare(spark)

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in _chunk_slices(columns[0], CHUNK_BYTES):
                yield kernel(*(Texts.of(column[row_slice]) for column in columns))

    def apply_udf(*columns: Column) -> Column:
        fields = (
            column.cast("string").alias(f"_{index}")
            for index, column in enumerate(columns)
        )
        return text_udf(F.struct(*fields))

    return apply_udf


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _chunk_slices(batch["text"], chunk_bytes)
        )


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, flushing on reaching ``target_size``. The last batch may be smaller."""
    buffer, buffer_size = [], 0
    for item in items:
        buffer.append(item)
        buffer_size += size_fn(item)
        if buffer_size >= target_size:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Call ``mapInArrow`` after preparing the session to run this package's code."""
    prepare(df.sparkSession)
    return df.mapInArrow(func, schema)


def targets_per_hub(num_targets: int) -> int:
    """Return the number of targets per first-stage payload, or 1 if no hub shuffle is needed."""
    return math.isqrt(num_targets) if num_targets > MAX_FAN_OUT else 1


def shuffle_via_hubs(
    payloads_df: DataFrame, hub_col: str, repack: Callable
) -> DataFrame:
    """Shuffle payloads by hub (a group of targets), then merge and repack them per target.

    A hub's payloads need not share a partition, so Spark may split them across any number of tasks.
    Partitions are sorted by all columns so that repacking is deterministic across task retries.
    """
    shuffled_df = payloads_df.hint("rebalance", hub_col).sortWithinPartitions(
        hub_col, *payloads_df.columns
    )
    return shuffled_df.mapInArrow(repack, payloads_df.schema)


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)
