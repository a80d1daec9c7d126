"""Replay a stored table through a stream, to test the stream or compare it with a batch build."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.threads import parallel_map
from starmart.storage.scratch import SCRATCH_WRITE_OPTIONS, scratch_folder


def split_by_key_hash(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows by a hash of their int and bigint columns, spreading related rows across batches."""
    key_columns = [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
    bucket = F.pmod(F.xxhash64(*key_columns), F.lit(num_batches))
    return [df.where(bucket == i) for i in range(num_batches)]


def split_by_arrival_time(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into batches of roughly equal size by ``received_at``."""
    arrival_micros = F.unix_micros("received_at")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(arrival_micros.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    bucket = sum(
        (
            F.when(arrival_micros > int(boundary), 1).otherwise(0)
            for boundary in boundaries
        ),
        F.lit(0),
    )
    return [df.where(bucket == i) for i in range(num_batches)]


def replay(
    start_query: Callable[..., StreamingQuery], *inputs: Sequence[DataFrame]
) -> None:
    """Write each input's next batch to its inbox, run the query to completion, and repeat.

    The query is started with ``start_query(*inboxes)``. The inbox directories are new, so the
    stream's namespace must not contain checkpoints from other inboxes.
    """
    spark = inputs[0][0].sparkSession
    temp_dir = scratch_folder(spark, "inboxes")
    inboxes = [f"{temp_dir.path}/{i}" for i in range(len(inputs))]
    try:
        for batches in zip(*inputs, strict=True):
            parallel_map(
                spark, lambda pair: _write_to_inbox(*pair), zip(batches, inboxes)
            )
            start_query(*inboxes).awaitTermination()
    finally:
        temp_dir.discard()


def _write_to_inbox(df: DataFrame, inbox: str) -> None:
    df.write.options(**SCRATCH_WRITE_OPTIONS).mode("append").parquet(inbox)
