"""Idempotent micro-batch processing, for exactly-once results even when Spark replays a batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.schemas import Source
from starmart.storage.files import Folder
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize, scratch_folder
from starmart.storage.table import Table


@dataclass(frozen=True)
class Pace:
    """The trigger interval and micro-batch size limit for a stream.

    Without an interval such as ``1 minute``, the stream processes all available data and stops.
    ``max_bytes``, such as ``10g``, splits a backlog into batches of whole files without data loss.
    """

    every: str | None = None
    max_bytes: str | None = None

    @property
    def trigger(self) -> dict:
        """The keyword arguments for ``DataStreamWriter.trigger``."""
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark replays it with the same batch ID and rows.

    Tables commit ``stamp`` atomically with the batch's changes so that replays can be detected.
    ``scratch`` is a temporary folder that is deleted when the batch finishes.
    """

    stream: str
    number: int
    rows: DataFrame
    scratch: Folder | None = None

    @property
    def stamp(self) -> dict[str, int]:
        """The table property that marks this batch as committed."""
        return {f"{self.stream}_batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        last_batch_id = table.properties().get(f"{self.stream}_batch", -1)
        if last_batch_id > self.number:
            # Spark replays only the latest batch. Skipping an earlier one would lose its rows.
            raise RuntimeError(
                f"{table.catalog_name} is ahead of the checkpoint of {self.stream}"
            )
        return last_batch_id < self.number

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the batch."""
        return materialize(df, self.scratch)


def read_inbox(
    spark: SparkSession, path: str, source: Source, trigger_config: Pace
) -> DataFrame:
    """Stream Parquet files from a folder using the source's schema and business column names."""
    options = (
        {"maxBytesPerTrigger": trigger_config.max_bytes}
        if trigger_config.max_bytes
        else {}
    )
    reader = spark.readStream.schema(source.schema).options(**options)
    return reader.parquet(path).toDF(*source.staged_names)


def start_stream(
    stream_df: DataFrame,
    namespace: Namespace,
    name: str,
    batch_handler: Callable[[MicroBatch], object],
    trigger_config: Pace,
) -> StreamingQuery:
    """Call ``batch_handler`` for each micro-batch, resuming from the checkpoint in the namespace.

    Spark cannot prune columns through ``foreachBatch``, so select only those needed in ``stream_df``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scratch = scratch_folder(namespace.spark, "batch")
        try:
            batch_handler(MicroBatch(name, batch_id, batch_df, scratch))
        finally:
            scratch.discard()

    return (
        stream_df.writeStream.queryName(f"{namespace.schema}_{name}")
        .option("checkpointLocation", namespace.checkpoint_location(name))
        .trigger(**trigger_config.trigger)
        .foreachBatch(process_batch)
        .start()
    )
