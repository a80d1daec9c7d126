"""Pack documents into fixed-capacity training sequences, splitting only those that are too long.

The whole corpus is treated as a single bin packing problem. Only the histogram of piece lengths,
at most ``capacity`` rows, is collected to the driver. The resulting plan maps the n-th piece of
each length to a sequence and offset. Spark then numbers the pieces and joins them to the plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.frames import create_literal_df
from starmart.llm.bin_packing import Placement, plan_bins
from starmart.llm.tokenizing import ID_BYTES, token_ids
from starmart.operators.ordered import OrderedGroups
from starmart.storage.scratch import materialize, scratch_folder


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Pack documents into training sequences; see the three steps below for output details."""
    pieces = tokenize_and_split(docs, tokenizer, capacity, eos_id)
    return assemble_sequences(assign_sequences(pieces, capacity))


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). Only a document's first piece can be shorter than ``capacity``. Null
    or empty text yields only ``eos_id``. Rows with null or duplicate ids are processed normally,
    and extra columns are ignored.
    """
    eos = F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    ids = F.concat(token_ids(docs.sparkSession, F.col("text"), tokenizer), eos)
    encoded = docs.select("doc_id", ids.alias("ids"))
    n_tokens = f"(length(ids) DIV {ID_BYTES})"
    end_offsets = f"sequence(({n_tokens} - 1) % {capacity} + 1, {n_tokens}, {capacity})"
    pieces = encoded.selectExpr("*", f"posexplode({end_offsets}) AS (piece, stop)")
    return pieces.withColumn(
        "start", F.greatest(F.col("stop") - capacity, F.lit(0))
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "stop - start AS length",
        f"substring(ids, {ID_BYTES} * start + 1, {ID_BYTES} * (stop - start)) AS ids",
    )


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sets of pieces that provably belong to an optimal packing are assigned first, and the rest use
    best-fit decreasing. Sequences are numbered from 0 and filled without gaps. Pieces of equal
    length are assigned in order of ``doc_id`` (nulls first) and ``piece``; duplicate rows each get
    their own position. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others
    are preserved. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    staging_folder = scratch_folder(spark, "pieces")
    items = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS item", "bigint(length) AS length", "1L AS items"
    )
    staged = materialize(items, staging_folder)
    histogram = dict(staged.groupBy("length").count().limit(capacity + 1).collect())
    schema = ", ".join(f"{field} long" for field in Placement._fields)
    plan = create_literal_df(spark, plan_bins(histogram, capacity), schema)

    # Number rows block by block to handle skew, since most pieces may have the same length.
    ordered = OrderedGroups.of(staged, ["length"], ["item.doc_id", "item.piece"])
    staging_folder.discard()
    numbered = ordered.with_running_totals("items").rows
    join_condition = (
        "length = size AND items_before >= first_item AND items_before < end_item"
    )
    return numbered.join(F.broadcast(plan), F.expr(join_condition)).selectExpr(
        "item.*",
        "first_bin + (items_before - first_item) DIV per_bin AS sequence_id",
        "offset + (items_before - first_item) % per_bin * size AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate assigned pieces into rows of ``sequence_id``, ``length``, ``ids`` and ``pieces``.

    ``pieces`` records the document boundaries within each sequence, for building attention masks.
    """
    member = F.struct("offset", "length", "doc_id", "piece", "ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(member)).alias("members"),
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
