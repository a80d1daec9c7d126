"""Equi-joins that handle skewed keys.

Only ``KeySpan`` forces a broadcast, and its size is bounded. Otherwise Spark broadcasts a side whose
runtime size is under the broadcast threshold, or shuffles both sides and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.frames import drop_null_rows
from starmart.storage.files import Folder
from starmart.storage.scratch import materialize

COPIES = "copies"

# Approximate maximum number of duplicate parent rows that a row is joined to in one task.
_COPIES_PER_SALT = 32

# With at least this many keys, the key range is split into blocks with IDs of _BLOCK_BITS bits.
_KEY_COUNT_THRESHOLD = 10_000
_BLOCK_BITS = 18


def skew_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on shared key columns so that adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed partition only if both inputs come straight from a shuffle and nothing
    downstream relies on the join's partitioning. Joining rows back to their own aggregate, or
    grouping by the join key afterwards, breaks that, and the hot key lands in one task. A
    null-safe comparison partitions by an expression of the key that no adjacent aggregate
    shares, which restores both conditions at the cost of one extra shuffle of the aggregate.

    Null keys match nothing, as in a plain join, unless ``match_nulls`` is set. ``how`` is
    ``left``, ``inner``, ``semi`` or ``anti``; the output key columns come from ``left_df``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not match_nulls:
        right_df = drop_null_rows(right_df, *keys)
        left_df = (
            drop_null_rows(left_df, *keys) if how in ("inner", "semi") else left_df
        )
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salt_join_inputs(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt heavily duplicated parent keys, and return both join inputs and the join keys.

    A many-to-many join can produce a huge output from inputs that are too small for AQE to split.
    Parent rows of a hot key are therefore spread across salts, and its child rows are replicated to
    every salt. Usually there is no hot key, and the inputs are returned unchanged after one scan of
    the parent's keys.
    """
    num_salts = F.ceil(F.count("*") / _COPIES_PER_SALT).alias("_salts")
    hot_keys_df = (
        drop_null_rows(parent_df, key).groupBy(key).agg(num_salts).where("_salts > 1")
    )
    if hot_keys_df.isEmpty():
        return child_df, parent_df, [key]
    hot_keys_df = materialize(hot_keys_df)
    keys = [key, "_salt"]
    # Materialize the salts so that a task retry cannot assign duplicate rows differently.
    random_salt = F.expr(
        "pmod(xxhash64(monotonically_increasing_id()), coalesce(_salts, 1))"
    )
    parent_df = materialize(
        skew_safe_join(parent_df, hot_keys_df, key)
        .withColumn("_salt", random_salt)
        .drop("_salts")
    )
    exploded_salts = F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    child_df = (
        skew_safe_join(child_df, hot_keys_df, key)
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    num_partitions = int(child_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        child_df.repartition(num_partitions, *keys),
        parent_df.repartition(num_partitions, *keys),
        keys,
    )


def join_parent(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    how: str = "left",
    shuffled: bool = False,
) -> DataFrame:
    """Join child rows to all matching parent rows, salting hot keys with ``salt_join_inputs``.

    Set ``shuffled`` to use a shuffle hash join when the parent grows with the child table. The
    parent is then never broadcast, so the plan and per-row cost are the same at any scale. No sort
    is needed: each task builds a hash table from its parent partition, which salting keeps balanced.
    """
    child_df, parent_df, keys = salt_join_inputs(child_df, parent_df, key)
    return child_df.join(
        parent_df.hint("shuffle_hash") if shuffled else parent_df, keys, how
    ).drop("_salt")


def join_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Add dimension columns to facts before aggregation.

    Duplicate dimension keys cause join fan-out, which is quadratic when a key is frequent on both
    sides. To avoid it, identical dimension rows are deduplicated before the join, and the
    ``copies`` column records how many rows each output row represents. See ``weighted_measure``.
    """
    deduplicated_df = dimension_df.groupBy(key, *columns).agg(
        F.count("*").alias("_matches")
    )
    current_weight = F.col(COPIES) if COPIES in fact_df.columns else F.lit(1)
    joined_df = skew_safe_join(fact_df, deduplicated_df, key)
    return joined_df.withColumn(
        COPIES, current_weight * F.coalesce("_matches", F.lit(1))
    ).drop("_matches")


def weight_by_parent(fact_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Weight facts as ``join_dimension`` does, skipping the join if the parent keys are unique."""
    duplicate_keys_df = (
        drop_null_rows(parent_df, key).groupBy(key).count().where("count > 1")
    )
    return (
        with_copies(fact_df)
        if duplicate_keys_df.isEmpty()
        else join_dimension(fact_df, parent_df, key)
    )


def with_copies(df: DataFrame) -> DataFrame:
    """Add the ``copies`` weight column with a value of 1 if it is missing."""
    return (
        df if COPIES in df.columns else df.withColumn(COPIES, F.lit(1).cast("bigint"))
    )


def weighted_measure(measure: str) -> Column:
    """Multiply a measure by the ``copies`` weight from ``join_dimension``."""
    # Multiplying wide decimals is slow, and nearly all rows have a weight of 1.
    return F.expr(f"if({COPIES} = 1, {measure}, {measure} * {COPIES})")


class KeySpan:
    """A key range prefilter that drops most non-matching rows, with no shuffle or false negatives.

    A few old keys can widen the min/max range to the whole table, and a large key set cannot be
    broadcast. The IDs of the range blocks that contain a key always can, as their number is bounded.
    """

    def __init__(self, keys: DataFrame, key: str):
        self._keys, self._key = keys, F.col(key)
        self._least, self._greatest, self._count, self._nulls = keys.agg(
            F.min(key), F.max(key), F.count(key), F.count_if(self._key.isNull())
        ).first()

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including null keys if the key set has a null."""
        in_range = self._key.between(F.lit(self._least), F.lit(self._greatest))
        df = df.where(in_range | self._key.isNull() if self._nulls else in_range)
        if self._count < _KEY_COUNT_THRESHOLD or not isinstance(self._least, int):
            return df
        shift = max((self._greatest - self._least).bit_length() - _BLOCK_BITS, 0)
        block_id = F.shiftright(F.coalesce(self._key, F.lit(0)), shift)
        blocks_df = self._keys.select(block_id.alias("_block")).distinct()
        return df.join(F.broadcast(blocks_df), block_id == F.col("_block"), "semi")


class KeyFilter:
    """Filters large tables to the keys in a batch before they are joined to it.

    The key range is pushed down to the scan, which skips most files if keys increase over time and
    the batch is recent. The keys are materialized, so Spark knows their size and can broadcast a
    small set. A left join could do neither, since it cannot filter its right side by its left.
    """

    def __init__(self, batch: DataFrame, key: str, scratch_dir: Folder | None = None):
        self.keys = materialize(
            drop_null_rows(batch, key).select(key).distinct(), scratch_dir
        )
        self._key = key
        self._span = KeySpan(self.keys, key)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch."""
        return skew_safe_join(self._span.candidates(df), self.keys, self._key, "semi")
