"""An exact Jaccard similarity self-join using prefix filtering.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With every set
sorted by ascending item frequency, two similar sets must share an item in their prefixes: otherwise
too few items remain to reach the required overlap. Only prefix items are used as join keys, so a
very frequent item generates candidates only among sets small enough for it to make them similar.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import safe_divide
from starmart.operators.joins import skew_safe_join
from starmart.operators.ordered import OrderedGroups
from starmart.storage.scratch import materialize

# To limit join skew, an item's salt count grows with the number of sets containing it, up to a cap.
_OWNERS_PER_SALT = 1000
_MAX_SALTS = 256


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` must contain distinct, non-null (``owner``, ``item``) rows. The result has
    ``owner_a`` < ``owner_b``, ``size_a``, ``size_b``, ``shared`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    ranked = _rank_by_rarity(members)
    items = ranked.select("owner", "item")
    pair_columns = ["small", "small_size", "large", "large_size"]
    probes = skew_safe_join(
        _find_candidate_pairs(ranked, threshold),
        items.toDF("small", "item"),
        "small",
        "inner",
    )
    matches = skew_safe_join(
        probes, items.toDF("large", "item"), ["large", "item"], "semi"
    )
    overlaps = matches.groupBy(*pair_columns).agg(F.count("*").alias("shared"))
    union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
    return overlaps.where(
        _meets_threshold(F.col("shared"), threshold, union_size)
    ).select(
        F.least("small", "large").alias("owner_a"),
        F.greatest("small", "large").alias("owner_b"),
        F.expr("if(small < large, small_size, large_size)").alias("size_a"),
        F.expr("if(small < large, large_size, small_size)").alias("size_b"),
        "shared",
        safe_divide("shared", union_size).alias("similarity"),
    )


def _rank_by_rarity(members: DataFrame) -> DataFrame:
    """Order each set rarest first, adding its ``size`` and the inclusive ``remaining`` count."""
    frequencies = members.groupBy("item").agg(F.count("*").alias("holders"))
    with_frequency = skew_safe_join(members, frequencies, "item").withColumn(
        "n", F.lit(1)
    )
    ordered = OrderedGroups.of(
        with_frequency, ["owner"], ["holders", "item"]
    ).with_running_totals("n")
    return materialize(
        ordered.rows.selectExpr(
            "owner",
            "item",
            "holders",
            "n_total AS size",
            "n_total - n_before AS remaining",
        )
    )


def _find_candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``small``, ``large``) pairs passing the prefix, length and positional filters."""
    size = F.col("size")
    remaining = F.col("remaining")
    # Minimum overlap between two sets, as a fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)

    def prefix_extension(set_size: Column) -> Column:
        # Extending the prefix by k items lets us require k more matches, which prunes most pairs
        # that share one rare item by chance.
        return F.floor(set_size * threshold.numerator / (4 * threshold.denominator))

    def select_prefix(side: str, min_overlap: Fraction, salt: Column) -> DataFrame:
        return ranked.where(
            _meets_threshold(remaining + prefix_extension(size), min_overlap, size)
        ).select(
            "item",
            salt.alias("salt"),
            F.col("owner").alias(side),
            size.alias(f"{side}_size"),
            remaining.alias(f"{side}_remaining"),
        )

    num_salts = F.least(F.ceil(F.col("holders") / _OWNERS_PER_SALT), F.lit(_MAX_SALTS))
    small_df = select_prefix(
        "small", 2 * overlap_ratio, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    large_df = select_prefix("large", threshold, F.pmod(F.xxhash64("owner"), num_salts))
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    overlap_bound = F.least("small_remaining", "large_remaining") + prefix_extension(
        small_size
    )
    matches = small_df.join(large_df, ["item", "salt"]).where(
        F.expr("small_size < large_size OR (small_size = large_size AND small < large)")
        & _meets_threshold(small_size, threshold, large_size)
        & _meets_threshold(overlap_bound, overlap_ratio, small_size + large_size)
    )
    match_counts = matches.groupBy("small", "small_size", "large", "large_size").count()
    return match_counts.where(F.col("count") > prefix_extension(small_size)).drop(
        "count"
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator
