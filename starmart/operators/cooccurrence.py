"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Pair generation is quadratic in basket size, so only baskets of bounded size are expanded directly.
Larger ones go through a prefix filter, which defers each item's ``min_support - 1`` largest
baskets. A frequent pair is still generated as a candidate by the smallest basket that contains it,
and only candidates are looked up in the deferred baskets. A single huge basket therefore generates
no pairs, but still counts toward the support of every frequent pair it contains.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.frames import union_all
from starmart.operators.joins import skew_safe_join
from starmart.operators.ordered import top_n_per_group
from starmart.storage.scratch import materialize

_PAIR_COLUMNS = ["item_a", "item_b"]

# Up to this basket size, generating all pairs is cheaper than joining item counts to prune them.
_SMALL_BASKET_THRESHOLD = 16


class Baskets:
    """Baskets built from non-null (``basket``, ``item``) rows, ignoring duplicates.

    A basket of up to ``chunk_size`` rows is stored as one array, and a larger one as one row per
    item. ``chunk_size`` does not affect the results.
    """

    def __init__(self, basket_items_df: DataFrame, chunk_size: int = 512):
        self._chunk_size = chunk_size
        sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
        large_df = materialize(sizes_df.where(F.col("size") > chunk_size))
        self._large_count = large_df.count()
        self._small = materialize(
            _collect_sorted_items(
                skew_safe_join(basket_items_df, large_df, "basket", "anti"), "basket"
            )
        )
        large_basket_items_df = skew_safe_join(
            basket_items_df, large_df, "basket", "inner"
        ).distinct()
        self._in_large = (
            materialize(large_basket_items_df)
            if self._large_count
            else large_basket_items_df.where("false")
        )

    def count(self) -> int:
        """Count the baskets."""
        return self._small.count() + self._large_count

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        small_basket_items_df = self._small.select(F.explode("items").alias("item"))
        return _count(
            union_all([small_basket_items_df, self._in_large.select("item")]), "item"
        )

    def frequent_pairs(
        self, min_support: int, max_ratio: float = math.inf
    ) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` whose ``baskets`` count is at least ``min_support``.

        Set ``max_ratio`` to allow pruning pairs where one item is in more than ``max_ratio`` times
        as many baskets as the other. Those pairs may then be missing or undercounted.
        """
        small_basket_pairs_df = _generate_pairs_within_chunks(
            self._small.where(F.size("items") <= _SMALL_BASKET_THRESHOLD)
        )
        pairs_df = union_all(
            [small_basket_pairs_df, self._promising_pairs(min_support, max_ratio)]
        )
        if self._large_count:
            counts_df = self._count_with_large_baskets(pairs_df, min_support - 1)
        else:
            counts_df = _count(pairs_df, *_PAIR_COLUMNS)
        return counts_df.where(F.col("baskets") >= min_support)

    def _promising_pairs(self, min_support: int, max_ratio: float) -> DataFrame:
        """Generate candidate pairs from medium baskets, pruned by item support and its ratio."""
        medium_df = self._small.where(F.size("items") > _SMALL_BASKET_THRESHOLD)
        basket_items_df = medium_df.select("basket", F.explode("items").alias("item"))
        frequent_df = skew_safe_join(basket_items_df, self.item_counts(), "item").where(
            F.col("baskets") >= min_support
        )
        sorted_items_df = _collect_sorted_items(
            frequent_df.selectExpr("basket", "struct(baskets, item) AS item"), "basket"
        )
        is_within_ratio = F.col("item_b.baskets") <= F.col("item_a.baskets") * max_ratio
        item_cols = ("item_a.item", "item_b.item")
        pairs_df = _generate_pairs_within_chunks(sorted_items_df).where(is_within_ratio)
        return pairs_df.select(F.least(*item_cols), F.greatest(*item_cols)).toDF(
            *_PAIR_COLUMNS
        )

    def _count_with_large_baskets(
        self, small_basket_pairs_df: DataFrame, max_deferred: int
    ) -> DataFrame:
        basket_items_df = self._in_large
        largest_df = top_n_per_group(
            basket_items_df, ["item"], [F.desc("size"), "basket"], max_deferred, "rank"
        )
        deferred_df = materialize(
            largest_df.groupBy("item").agg(F.collect_list("basket").alias("held"))
        )
        prefix_df = skew_safe_join(basket_items_df, deferred_df, "item").where(
            "array_contains(held, basket) IS NOT TRUE"
        )
        pairs_df = union_all(
            [
                small_basket_pairs_df,
                _generate_large_basket_pairs(prefix_df, self._chunk_size),
            ]
        )
        pair_counts_df = materialize(_count(pairs_df, *_PAIR_COLUMNS))

        # If two items share a large basket, both have at least one deferred basket.
        candidates_df = pair_counts_df
        for item_col in _PAIR_COLUMNS:
            candidates_df = skew_safe_join(
                candidates_df,
                deferred_df.toDF(item_col, f"held_by_{item_col}"),
                item_col,
                "inner",
            )
        deferred_pairs_df = candidates_df.select(
            *_PAIR_COLUMNS,
            F.explode(F.array_union("held_by_item_a", "held_by_item_b")).alias(
                "basket"
            ),
        )
        for item_col in _PAIR_COLUMNS:
            membership_df = basket_items_df.select(
                "basket", F.col("item").alias(item_col)
            )
            deferred_pairs_df = skew_safe_join(
                deferred_pairs_df, membership_df, ["basket", item_col], "semi"
            )
        partial_counts_df = union_all(
            [pair_counts_df, _count(deferred_pairs_df, *_PAIR_COLUMNS)]
        )
        return partial_counts_df.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("baskets").alias("baskets")
        )


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("baskets"))


def _collect_sorted_items(basket_items_df: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's distinct items into a sorted array. Groups must fit in one chunk."""
    return basket_items_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def _generate_pairs_within_chunks(chunks_df: DataFrame) -> DataFrame:
    exploded_df = chunks_df.selectExpr("items", "posexplode(items) AS (place, item_a)")
    return exploded_df.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _generate_large_basket_pairs(
    basket_items_df: DataFrame, chunk_size: int
) -> DataFrame:
    """Generate pairs from prefix-filtered large baskets, distributing chunk pairs across tasks."""
    num_chunks = F.ceil(F.count("*") / chunk_size).alias("chunks")
    sized_df = skew_safe_join(
        basket_items_df, basket_items_df.groupBy("basket").agg(num_chunks), "basket"
    )
    chunked_items_df = sized_df.selectExpr(
        "basket", "chunks", "pmod(xxhash64(item), chunks) AS chunk", "item"
    )
    chunks_df = materialize(
        _collect_sorted_items(chunked_items_df, "basket", "chunks", "chunk")
    )
    later_chunk = F.explode(F.sequence(F.col("chunk") + 1, F.col("chunks") - 1))
    left_chunks_df = chunks_df.where("chunk + 1 < chunks").withColumn(
        "chunk", later_chunk
    )
    right_chunks_df = chunks_df.selectExpr("basket", "chunk", "items AS others")
    cross_chunk_pairs_df = (
        skew_safe_join(left_chunks_df, right_chunks_df, ["basket", "chunk"], "inner")
        .hint("rebalance")
        .select(F.explode("items").alias("one"), "others")
        .select("one", F.explode("others").alias("other"))
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )
    return union_all([_generate_pairs_within_chunks(chunks_df), cross_chunk_pairs_df])
