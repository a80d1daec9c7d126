"""Test the operators against brute-force results, with groups spanning multiple Spark tasks."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.amounts import unit_price
from starmart.functions.frames import create_literal_df
from starmart.operators.calendar import fill_calendar
from starmart.operators.components import with_components
from starmart.operators.cooccurrence import Baskets
from starmart.operators.joins import join_dimension, skew_safe_join
from starmart.operators.ordered import BLOCK_COLUMN, OrderedGroups
from starmart.operators.quantiles import exact_percentiles
from starmart.operators.similarity import find_similar_sets
from tests.comparison import as_tuples


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_safe_join_matches_native_join(spread_spark, how):
    left_df = create_literal_df(
        spread_spark, [(0, 1), (None, 2), (1, 3), (1, 4), (2, 5)], "k int, a int"
    )
    right_df = create_literal_df(
        spread_spark, [(0, 6), (None, 7), (1, 8), (1, 9)], "k int, b int"
    )
    assert as_tuples(skew_safe_join(left_df, right_df, "k", how)) == as_tuples(
        left_df.join(right_df, "k", how)
    )


def test_join_dimension_counts_duplicates_instead_of_fanning_out(spark):
    fact_df = create_literal_df(spark, [(1,), (2,), (None,)], "k int")
    dimension_df = spark.range(100_000).selectExpr(
        "1 AS k", "if(id = 0, 'rare', 'usual') AS name"
    )
    assert as_tuples(join_dimension(fact_df, dimension_df, "k", "name")) == [
        (None, None, 1),
        (1, "rare", 1),
        (1, "usual", 99_999),
        (2, None, 1),
    ]


@pytest.fixture(scope="module")
def lopsided(spread_spark):
    rng = random.Random(1)
    groups = ["hot"] * 5 + [None] * 4 + ["a", "z"]
    values = [None, -3, 0, 1, 7, 7, 20]
    rows = [
        (rng.choice(groups), position, rng.choice(values)) for position in range(600)
    ]
    return create_literal_df(spread_spark, rows, "g string, position int, v bigint")


@pytest.mark.parametrize("keys", [["g"], []])
def test_ordered_groups_match_native_window_functions(lopsided, keys):
    ordered = OrderedGroups.of(lopsided, keys, ["position"])
    assert (
        ordered.blocked.where("g = 'hot'").select(BLOCK_COLUMN).distinct().count() > 1
    )
    gap_filter = "position NOT BETWEEN 100 AND 500"
    actual = (
        ordered.with_running_totals("v")
        .with_previous("v", "p")
        .where(gap_filter)
        .with_next("v", "n")
    )
    window = Window.partitionBy(*keys).orderBy("position")
    expected_df = lopsided.select(
        "*",
        F.coalesce(
            F.sum("v").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
        F.sum("v").over(Window.partitionBy(*keys)),
        F.lag("v").over(window),
    )
    expected_df = expected_df.where(gap_filter).withColumn(
        "n", F.lead("v").over(window)
    )
    assert as_tuples(actual.rows) == as_tuples(expected_df)


def test_exact_percentiles_use_nearest_rank(lopsided):
    values_by_group = defaultdict(list)
    for group, position, value in as_tuples(lopsided):
        values_by_group[group] += (
            [value] * (position % 3 + 1) if value is not None else []
        )
    percentiles = {"p1": 1, "p50": 50, "p67": 67, "p100": 100}
    expected = {
        (
            group,
            len(v),
            *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in percentiles.values()),
        )
        for group, v in values_by_group.items()
    }
    weighted_df = lopsided.withColumn("w", F.col("position") % 3 + 1)
    assert (
        set(as_tuples(exact_percentiles(weighted_df, ["g"], "v", percentiles, "w")))
        == expected
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    node_ids = random.Random(2).sample(range(-500, 500), 400)
    chain = node_ids[:200]
    star = node_ids[200:350]
    cycle = node_ids[350:390]
    isolated = node_ids[390:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    nodes_df = create_literal_df(
        spark, [(node_id,) for node_id in node_ids], "k bigint"
    )
    actual_df = with_components(
        nodes_df, "k", create_literal_df(spark, edges, "a bigint, b bigint")
    )
    components = [chain, star, cycle, *([node_id] for node_id in isolated)]
    assert as_tuples(actual_df) == sorted(
        (k, min(c), len(c)) for c in components for k in c
    )


@pytest.mark.parametrize("min_baskets, chunk_size", [(3, 512), (3, 4), (2, 7), (1, 10)])
def test_frequent_pairs_are_exact_for_any_chunk_size(spark, min_baskets, chunk_size):
    rng = random.Random(3)
    sizes = [60, 50, 40, 40, 25, 12, 9] + [rng.randint(1, 6) for _ in range(80)]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = Baskets(
        create_literal_df(
            spark, basket_items + basket_items[::7], "basket int, item int"
        ),
        chunk_size,
    )
    expected_pairs = sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_baskets
    )
    assert as_tuples(actual.frequent_pairs(min_baskets)) == expected_pairs
    assert dict(as_tuples(actual.item_counts())) == Counter(
        item for _, item in basket_items
    )
    assert actual.count() == len(baskets)


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    large_df = spark.range(200_000).selectExpr(
        "explode(array(-1, -2)) AS basket", "id AS item"
    )
    small_df = create_literal_df(
        spark, [(1, 5), (1, 6), (2, 7), (2, -8)], "basket int, item bigint"
    )
    assert as_tuples(Baskets(large_df.unionByName(small_df)).frequent_pairs(3)) == [
        (5, 6, 3)
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(1, 5), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_include_all_pairs_meeting_jaccard_threshold(
    spread_spark, threshold
):
    rng = random.Random(4)
    sets = []
    for size in [1, 1, 2, 2, 3, 4, 6, 8, 9, 16, 17, 30, 64]:
        base_items = rng.sample(range(90), size)
        for _ in range(12):
            sampled_items = rng.sample(base_items, rng.randint((size + 1) // 2, size))
            sets.append(
                {*sampled_items, *rng.sample(range(90), rng.randint(0, size // 3))}
            )
    expected = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    actual_df = find_similar_sets(
        create_literal_df(spread_spark, members, "owner int, item int"), threshold
    )
    assert as_tuples(actual_df) == expected


def test_item_shared_by_all_sets_does_not_cause_join_explosion(spark):
    members_df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, id)) AS item"
    )
    assert as_tuples(find_similar_sets(members_df, Fraction(1, 2))) == []


def test_fills_calendar_gaps_over_global_date_range(spark):
    quarters = [date(2024, month, 1) for month in (1, 4, 7, 10)]
    input_rows = [("a", quarters[0], 1), ("a", quarters[3], 2), (None, quarters[1], 3)]
    filled_df = fill_calendar(
        create_literal_df(spark, input_rows, "k string, d date, v int"),
        ["k"],
        "d",
        "3 MONTHS",
    )
    expected = {None: [None, 3, None, None], "a": [1, None, None, 2]}
    assert as_tuples(filled_df) == [
        (k, d, v) for k in expected for d, v in zip(quarters, expected[k])
    ]


def test_unit_price_avoids_double_rounding(spark):
    cases = [
        ("49.9996", "10000"),
        ("-49.9996", "10000"),
        ("0.05", "10"),
        ("-0.05", "10"),
        ("1", "0.03"),
    ]
    cases = [(Decimal(amount), Decimal(quantity)) for amount, quantity in cases]
    df = create_literal_df(spark, cases, "amount decimal(38,4), quantity decimal(38,2)")
    expected = [
        (a, q, (a / q).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, q in cases
    ]
    assert as_tuples(
        df.withColumn("price", unit_price("amount", "quantity"))
    ) == sorted(expected)
