"""Test that approximate reports match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starmart.reports import approximate
from tests.comparison import as_tuples, run_sql_with_specifications


@pytest.fixture(params=["sample_location", "odd_location"])
def location(request):
    return request.getfixturevalue(request.param)


def test_customer_estimates_are_within_five_percent(spark, location):
    exact_sql = """
        SELECT geo_level, time_level, region_name, nation_name, period_start, count(*),
               count(DISTINCT customer_key)
        FROM orders_at_every_level WHERE customer_key IS NOT NULL GROUP BY ALL"""
    estimates = as_tuples(approximate.approx_customer_rollup(spark, location))
    for estimated, exact in zip(
        estimates,
        as_tuples(run_sql_with_specifications(location, exact_sql)),
        strict=True,
    ):
        assert estimated[:-1] == exact[:-1]
        assert abs(estimated[-1] - exact[-1]) <= max(2, 0.05 * exact[-1])


def test_percentile_estimates_are_within_rank_error_bound(spark, location):
    revenue_sql = """
        SELECT date_trunc('quarter', order_date)::DATE, net_revenue
        FROM fct_order_line_items WHERE net_revenue IS NOT NULL"""
    revenues = as_tuples(run_sql_with_specifications(location, revenue_sql))
    estimates = as_tuples(approximate.approx_line_revenue_percentiles(spark, location))
    assert len(estimates) == len({quarter for quarter, _ in revenues}) + 1
    for level, quarter, n, *percentiles in estimates:
        group = sorted(
            value
            for row_quarter, value in revenues
            if level == "all" or row_quarter == quarter
        )
        assert n == len(group) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert group[0] <= estimate <= group[-1]
            assert bisect_left(group, estimate) <= (quantile + 0.005) * n + 1
            assert bisect_right(group, estimate) >= (quantile - 0.005) * n - 1


def test_frequent_keys_match_exact_counts(spark, location):
    lines = run_sql_with_specifications(
        location,
        "SELECT customer_key, part_key, supplier_key FROM fct_order_line_items",
    )
    expected = []
    for column in lines.column_names:
        counts = Counter(lines[column].drop_null().to_pylist())
        total = counts.total()
        expected += [
            (column, key, n, total) for key, n in counts.items() if n * 1000 >= total
        ]
    assert as_tuples(approximate.approx_frequent_keys(spark, location)) == sorted(
        expected
    )


def test_finds_heavy_hitter_among_rare_values_and_nulls(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN NULL WHEN id % 3000 = 0 THEN -1 ELSE id END AS k"
    )
    assert as_tuples(approximate.find_heavy_hitters(df, ["k"])) == [
        ("k", -1, 100, 100_000)
    ]
