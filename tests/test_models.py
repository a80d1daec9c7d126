"""Test the models against hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart import StarSchema
from starmart.models.definitions import MODELS, with_descendants
from starmart.models.facts import order_fact
from starmart.models.revenue import RevenueRule
from starmart.plans import single
from tests.comparison import as_tuples, assert_same_rows
from tests.sources import SAMPLE_TABLES, rows, write_sources


def to_decimals(*values):
    return tuple(None if value is None else Decimal(value) for value in values)


@pytest.fixture(scope="module")
def shop(spark, shop_location):
    return StarSchema(spark, shop_location)


def test_nation_with_unmatched_region_has_null_region_key(shop):
    assert as_tuples(shop["dim_nations"]) == [
        (0, "ALPHA", 0, "WEST"),
        (1, "BETA", None, None),
    ]


def test_order_totals_are_exact_and_null_without_lines(shop):
    measures_df = shop["fct_orders"].select(
        "order_key", "line_item_count", "net_revenue", "gross_revenue"
    )
    assert as_tuples(measures_df) == [
        (10, 2, *to_decimals("183.0093", "190.299579")),
        (11, 1, *to_decimals("50", "50")),
        (12, None, None, None),
        (13, None, None, None),
        (14, 1, *to_decimals("0", "0")),
        (15, 2, *to_decimals("10", "10.8")),
    ]


def test_sales_report_sorts_unknown_customers_last(spark, shop_location):
    report_rows = single.mart_sales_by_nation_quarter(spark, shop_location).collect()
    assert [tuple(row) for row in report_rows] == [
        (
            "ALPHA",
            "WEST",
            date(2023, 1, 1),
            3,
            2,
            *to_decimals("233.0093", "240.299579", "77.669767"),
        ),
        ("BETA", None, date(2023, 4, 1), 1, 1, None, None, None),
        (None, None, date(2024, 10, 1), 2, 2, *to_decimals("10", "10.8", "5")),
    ]


def test_supply_report_averages_over_offers(spark, shop_location):
    report_rows = single.mart_part_supply_by_nation(spark, shop_location).collect()
    assert [(row.part_key, *row[4:]) for row in report_rows] == [
        (1, "ALPHA", "WEST", 2, 115, *to_decimals("1", "1.666667", "2")),
        (1, "BETA", None, 1, 7, *to_decimals("9.99", "9.99", "9.99")),
        (2, None, None, 1, 1, None, None, None),
    ]


def test_order_fact_matches_line_fact_aggregation_with_duplicate_keys(
    spark, odd_location
):
    star = StarSchema(spark, odd_location)
    expected_df = order_fact(star["stg_tpch_orders"], star["fct_order_line_items"])
    assert_same_rows(star["fct_orders"], expected_df)


def test_maximum_amounts_preserve_decimal_precision(spark, tmp_path):
    price, discount, tax = to_decimals("9999999999.99", "-9999999999.99", "99.99")
    line_items = rows(
        "order_key extended_price discount_pct tax_pct",
        *[(10, price, discount, tax)] * 3,
    )
    star = StarSchema(
        spark, write_sources(tmp_path, **{**SAMPLE_TABLES, "lineitem": line_items})
    )
    report_row = (
        star["mart_sales_by_nation_quarter"].where("nation_name = 'ALPHA'").first()
    )
    unscaled_net = 3 * 999999999999 * (100 + 999999999999)
    assert (report_row.net_revenue, report_row.gross_revenue) == to_decimals(
        f"{unscaled_net}E-4", f"{unscaled_net * 10099}E-6"
    )


def test_discount_cap_changes_revenue_but_not_stored_discount(spark, shop_location):
    capped_star = StarSchema(spark, shop_location, rule=RevenueRule(Decimal("0.08")))
    lines_df = capped_star["int_lineitem_revenue"].where(
        "discount_pct IS DISTINCT FROM 0"
    )
    assert as_tuples(lines_df.select("discount_pct", "net_revenue")) == [
        (None, None),
        to_decimals("0.07", "93.0093"),
        to_decimals("0.10", "92"),
        to_decimals("1", "18.4"),
    ]


def test_rejects_excess_discount_scale_and_naive_run_time(spark, shop_location):
    with pytest.raises(ValueError, match="two decimal places"):
        RevenueRule(Decimal("0.085"))
    with pytest.raises(ValueError, match="time zone"):
        StarSchema(spark, shop_location, datetime(2025, 1, 1))["fct_order_line_items"]


def test_lineage():
    names = list(MODELS)
    assert all(
        names.index(p) < names.index(name)
        for name in names
        for p in MODELS[name].parents
    )
    assert with_descendants(["dim_customers"]) == [
        "dim_customers",
        "mart_sales_by_nation_quarter",
    ]
    with pytest.raises(ValueError, match="dim_typo"):
        with_descendants(["dim_typo"])
