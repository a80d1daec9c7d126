"""Tests for the data that is shuffled when large tables are built and written."""

import re
from collections import defaultdict
from datetime import date

import pytest

from starmart import StarSchema
from starmart.incremental.cycle import run_load_cycle
from starmart.incremental.line_fact import filter_sources_by_quarters
from starmart.models.extracts import EXTRACT_TIME
from starmart.models.summaries import sales_by_nation_quarter
from starmart.operators.joins import KeySpan
from starmart.plans.build import Build
from starmart.plans.compare import count_row_occurrences
from starmart.reports.wide import wide_order_lines
from starmart.storage import table
from tests import sources
from tests.comparison import as_tuples, assert_meets_specification, assert_same_rows

LINE_FACT_TABLE = "fct_order_line_items"
AMOUNT_COLUMNS = {"quantity", "extended_price", "net_revenue", "gross_revenue"}


def get_exchange_columns(df, node_type="Exchange"):
    """Return the set of input column names for each exchange in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(rf"\) {node_type}\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def written(monkeypatch):
    """Capture every written DataFrame, keyed by table name."""
    writes = defaultdict(list)
    original_write = table._write

    def spy_write(df, layout, target):
        writes[target.path.split("/")[-3]].append(df)
        return original_write(df, layout, target)

    monkeypatch.setattr(table, "_write", spy_write)
    return writes


def test_publishing_line_fact_shuffles_packed_lines_once(spark, shop_location, written):
    star = StarSchema(spark, shop_location)
    assert_same_rows(
        Build(star).publish(LINE_FACT_TABLE), star["int_order_line_items_joined"]
    )
    (df,) = written[LINE_FACT_TABLE]
    (line_columns,) = (
        columns for columns in get_exchange_columns(df) if "return_flag" in columns
    )
    assert not line_columns & {*AMOUNT_COLUMNS, "order_priority", "created_dttm"}
    assert not get_exchange_columns(df, "BroadcastExchange")


def test_report_prunes_unused_line_columns_before_shuffle(spread_spark, shop_location):
    df = StarSchema(spread_spark, shop_location)[LINE_FACT_TABLE].select(
        "order_date", "part_key"
    )
    assert get_exchange_columns(df) == [
        {"order_key", "part_key"},
        {"order_key", "order_date"},
    ]


def test_wide_table_shuffles_packed_lines_and_joins_parts_last(
    spark, shop_location, written
):
    assert_meets_specification(wide_order_lines, spark, shop_location)
    (df,) = written["wide_order_lines"]
    shuffles = [
        columns
        for columns in get_exchange_columns(df)
        if {"part_key", "supplier_key"} <= columns
    ]
    assert len(shuffles) == 3
    assert not set().union(*shuffles) & {
        *AMOUNT_COLUMNS,
        "order_date",
        "part_name",
        "brand",
        "part_type",
    }


def test_load_cycle_does_not_shuffle_facts_by_quarter(namespace, tmp_path, written):
    change = sources.rows(
        "change_id op changed_at received_at order_key line_number",
        (1, "U", "2025-01-05", "2025-01-05", 11, 1),
    )
    location = sources.write_sources(
        tmp_path, **sources.SAMPLE_TABLES, line_feed=change
    )
    run_load_cycle(namespace, location, EXTRACT_TIME)
    facts = [*written[LINE_FACT_TABLE], *written["fct_orders"]]
    assert len(facts) == 4
    assert not any(
        "order_quarter" in columns
        for df in facts
        for columns in get_exchange_columns(df)
    )


def test_sales_report_counts_large_keys_without_shuffling_one_row_per_key(spark):
    orders = spark.range(-20, 20).selectExpr(
        "nullif(id div 2, 0) * 123456789012 AS order_key",
        "nullif(id % 4, 0) * 200000 AS customer_key",
        "DATE '2024-02-02' AS order_date",
        "1.5 AS net_revenue",
        "2.0 AS gross_revenue",
    )
    empty_customers = spark.range(0).selectExpr(
        "id AS customer_key", "'' nation_name", "'' region_name"
    )
    report = sales_by_nation_quarter(orders, empty_customers)
    assert not any(
        {"nation_name", "order_key"} <= columns
        for columns in get_exchange_columns(report)
    )
    measures = report.select(
        "order_count", "customer_count", "net_revenue", "gross_revenue"
    )
    assert as_tuples(measures) == [(19, 6, 60, 80)]


def test_key_span_stays_selective_with_outlier_key(spread_spark):
    df = spread_spark.range(-500_000, 500_000).selectExpr("nullif(id, 7) AS id")
    keys = df.where("id IS NULL OR id = -500000 OR id >= 480000")
    candidates = KeySpan(keys, "id").candidates(df)
    assert keys.exceptAll(candidates).isEmpty()
    assert candidates.count() < 20_020


def test_build_comparison_shuffles_packed_rows_and_is_exact(spark):
    def create_build_df(*amounts):
        array_sql = (
            f"cast(array({', '.join(map(str, amounts))}) AS array<decimal(26,4)>)"
        )
        return spark.range(2).selectExpr(
            "7L AS order_key", f"explode({array_sql}) AS net_revenue"
        )

    counts = count_row_occurrences(
        create_build_df(0, 0, -1, 10**20, "NULL"),
        create_build_df(0, -2, 10**20, "NULL"),
    )
    (shuffled_columns,) = get_exchange_columns(counts)
    assert not shuffled_columns & AMOUNT_COLUMNS
    actual = as_tuples(counts.drop("order_key"))
    assert actual == [(None, 2, 2), (-2, 0, 2), (-1, 2, 0), (0, 4, 2), (10**20, 2, 2)]


def test_weighted_keys_avoid_shuffle_when_orders_are_unique(
    spread_spark, shop_location
):
    star = StarSchema(spread_spark, shop_location)
    keys = star.weighted_keys("int_order_line_items_joined")
    assert not get_exchange_columns(keys)
    expected = star["int_order_line_items_joined"].selectExpr(
        "order_key", "1L AS copies"
    )
    assert_same_rows(keys.select("order_key", "copies"), expected)


def test_backfill_filters_lines_by_quarter_before_join(spark, shop_location):
    star = StarSchema(spark, shop_location)
    star_2023 = filter_sources_by_quarters(star, date(2023, 1, 1), date(2023, 10, 1))
    assert as_tuples(star_2023["stg_tpch_lineitems"].select("order_key")) == [
        (10,),
        (10,),
        (11,),
    ]
    assert_same_rows(
        star_2023.whole(LINE_FACT_TABLE),
        star[LINE_FACT_TABLE].where("year(order_date) = 2023"),
    )
