from datetime import date
from decimal import Decimal

import pytest

from starmart import StarSchema
from starmart.incremental import customers, line_fact, offers, order_fact, sales_report
from starmart.plans.build import Build
from starmart.sources.schemas import CUSTOMER_FEED, LINE_FEED, ORDERS
from tests.comparison import (
    as_tuples,
    run_sql_with_specifications,
    assert_meets_specification,
    assert_same_rows,
)
from tests.sources import SAMPLE_TABLES, rows, staged, write_sources

# All changes apply to orders from Q4 2024. They arrive out of order, with the oldest last.
LINE_CHANGES = rows(
    "change_id op changed_at received_at order_key line_number extended_price discount_pct",
    (3, "D", "2025-01-10", "2025-01-10", 14, 1, None, None),
    (4, "U", "2025-01-10", "2025-01-10", 15, 1, "40", "0"),
    (5, "I", "2025-01-10", "2025-01-11", 15, 2, "1", "0"),
    (6, "U", "2025-01-10", "2025-01-10", 15, 2, "2", "0"),
    (1, "U", "2025-01-02", "2025-01-20", 14, 1, "999", "0"),
    (2, "D", "2025-01-02", "2025-01-20", 15, 1, None, None),
)


@pytest.fixture(scope="module")
def changed_shop(tmp_path_factory):
    offer_records = rows(
        "record_id received_at raw_line",
        (2, "2025-01-01", "1|1|5|9.00|"),
        (1, "2025-01-02", "1|1|6|3.00|"),
        (3, "2025-01-02", "7|7|1|1.00|"),
    )
    folder = tmp_path_factory.mktemp("changed")
    return write_sources(
        folder, **SAMPLE_TABLES, line_feed=LINE_CHANGES * 2, offer_files=offer_records
    )


def get_rewritten_partitions(table):
    initial = table.version(1).folders
    current = table.version().folders
    return {
        key
        for key in initial.keys() | current.keys()
        if initial.get(key) != current.get(key)
    }


@pytest.mark.parametrize(
    "job, table, partitions",
    [
        (line_fact.merge_line_changes, "fct_order_line_items", {"2024-10-01"}),
        (line_fact.backfill_line_fact, "fct_order_line_items", {"2023-01-01"}),
        (order_fact.incremental_fct_orders, "fct_orders", {"2024-10-01"}),
        (
            sales_report.incremental_sales_report,
            "mart_sales_by_nation_quarter",
            {"2024-10-01"},
        ),
        (offers.upsert_offers, "offers", {"0"}),
    ],
)
def test_job_is_idempotent_and_rewrites_only_affected_partitions(
    spark, changed_shop, namespace, job, table, partitions
):
    job_kwargs = (
        {"run_time": line_fact.UPDATE_TIME} if table == line_fact.LINE_FACT else {}
    )
    for _ in range(2):
        assert_meets_specification(
            job, spark, changed_shop, namespace=namespace, **job_kwargs
        )
    assert get_rewritten_partitions(namespace.table(table)) == partitions


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, changed_shop):
    orders_df = order_fact.incremental_fct_orders(spark, changed_shop).where(
        "order_key >= 14"
    )
    measures_df = orders_df.select("order_key", "line_item_count", "net_revenue")
    assert as_tuples(measures_df) == [(14, None, None), (15, 2, Decimal(42))]


def test_out_of_order_batches_produce_same_result(spark, changed_shop, namespace):
    star = StarSchema(spark, changed_shop)
    Build(star, namespace).publish("fct_orders")
    for batch in (LINE_CHANGES[3:], LINE_CHANGES[:3]):
        actual_df = order_fact.apply_line_batch(
            star, namespace, staged(spark, LINE_FEED, batch)
        )
    assert_same_rows(
        actual_df,
        run_sql_with_specifications(
            changed_shop, "SELECT * FROM incremental_fct_orders"
        ),
    )


def test_sales_report_updates_incrementally_after_full_build(
    spark, changed_shop, namespace
):
    Build(StarSchema(spark, changed_shop), namespace).publish(sales_report.SALES_REPORT)
    job = sales_report.incremental_sales_report
    assert_meets_specification(job, spark, changed_shop, namespace=namespace)


def test_backfill_is_atomic_and_can_empty_a_partition(spark, shop_location, namespace):
    table = Build(StarSchema(spark, shop_location), namespace).ensure_table(
        line_fact.LINE_FACT
    )
    before_df = table.read()
    date_range = (date(2023, 2, 14), date(2023, 12, 31))
    with pytest.raises(Exception, match="stopped"):
        line_fact.replace_quarters(
            table, before_df.where("raise_error('stopped')"), *date_range
        )
    assert_same_rows(namespace.read(line_fact.LINE_FACT), before_df)
    after_df = line_fact.replace_quarters(
        table, before_df.where("order_key > 11"), *date_range
    )
    assert as_tuples(after_df.select("order_key")) == [(14,), (15,), (15,), (77,)]


CUSTOMER_CHANGES = rows(
    "change_id op changed_at customer_key nation_key",
    (1, "D", "2024-01-01", 1, None),
    (2, "I", "2024-01-02", 1, None),
    (3, "U", "2024-01-03", 1, None),
    (4, "U", "2024-01-04T23:59:59", 1, 5),
    (5, "U", "2024-01-04T23:59:59", 1, 0),
    (6, "D", "2024-01-06", 1, None),
    (7, "I", "2024-01-07", 1, 0),
    (8, "U", "2025-01-01", 2, 1),
    (9, "D", "2025-01-09", 3, None),
    (10, "I", "2025-01-09", 5, 0),
)


def test_scd2_history_tracks_value_changes_deletes_and_reinserts(spread_spark):
    changes_df = staged(spread_spark, CUSTOMER_FEED, CUSTOMER_CHANGES[:7] * 2)
    versions = as_tuples(customers.build_customer_history(changes_df))
    validity_periods = [
        (valid_from.day, valid_to and valid_to.day, nation, is_current)
        for _, valid_from, valid_to, nation, _, is_current in versions
    ]
    assert validity_periods == [
        (2, 4, None, False),
        (4, 6, 0, False),
        (7, None, 0, True),
    ]


def test_as_of_join_uses_latest_change_through_end_of_order_date(spread_spark):
    order_rows = rows(
        "order_key customer_key order_date",
        *((d, 1, f"2024-01-0{d}") for d in range(3, 8)),
    )
    orders_df = staged(spread_spark, ORDERS, order_rows)
    changes_df = staged(spread_spark, CUSTOMER_FEED, CUSTOMER_CHANGES)
    joined_df = customers.with_nation_as_of(orders_df, changes_df).select(
        "order_key", "nation_key"
    )
    assert as_tuples(joined_df) == [(3, None), (4, 0), (5, 0), (6, None), (7, 0)]


def test_customer_upsert_applies_changes_at_or_after_high_water_mark(
    spark, namespace, tmp_path
):
    location = write_sources(tmp_path, **SAMPLE_TABLES, customer_feed=CUSTOMER_CHANGES)
    merged_df = customers.upsert_dim_customers(spark, location, namespace)
    assert as_tuples(merged_df.select("customer_key", "nation_name", "row_action")) == [
        (1, "ALPHA", "kept"),
        (2, "BETA", "updated"),
        (4, None, "kept"),
        (5, "ALPHA", "inserted"),
    ]
    high_water_mark = namespace.table("dim_customers").properties()[
        customers.HIGH_WATER_MARK
    ]
    assert high_water_mark == "2025-01-01T00:00:00+00:00"
