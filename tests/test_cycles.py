"""Namespace lifecycle tests: releases from dirty extracts, reloads, audits and catalog comments."""

from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.functions.dates import midnight_utc
from starmart.incremental import (
    customers,
    cycle,
    line_fact,
    offers,
    order_fact,
    sales_report,
)
from starmart.models.definitions import MODELS, TABLES
from starmart.models.releases import get_released_versions
from starmart.plans.documentation import publish_catalog, store_catalog
from starmart.plans.screening import split_by_key_validity, screen_and_release
from starmart.quality.declared import get_source_key
from starmart.sources.schemas import EXTRACT_SOURCES, REGION
from tests.comparison import as_tuples, run_sql_with_specifications, assert_same_rows
from tests.sources import SAMPLE_TABLES, rows, staged, write_sources

DAILY_JOBS = (
    line_fact.merge_line_changes,
    order_fact.incremental_fct_orders,
    sales_report.incremental_sales_report,
    customers.upsert_dim_customers,
    offers.upsert_offers,
)
LINE_CHANGE_COLUMNS = "change_id op changed_at received_at order_key line_number extended_price discount_pct"


def create_derived_location(location, folder, **queries):
    """Mirror `location` in `folder`, replacing the tables in `queries` with their SQL results."""
    for path in Path(location).glob("*.parquet"):
        if path.stem in queries:
            pq.write_table(
                run_sql_with_specifications(location, queries[path.stem]),
                folder / path.name,
            )
        else:
            (folder / path.name).symlink_to(path)
    return str(folder)


def build_applied_feed_queries(start_date):
    def build_merge_query(table, feed, merge_key):
        return f"""
            WITH last AS (
                SELECT * FROM {feed} WHERE changed_at >= TIMESTAMPTZ '{start_date}'
                QUALIFY row_number() OVER (
                    PARTITION BY {merge_key} ORDER BY changed_at DESC, change_id DESC) = 1)
            SELECT * FROM {table} ANTI JOIN last USING ({merge_key}) UNION ALL
            SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM last WHERE op != 'D'"""

    offer_feed_sql = """(
        SELECT record_id AS change_id, 'U' AS op, received_at AS changed_at, received_at,
               part_key AS ps_partkey, supplier_key AS ps_suppkey, available_quantity, supply_cost,
               partsupp_comment
        FROM load_offer_files JOIN offer_files USING (record_id) WHERE status = 'loaded')"""
    return {
        "src_lineitem": build_merge_query(
            "src_lineitem", "line_feed", "l_orderkey, l_linenumber"
        ),
        "src_customer": build_merge_query("src_customer", "customer_feed", "c_custkey"),
        "src_partsupp": build_merge_query(
            "src_partsupp", offer_feed_sql, "ps_partkey, ps_suppkey"
        ),
    }


def test_each_load_cycle_matches_full_rebuild_from_updated_sources(
    spark, odd_location, tmp_path_factory
):
    totals_df = cycle.reload_and_catch_up(spark, odd_location)
    for cycle_number, start_date in enumerate(("2025-01-01", "2025-01-15"), start=1):
        folder = tmp_path_factory.mktemp("changed")
        updated_location = create_derived_location(
            odd_location, folder, **build_applied_feed_queries(start_date)
        )
        actual_df = totals_df.where(f"cycle = {cycle_number}").drop("cycle")
        assert_same_rows(
            actual_df,
            run_sql_with_specifications(updated_location, "SELECT * FROM run_marts"),
        )


def test_backfill_preserves_merged_changes(spark, namespace, tmp_path):
    changes = rows(
        LINE_CHANGE_COLUMNS,
        (1, "D", "2025-01-05", "2025-01-05", 10, 2, None, None),
        (2, "U", "2025-01-05", "2025-01-05", 11, 1, "200", "0.5"),
    )
    location = write_sources(tmp_path, **SAMPLE_TABLES, line_feed=changes)
    line_fact.merge_line_changes(spark, location, namespace)
    line_fact.backfill_line_fact(spark, location, namespace)
    backfilled_df = namespace.table(line_fact.LINE_FACT).read_between(
        date(2023, 1, 1), date(2023, 12, 31)
    )
    assert as_tuples(backfilled_df.select("order_key", "net_revenue")) == [
        (10, 92),
        (11, 184),
    ]
    assert len(backfilled_df.inputFiles()) == 1


def test_key_validation_assigns_reason_to_each_quarantined_row(spread_spark):
    region_rows = (
        (1, "a"),
        (2, None),
        (2, None),
        (2, None),
        (3, "x"),
        (3, "x"),
        (3, "x "),
        (None, "n"),
    )
    regions_df = staged(
        spread_spark, REGION, rows("region_key region_name", *region_rows)
    )
    valid_df, quarantined_df = split_by_key_validity(
        regions_df.drop("region_comment"), ["region_key"]
    )
    assert as_tuples(valid_df) == [(1, "a"), (2, None)]
    reasons = [(key, reason) for key, _, reason in as_tuples(quarantined_df)]
    assert reasons == [(None, "null_key"), *[(2, "copy")] * 2, *[(3, "conflict")] * 3]


def test_dirty_extract_is_cleaned_and_released_with_current_timestamp(
    spark, odd_location, namespace, tmp_path
):
    def build_valid_rows_query(source):
        key_columns = get_source_key(source)
        return f"""
            SELECT * FROM (SELECT DISTINCT * FROM src_{source.name})
            WHERE {" + ".join(key_columns)} IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY {", ".join(key_columns)}) = 1"""

    valid_rows_queries = {
        f"src_{source.name}": build_valid_rows_query(source)
        for source in EXTRACT_SOURCES
    }
    clean_location = create_derived_location(
        odd_location, tmp_path, **valid_rows_queries
    )
    source_queries = (
        f"SELECT '{name}', count(*), (SELECT count(*) FROM '{odd_location}/{name}.parquet')"
        f" - count(*), NULL FROM {name}"
        for name in valid_rows_queries
    )
    marts_query = """
        SELECT model AS table_name, row_count, NULL AS quarantined_rows, control_total
        FROM run_marts"""
    started_at = datetime.now(timezone.utc)
    actual_df = screen_and_release(spark, odd_location, namespace)
    assert_same_rows(
        actual_df,
        run_sql_with_specifications(
            clean_location, " UNION ALL ".join([marts_query, *source_queries])
        ),
    )
    assert get_released_versions(namespace).keys() == set(TABLES)
    [(created_at,)] = as_tuples(
        namespace.read(line_fact.LINE_FACT).select("created_dttm").distinct()
    )
    assert started_at <= created_at <= datetime.now(timezone.utc)


def test_catalog_descriptions_persist_after_rebuild_and_merge(
    spark, shop_location, namespace
):
    catalog_df = publish_catalog(spark, shop_location, namespace)
    entries = {row[:2]: row[2:] for row in as_tuples(catalog_df)}
    assert len(entries) == 179 and {model for model, _ in entries} == MODELS.keys()
    assert all(
        " " in description for entry in entries.values() for description in entry[-2:]
    )
    assert entries["fct_orders", "order_key"][:-2] == (
        *(1, "bigint", "table", len(SAMPLE_TABLES["orders"])),
        *("fct_order_line_items,stg_tpch_orders", "not_null,unique"),
    )
    assert entries["stg_tpch_parts", "retail_price"][:-2] == (
        *(8, "decimal(12,2)", "view", 1),
        *("src_part", None),
    )
    cycle.run_load_cycle(namespace, shop_location, midnight_utc(2025, 1, 1))
    assert_same_rows(store_catalog(namespace), catalog_df)
