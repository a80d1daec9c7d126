"""Test thresholds, ties and date boundaries, which realistic data rarely hits exactly."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.networks.accounts import duplicate_customer_groups
from starmart.networks.suppliers import greedy_max_coverage, supplier_influence_rank
from starmart.quality import consistency
from starmart.quality.freshness import feed_freshness
from starmart.quality.quarantine import CLEAN_TABLE, quarantine_bad_lines
from starmart.quality.reconcile import price_outlier_lines, reconcile_order_totals
from starmart.reports import customers, daily, products, stock
from starmart.sources.schemas import PARTSUPP
from tests.comparison import as_tuples
from tests.sources import SAMPLE_TABLES, rows, staged, write_sources


@pytest.fixture
def run(spread_spark, tmp_path):
    def run_job(job, columns, **tables):
        return as_tuples(
            job(spread_spark, write_sources(tmp_path, **tables)).select(columns.split())
        )

    return run_job


def make_undiscounted_lines(columns, *values):
    return [
        {"discount_pct": 0, "tax_pct": 0, **line} for line in rows(columns, *values)
    ]


def test_abc_classes_end_exactly_at_cumulative_share_thresholds(run):
    revenues = [(1, 80), (3, 5), (2, 5), (4, 5), (5, 5), (6, -9), (7, 0)]
    lines = make_undiscounted_lines("part_key extended_price", *revenues)
    classes = run(
        products.part_abc_classes, "part_key revenue_rank abc_class", lineitem=lines
    )
    ranked = [(key, key, abc_class) for key, abc_class in enumerate("ABBBC", start=1)]
    assert classes == [*ranked, (6, None, "none"), (7, None, "none")]


def test_tied_customers_get_equal_rfm_scores(run):
    days = ["2024-01-01", "2024-06-01", "2024-06-01", "2024-06-01", "2025-01-02"]
    orders = rows(
        "order_key customer_key order_date",
        *((n, n, day) for n, day in enumerate(days)),
    )
    scores = run(
        customers.customer_rfm_scores,
        "recency_days recency_score revenue_score",
        orders=orders,
    )
    assert scores == [(-1, 5, 1), *[(214, 2, 1)] * 3, (366, 1, 1)]


def test_backlog_includes_order_date_and_excludes_ship_date(run):
    orders = rows(
        "order_key order_date", (1, "2018-05-05"), (2, "2019-01-02"), (3, None)
    )
    lines = rows(
        "order_key ship_date",
        (1, "2019-01-02"),
        (1, "2019-01-03"),
        (2, "2019-01-02"),
        (3, None),
    )
    columns = "backlog_date open_lines open_orders"
    backlog = run(daily.open_order_backlog, columns, orders=orders, lineitem=lines)
    assert [counts for _, *counts in backlog] == [[2, 1], [1, 1], *[[0, 0]] * 2190]


def test_active_customer_window_is_exactly_ninety_days(run):
    orders = rows(
        "customer_key order_date",
        (1, "2018-10-04"),
        (2, "2018-10-03"),
        (None, "2024-12-31"),
    )
    active = run(
        daily.rolling_active_customers, "window_end active_customers", orders=orders
    )
    assert active == [(date(2019, 1, 1), 1), (date(2024, 12, 31), 0)]


def test_allocates_stock_by_earliest_commit_date_with_nulls_last(run):
    demand = rows(
        "order_key commit_date quantity",
        (1, None, 1),
        (2, "2024-02-02", 4),
        (3, "2024-01-01", 2.5),
    )
    join_keys = {"part_key": 1, "supplier_key": 1}
    lines = [{**line, **join_keys, "line_status": "O"} for line in demand]
    inventory = [
        {**join_keys, "available_quantity": quantity} for quantity in (2, 2, -9)
    ]
    job = stock.allocate_stock_to_open_lines
    columns = "order_key allocated_quantity short_quantity"
    assert run(job, columns, lineitem=lines, partsupp=inventory) == [
        (1, 0, 1),
        (2, 1.5, 2.5),
        (3, 2.5, 0),
    ]


def test_price_outlier_thresholds_are_exclusive(run):
    prices = ["0.99", "1.00", "3.00", "3.01", "9.00", "9.01"]
    lines = rows(
        "part_key quantity extended_price", *((1, 1, price) for price in prices)
    )
    outliers = run(price_outlier_lines, "unit_price median_price", lineitem=lines)
    assert outliers == [(Decimal("0.99"), 3), (Decimal("9.01"), 3)]


def test_order_reconciliation_has_one_cent_tolerance(run):
    order_totals = ["9.98", "9.99", "10.01", "10.02", None, "10"]
    orders = rows("order_key total_price", *enumerate(order_totals))
    lines = make_undiscounted_lines(
        "order_key extended_price", *((key, 10) for key in range(5))
    )
    findings = run(
        reconcile_order_totals, "order_key finding", orders=orders, lineitem=lines
    )
    assert findings == [
        (0, "under_billed"),
        (3, "over_billed"),
        (4, "no_amount"),
        (5, "no_lines"),
    ]


def test_change_is_late_only_after_one_hour_and_lag_is_rounded_down(run):
    changes = rows(
        "change_id changed_at received_at",
        (1, "2025-01-01T00:00:00.5", "2025-01-01T00:00:00"),
        (2, "2025-01-02T00:00:00", "2025-01-02T01:00:00"),
        (3, "2025-01-03T00:00:00", "2025-01-03T01:00:00.000001"),
    )
    daily_metrics = run(
        feed_freshness,
        "max_lag_seconds late_changes redelivered_rows",
        line_feed=changes * 2,
    )
    assert daily_metrics == [(-1, 0, 1), (3600, 0, 1), (3600, 1, 1)]


def test_groups_accounts_transitively_by_phone_or_name_and_address_ignoring_placeholders(
    run,
):
    # Company names and phone numbers are synthetic.
    accounts = rows(
        "customer_key customer_name customer_address customer_phone",
        (5, "Élan Ltd", "1 Quay", "0-0"),
        (4, "éLANltd", " 1quay", "(12) 3"),
        (3, None, None, "123"),
        (2, "élanltd1", "quay", "00"),
        (1, " ", "1 Quay", "n/a"),
    )
    groups = run(
        duplicate_customer_groups,
        "customer_key group_key group_size",
        customer=accounts,
    )
    assert groups == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3)]


def test_greedy_coverage_selects_suppliers_by_marginal_gain(spark):
    catalogs = [(supplier, part, 1) for supplier in (3, 2, 1) for part in range(20)] + [
        (9, 99, 1)
    ]
    inventory = staged(
        spark, PARTSUPP, rows("supplier_key part_key available_quantity", *catalogs)
    )
    assert as_tuples(greedy_max_coverage(inventory, limit=3)) == [
        (1, 1, 20, 20, 20 / 21),
        (2, 9, 1, 21, 1.0),
    ]


def test_customer_and_supplier_with_same_key_are_distinct_nodes(run):
    orders = rows("order_key customer_key", (1, 7))
    lines = rows("order_key supplier_key", (1, 7))
    scores = run(supplier_influence_rank, "score", orders=orders, lineitem=lines)
    assert scores == [(pytest.approx(0.5),)]


def test_revenue_movements_track_acquisition_churn_and_reactivation(run):
    revenue_by_year = {2019: 10, 2020: 10, 2021: 4, 2023: 1}
    orders = rows(
        "order_key customer_key order_date",
        *((y, 1, f"{y}-01-01") for y in revenue_by_year),
    )
    lines = make_undiscounted_lines(
        "order_key extended_price", *revenue_by_year.items()
    )
    job = customers.customer_revenue_movements
    columns = "order_year movement revenue_change"
    assert run(job, columns, orders=orders, lineitem=lines) == [
        (2019, "new", 10),
        (2020, "steady", 0),
        (2021, "shrank", -6),
        (2022, "lost", -4),
        (2023, "won_back", 1),
    ]


def test_reports_every_mismatch_type_between_extract_and_change_log(run):
    accounts = rows("customer_key nation_key", (1, 0), (2, 0), (3, 0), (4, 0))
    changes = rows(
        "change_id op changed_at customer_key nation_key",
        (1, "I", "2024-01-01", 1, 0),
        (2, "D", "2025-01-01", 1, None),
        (3, "U", "2024-01-01", 2, None),
        (4, "D", "2024-01-01", 3, None),
        (5, "I", "2024-01-01", 5, 0),
    )
    job = consistency.reconcile_customer_extract
    columns = "customer_key finding differing_columns"
    assert run(job, columns, customer=accounts, customer_feed=changes) == [
        (2, "differs", "nation_key"),
        (3, "closed_in_log", None),
        (4, "not_in_log", None),
        (5, "not_in_extract", None),
    ]


def test_quarantine_accounts_for_all_lines_and_is_idempotent(
    spark, shop_location, namespace
):
    quarantine_bad_lines(spark, shop_location, namespace)
    quarantined = quarantine_bad_lines(spark, shop_location, namespace).select(
        "order_key", "reasons"
    )
    assert as_tuples(quarantined) == [
        (15, "bad_key"),
        (15, "bad_key,bad_rate"),
        (77, "no_order"),
    ]
    assert namespace.read(CLEAN_TABLE).count() == len(SAMPLE_TABLES["lineitem"]) - 3
