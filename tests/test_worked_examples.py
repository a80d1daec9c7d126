"""Report tests on small datasets with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal
from math import sqrt

import pytest

from starmart.networks.accounts import firms_by_nation_quarter
from starmart.quality.consistency import reconcile_order_status, resent_offer_files
from starmart.reports import customers, daily, fulfillment, stock
from tests.comparison import as_tuples
from tests.sources import SAMPLE_TABLES, rows, write_sources

ORDER = "order_key customer_key order_date"
SALE_COLUMNS = "order_key extended_price discount_pct"


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, tables, **options):
        return job(spark, write_sources(tmp_path, **tables), **options)

    return run_report


def test_undelivered_line_lowers_fulfillment_rates(report):
    # Order 0 is perfect, 1-7 have an undelivered line, 8 is returned, 9 is late, 10 is not yet due.
    delivered = [
        (key, "2024-02-01", "2024-01-11", "R" if key == 8 else "A") for key in range(9)
    ]
    undelivered = [(key, "2024-02-01", None, "N") for key in range(1, 8)]
    late_or_not_due = [
        (9, "2024-01-10", "2024-01-11", "A"),
        (10, "2025-01-01", None, "N"),
    ]
    tables = {
        "orders": rows(ORDER, *((key, 1, "2024-01-01") for key in range(11))),
        "lineitem": rows(
            "order_key commit_date receipt_date return_flag",
            *delivered,
            *undelivered,
            *late_or_not_due,
        ),
    }
    result = report(fulfillment.order_fulfillment_by_quarter, tables)
    assert as_tuples(result) == [(None, date(2024, 1, 1), 11, 10, 3, 0.2, 0.1, 10.0)]


def test_reorder_point_with_report_date_in_later_year(report):
    tables = {
        "orders": rows(
            ORDER, (1, 1, "2025-03-01"), (2, 1, "2025-03-04"), (3, 1, "2025-02-28")
        ),
        "lineitem": rows(
            "order_key part_key quantity ship_date",
            *(
                (1, 7, 6, "2025-03-03"),
                (2, 7, 2, "2025-03-10"),
                (3, 7, 99, "2025-03-01"),
            ),
        ),
        "partsupp": rows("part_key available_quantity", (7, 15), (7, -4)),
    }
    result = report(
        fulfillment.part_reorder_points, tables, report_date=date(2025, 3, 4), days=4
    )
    # Demand (6, 0, 0, 2) has mean 2 and variance 6; lead times (2, 6) have mean 4 and variance 4.
    safety_stock = 1.6448536 * sqrt(4 * 6 + 2**2 * 4)
    assert as_tuples(result) == [
        pytest.approx((7, 2, 4, safety_stock, 8 + safety_stock, 15, True))
    ]


def test_report_dates_are_configurable(report):
    day = date(2026, 5, 5)
    tables = {
        "orders": rows(ORDER, (1, 1, "2026-05-04")),
        "lineitem": rows(
            "order_key part_key quantity ship_date", (1, 7, 3, "2026-05-05")
        ),
    }
    period = {"first_day": day - timedelta(days=1), "last_day": day}
    backlog = report(daily.open_order_backlog, tables, **period)
    assert [line_count for _, line_count, *_ in as_tuples(backlog)] == [1, 0]
    assert report(daily.rolling_active_customers, tables, **period).count() == 2
    assert (
        report(stock.stock_cover_by_part, tables, report_date=day)
        .first()
        .shipped_quantity
        == 3
    )
    assert (
        report(customers.customer_rfm_scores, tables, as_of=day).first().recency_days
        == 1
    )


def test_outlier_order_year_does_not_cause_false_churn(report):
    orders = (
        (1, 1, "2023-05-05"),
        (2, 1, "2024-05-05"),
        (3, 2, "2023-05-05"),
        (4, 3, "2042-05-05"),
    )
    sales = (1, 10, 0), (2, 15, 0), (3, 7, 0), (4, 1, 0)
    tables = {"orders": rows(ORDER, *orders), "lineitem": rows(SALE_COLUMNS, *sales)}
    assert as_tuples(report(customers.customer_revenue_movements, tables)) == [
        (2023, "new", 2, 0, 17, 17),
        (2024, "grew", 1, 10, 15, 5),
        (2024, "lost", 1, 7, 0, Decimal(-7)),
    ]


def test_detects_resent_file_when_original_file_name_is_reused(report):
    files = {("a", 1): "xy", ("a", 2): "z", ("b", 3): "yx", ("c", 4): "xyz"}
    records = [
        (name, f"2025-01-0{day}", line)
        for (name, day), text in files.items()
        for line in text
    ]
    result = report(
        resent_offer_files,
        {"offer_files": rows("file_name received_at raw_line", *records)},
    )
    assert as_tuples(result.drop("received_at")) == [("b", 2, "a")]


def test_reconciles_order_status_with_line_statuses(report):
    headers = (1, "F"), (2, "F"), (3, None), (4, "P"), (5, "O"), (6, "O")
    lines = (1, "F"), (2, "F"), (2, "O"), (3, "O"), (4, "F"), (4, "?"), (5, None)
    tables = {
        "orders": rows("order_key order_status", *headers),
        "lineitem": rows("order_key line_status", *lines),
    }
    result = report(reconcile_order_status, tables)
    assert as_tuples(result) == [
        (2, "F", 1, 1, "P"),
        (3, None, 0, 1, "O"),
        (4, "P", 1, 0, "F"),
    ]


def test_accounts_with_same_phone_resolve_to_one_firm(report):
    # The phone numbers are synthetic.
    accounts = (
        (1, 0, "20-555-010-1234"),
        (2, 0, "20 555 010 1234"),
        (3, 0, "20-555-010-9999"),
    )
    tables = {
        **SAMPLE_TABLES,
        "customer": rows("customer_key nation_key customer_phone", *accounts),
        "orders": rows(ORDER, *((key, key, "2024-02-02") for key in (1, 2, 3))),
    }
    result = report(firms_by_nation_quarter, tables)
    assert as_tuples(result.select("customer_count", "firm_count")) == [(3, 2)]
