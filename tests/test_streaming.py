"""Streaming fault tolerance tests: inject a crash after each commit, then restart the query."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starmart.sources.reader import SourceReader
from starmart.sources.schemas import LINE_FEED, LINEITEM, OFFER_FILES, ORDERS
from starmart.storage.table import Table
from starmart.streaming import facts, line_changes, price_alerts, sales_report
from starmart.streaming.batches import MicroBatch, Pace
from starmart.streaming.replay import split_by_key_hash, split_by_arrival_time, replay
from tests.comparison import as_tuples, run_sql_with_specifications, assert_same_rows
from tests.sources import SAMPLE_TABLES, rows, write_file, write_sources


@pytest.fixture
def replay_with_crashes(monkeypatch):
    """Replay input batches, crashing the stream right after each table's first commit per batch."""
    crashed_tables = set()
    original_amend = Table.amend

    def amend_and_crash(table, *args, **kwargs):
        stored = original_amend(table, *args, **kwargs)
        if table.catalog_name not in crashed_tables:
            crashed_tables.add(table.catalog_name)
            raise RuntimeError("crash staged by the test")
        return stored

    def restart_until_done(start_query, *input_dirs):
        crashed_tables.clear()
        while True:
            query = start_query(*input_dirs)
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                assert "crash staged by the test" in str(error)
            else:
                assert crashed_tables
                return query

    monkeypatch.setattr(Table, "amend", amend_and_crash)
    return lambda start_query, *inputs: replay(
        partial(restart_until_done, start_query), *inputs
    )


@pytest.fixture
def read(spark, odd_location):
    return SourceReader(spark, odd_location).read


def test_lines_are_appended_exactly_once(
    replay_with_crashes, read, odd_location, namespace
):
    start_query = partial(facts.start_line_fact, namespace, odd_location)
    replay_with_crashes(start_query, split_by_key_hash(read(LINEITEM), 3))
    stored = namespace.read(facts.LINE_FACT_TABLE)
    audit_columns = ("created_dttm", "updated_dttm")
    expected = run_sql_with_specifications(
        odd_location, "SELECT * FROM fct_order_line_items"
    ).drop(audit_columns)
    assert_same_rows(stored.drop(*audit_columns), expected)
    timestamps = as_tuples(stored.select(*audit_columns).distinct())
    assert len(timestamps) == 3 and all(
        created and created == updated for created, updated in timestamps
    )


def test_orders_are_processed_exactly_once(
    replay_with_crashes, read, odd_location, namespace
):
    orders = split_by_key_hash(read(ORDERS), 3)
    lines = split_by_key_hash(read(LINEITEM), 3)
    replay_with_crashes(partial(facts.start_order_fact, namespace), orders, lines)
    assert_same_rows(
        namespace.read(facts.ORDER_FACT_TABLE),
        run_sql_with_specifications(odd_location, "SELECT * FROM fct_orders"),
    )


def test_sales_report_aggregates_exactly_once(
    replay_with_crashes, read, odd_location, namespace
):
    start_query = partial(sales_report.start_sales_report, namespace, odd_location)
    replay_with_crashes(start_query, split_by_key_hash(read(LINEITEM), 2))
    expected = run_sql_with_specifications(
        odd_location, "SELECT * FROM stream_sales_by_nation_quarter"
    )
    assert_same_rows(namespace.read(sales_report.REPORT_TABLE), expected)


def test_line_states_handle_out_of_order_and_duplicate_events(
    replay_with_crashes, read, odd_location, namespace
):
    first, second = split_by_key_hash(read(LINE_FEED), 2)
    replay_with_crashes(
        partial(line_changes.start_line_states, namespace), [first, second, first]
    )
    expected = run_sql_with_specifications(
        odd_location, "SELECT * FROM stream_line_changes"
    )
    assert_same_rows(namespace.read(line_changes.LINE_STATES_TABLE), expected)


def test_hourly_counts_handle_out_of_order_and_duplicate_events(
    replay_with_crashes, read, odd_location, namespace
):
    early, late = split_by_arrival_time(read(LINE_FEED), 2)
    replay_with_crashes(
        partial(line_changes.start_change_windows, namespace), [late, early, late]
    )
    expected = run_sql_with_specifications(
        odd_location, "SELECT * FROM stream_change_windows"
    )
    assert_same_rows(namespace.read(line_changes.HOURLY_CHANGES_TABLE), expected)
    overdue = run_sql_with_specifications(
        odd_location,
        "SELECT DISTINCT change_id FROM line_feed WHERE received_at > changed_at + INTERVAL 1 DAY",
    )
    assert overdue.num_rows
    assert_same_rows(
        namespace.read(line_changes.OVERDUE_CHANGES_TABLE).select("change_id"), overdue
    )


def test_alerts_are_raised_exactly_once(
    replay_with_crashes, spark, namespace, tmp_path
):
    # The part-supplier pair's lowest offer is 1.00. A change of exactly 20% raises no alert,
    # and zero-cost quotes are ignored.
    costs = ["1.21", "1.21", "0", "2.00", "2.40", "oops", "1.91"]
    quotes = [
        (n, f"2025-01-0{n + 1}", f"1|1|1|{cost}|") for n, cost in enumerate(costs)
    ]
    quotes += [(8, "2025-01-01", "9|9|1|5|"), (9, "2025-01-09", "9|9|1|50|")]
    location = write_sources(
        tmp_path,
        **SAMPLE_TABLES,
        offer_files=rows("record_id received_at raw_line", *quotes),
    )
    batches = split_by_arrival_time(SourceReader(spark, location).read(OFFER_FILES), 2)
    replay_with_crashes(
        partial(price_alerts.start_price_alerts, namespace, location), batches
    )
    alerts = namespace.read(price_alerts.ALERTS_TABLE).selectExpr(
        "record_id", "string(previous_cost)"
    )
    assert as_tuples(alerts) == [(0, "1.00"), (3, "1.21"), (6, "2.40"), (9, "5.00")]


def test_lost_checkpoint_raises_to_prevent_data_loss(spark, namespace):
    table = namespace.table("t")
    table.replace(
        spark.range(1), properties=MicroBatch("lines", 5, spark.range(1)).stamp
    )
    assert [
        MicroBatch("lines", n, spark.range(1)).is_new_to(table) for n in (5, 6)
    ] == [False, True]
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        MicroBatch("lines", 0, spark.range(1)).is_new_to(table)


def test_running_stream_picks_up_new_files_and_orders(namespace, tmp_path):
    location = write_sources(tmp_path / "sources")
    input_dir = tmp_path / "inbox"
    write_file(input_dir / "first.parquet", LINEITEM, rows("order_key", (1,)))
    query = facts.start_line_fact(
        namespace, location, str(input_dir), Pace(every="0 seconds")
    )
    try:
        query.processAllAvailable()
        write_sources(
            tmp_path / "sources", orders=rows("order_key customer_key", (2, 7))
        )
        write_file(tmp_path / "second.parquet", LINEITEM, rows("order_key", (2,)))
        (tmp_path / "second.parquet").rename(input_dir / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    stored = namespace.read(facts.LINE_FACT_TABLE).select("order_key", "customer_key")
    assert as_tuples(stored) == [(1, None), (2, 7)]
