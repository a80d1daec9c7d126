import random
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart import StarSchema
from starmart.sources import schemas
from starmart.sources.csv_export import read_export, write_export
from starmart.sources.dev_sample import is_sampled, sample_sources_for_dev
from starmart.sources.payloads import Crew, explode_people
from starmart.sources.price_lists import load_records, parse_records
from starmart.sources.reader import MissingColumnError, read_source
from tests.comparison import as_tuples, run_sql_with_specifications, assert_same_rows
from tests.sources import rows, staged


def test_read_source_casts_columns_to_declared_schema(spread_spark, tmp_path):
    prices = [1.005, -2.675, float("nan"), float("inf"), 1e10, 9999999999.994, None]
    just_after_midnight = datetime(2024, 3, 1, 0, 30, tzinfo=timezone.utc)
    orders = [
        {
            "O_ORDERKEY": key,
            "o_custkey": "7",
            "o_orderstatus": "F",
            "o_totalprice": price,
            "o_orderdate": just_after_midnight,
            "o_orderpriority": " x ",
            "undeclared": 1,
        }
        for key, price in enumerate(prices)
    ]
    pq.write_table(pa.Table.from_pylist(orders), tmp_path / "orders.parquet")
    conformed = read_source(spread_spark, str(tmp_path), "orders")
    assert conformed.dtypes == [
        (field.stored, field.kind) for field in schemas.ORDERS.fields
    ]
    expected_prices = [
        Decimal("1.01"),
        Decimal("-2.68"),
        None,
        None,
        None,
        Decimal("9999999999.99"),
        None,
    ]
    assert as_tuples(conformed) == [
        (key, 7, "F", price, date(2024, 3, 1), " x ", None, None, None)
        for key, price in enumerate(expected_prices)
    ]


def test_missing_required_column_error_includes_column_name(spark, tmp_path):
    pq.write_table(pa.table({"r_regionkey": [1]}), tmp_path / "src_region.parquet")
    with pytest.raises(MissingColumnError, match="r_name$"):
        read_source(spark, str(tmp_path), "src_region")


# Synthetic price list lines, most of them intentionally malformed.
PRICE_LINE_CASES = {
    " 007 |8| 9 | 1.5 | kept ": ("loaded", 7, 8, 9, Decimal("1.50"), " kept "),
    f"{'9' * 18}|0|{'9' * 9}|{'9' * 10}|": (
        "loaded",
        10**18 - 1,
        0,
        10**9 - 1,
        10**10 - 1,
        None,
    ),
    "1|2|3|4|two\nlines": ("loaded", 1, 2, 3, 4, "two\nlines"),
    None: "blank",
    "   ": "blank",
    "\t": "bad_shape",
    "ps_partkey|anything": "header",
    "PS_PARTKEY|b|c|d|e": "bad_value",
    "1|2|3|4": "bad_shape",
    "1|2|3|4|5|": "bad_shape",
    "||||": "bad_value",
    f"{'1' * 19}|2|3|4|": "bad_value",
    "1|2|3|4\n|": "bad_value",
    "1|2|3|4.|": "bad_value",
    "1|2|3|4.123|": "bad_value",
    "1|2|3|4,5|": "bad_value",
    "1|2|3|1e2|": "bad_value",
    "1|2|-3|4|": "bad_value",
    "1|٢|3|4|": "bad_value",
}


@pytest.fixture
def price_records(spark):
    return staged(
        spark,
        schemas.OFFER_FILES,
        rows("record_id raw_line", *enumerate(PRICE_LINE_CASES)),
    )


def test_price_list_statuses(price_records):
    parsed = parse_records(price_records).select(
        "raw_line", "status", *schemas.PARTSUPP.staged_names
    )
    assert {row[0]: row[1:] for row in as_tuples(parsed)} == {
        line: (expected, *[None] * 5) if isinstance(expected, str) else expected
        for line, expected in PRICE_LINE_CASES.items()
    }


def test_reload_appends_only_new_records(price_records, namespace):
    load_records(price_records.where("record_id % 2 = 0"), namespace)
    quotes, quarantine = load_records(price_records, namespace)
    assert (quotes.count(), quarantine.count()) == (3, len(PRICE_LINE_CASES) - 3)
    assert {"file_name", "raw_line", "status"} <= set(quarantine.columns)


# Synthetic response bodies. Each intentionally invalid one must trigger the fallback.
VALID_BODY = '{"number": 1, "people": [{"name": "x", "craft": "A"}]}'
INVALID_BODIES = [
    None,
    "",
    "null",
    "<html>",
    VALID_BODY[:-1],
    VALID_BODY + " trailing",
    VALID_BODY + "]",
    VALID_BODY + VALID_BODY,
    f"{VALID_BODY},{VALID_BODY}",
    f"[{VALID_BODY}]",
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace("number", "Number"),
    VALID_BODY.replace('"x"', '"raw\nbreak"'),
    '{"number": 1}',
    '{"people": []}',
    *(
        VALID_BODY.replace("1", number)
        for number in ('"1"', "1.0", "01", "true", "null", "2147483648")
    ),
    *(
        VALID_BODY.replace('"x"', name)
        for name in ("5", "false", "[]", '{"first": "x"}')
    ),
    *(
        f'{{"number": 1, "people": {people}}}'
        for people in (
            "null",
            "{}",
            '""',
            '"x"',
            "[null]",
            "[1]",
            '[""]',
            "[[]]",
            "[{}, 2]",
        )
    ),
]


def test_invalid_responses_are_fully_replaced_by_fallback(spark):
    responses = [(200, body) for body in INVALID_BODIES] + [
        (400, VALID_BODY),
        (None, VALID_BODY),
    ]
    records = rows(
        "fetch_id http_status body",
        *((n, *response) for n, response in enumerate(responses)),
    )
    people = explode_people(
        staged(spark, schemas.CREW_PAYLOADS, records), Crew(9, (("n", "c"),)), "Hi"
    )
    message = "n is currently in space flying on the c! Hi"
    assert as_tuples(people) == [
        (n, 1, 9, "n", "c", message, True) for n in range(len(responses))
    ]


def test_valid_response_values_are_preserved(spark):
    people_json = '[{"name": " Zo\\u00eb ", "craft": "A", "age": 3}, {"name": null, "craft": "7"}, {}]'
    records = rows(
        "fetch_id http_status body",
        (1, 399, f'\n {{"people": {people_json}, "extra": [1], "number": -5}} '),
        (2, 200, '{"number": 0, "people": []}'),
    )
    message = " Zoë  is currently in space flying on the A! Hello! :)"
    assert as_tuples(explode_people(staged(spark, schemas.CREW_PAYLOADS, records))) == [
        (1, 1, -5, " Zoë ", "A", message, False),
        (1, 2, -5, None, "7", None, False),
        (1, 3, -5, None, None, None, False),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic comments: all short strings of CSV special characters, plus other edge cases.
    special_chars = '",\\\n\r \t#\0a﻿'
    comments = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    rng = random.Random(6)
    comments += [
        "".join(rng.choices(special_chars + "é😀| ", k=30)) for _ in range(300)
    ]
    comments += [None, "NULL", "null", "\\N", "x" * 2_000_000]
    order_dates = [None, "2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    records = rows(
        "order_key order_status total_price order_date order_comment",
        *(
            (n or None, text, "-0.50", order_dates[n % 5], text)
            for n, text in enumerate(comments)
        ),
    )
    orders = staged(spark, schemas.ORDERS, [*records, {}, {}])
    write_export(orders, str(tmp_path))
    expected = orders.selectExpr("*", "year(order_date) AS order_year")
    assert_same_rows(read_export(spark, str(tmp_path)), expected)


def test_export_overwrites_previous_export(spark, tmp_path):
    old, new = (
        rows("order_key order_date", order) for order in [(1, "2020-01-01"), (2, None)]
    )
    write_export(staged(spark, schemas.ORDERS, old), str(tmp_path))
    export_dir = write_export(staged(spark, schemas.ORDERS, new), str(tmp_path))
    assert as_tuples(read_export(spark, str(tmp_path)).select("order_key")) == [(2,)]
    (file,) = Path(export_dir.removeprefix("file:")).glob("order_year=undated/*.csv")
    assert file.read_text().splitlines() == [
        ",".join(schemas.ORDERS.staged_names),
        "2,,,,,,,,",
    ]


def test_dev_sample_includes_all_rows_for_sampled_customers(
    spark, odd_location, namespace
):
    sample_counts = sample_sources_for_dev(
        spark, odd_location, namespace, fraction=0.5, seed=3
    )
    sampled_keys = tuple(row[0] for row in as_tuples(sample_counts))
    customer_orders_sql = (
        "SELECT o_orderkey FROM src_orders WHERE o_custkey = c_custkey"
    )
    expected_counts_sql = f"""
        SELECT c_custkey AS customer_key, count(*) AS customer_rows,
               (SELECT count(*) FROM ({customer_orders_sql})) AS order_rows,
               (SELECT count(*) FROM src_lineitem WHERE l_orderkey IN ({customer_orders_sql})) AS line_rows
        FROM src_customer WHERE c_custkey IN {sampled_keys} GROUP BY c_custkey"""
    assert_same_rows(
        sample_counts, run_sql_with_specifications(odd_location, expected_counts_sql)
    )
    expected_lines_sql = f"""
        SELECT * FROM stg_tpch_lineitems
        WHERE order_key IN (SELECT o_orderkey FROM src_orders WHERE o_custkey IN {sampled_keys})"""
    sample = StarSchema(spark, f"catalog:{namespace.schema}")
    assert_same_rows(
        sample["stg_tpch_lineitems"],
        run_sql_with_specifications(odd_location, expected_lines_sql),
    )
    assert_same_rows(
        sample["dim_suppliers"],
        run_sql_with_specifications(odd_location, "SELECT * FROM dim_suppliers"),
    )


def test_sampling_is_uniform_and_depends_on_seed(spark):
    keys = spark.range(100_000)
    sampled = keys.where(is_sampled("id", 0.1, 1))
    decile_counts = sampled.groupBy((keys.id / 10_000).cast("int")).count()
    assert all(880 <= count <= 1120 for _, count in decile_counts.collect())
    assert 880 <= sampled.where(is_sampled("id", 0.1, 2)).count() <= 1120
