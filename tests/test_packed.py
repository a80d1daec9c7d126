import pytest

from starmart.operators.packed import PackedRows
from tests.comparison import as_tuples, assert_same_rows

BIT_WIDTHS = {"id": 32, "total": 32, "place": 6, "price": 14, "day": 15, "note": 8}

# Synthetic values inside and outside the range that each column's bit width can represent.
BOUNDARY_VALUES = {
    ("id", "bigint"): [0, -1, 2**32 - 2, 2**32 - 1, 2**63 - 1, -(2**63)],
    ("total", "decimal(38,6)"): [
        "0.000001",
        "4294.967294",
        "4294.967295",
        "9" * 32 + ".999999",
    ],
    ("place", "int"): [0, 62, 63, -(2**31)],
    ("price", "decimal(12,2)"): ["0", "-0.01", "163.82", "163.83", "9999999999.99"],
    ("day", "date"): ["1969-12-31", "1970-01-01", "2059-09-17", "2059-09-18"],
    ("note", "string"): ["text"],
}


@pytest.fixture(scope="module")
def edges(spark):
    df = spark.range(1).drop("id")
    for (name, data_type), values in BOUNDARY_VALUES.items():
        literals = ", ".join(f"'{value}'" for value in values)
        explode_expr = (
            f"explode(cast(array(NULL, {literals}) AS array<{data_type}>)) AS {name}"
        )
        df = df.selectExpr("*", explode_expr)
    return df


def test_pack_unpack_round_trip_is_lossless(edges):
    packed = PackedRows(edges, BIT_WIDTHS)
    assert_same_rows(
        packed.unpack(packed.rows.distinct()).select(*edges.columns), edges
    )


def test_in_range_values_and_nulls_pack_without_overflow(edges):
    in_range_df = edges.where(
        "id = 4294967294 AND total = 4294.967294 AND place = 62 AND price = 0"
    )
    packed = PackedRows(in_range_df.where("day IS NULL AND note = 'text'"), BIT_WIDTHS)
    assert as_tuples(packed.rows) == [(-1, 63 << 29 | 1 << 15, "text", None)]


def test_unmatched_rows_unpack_as_nulls(spark):
    packed = PackedRows(
        spark.range(1).selectExpr("id", "5 AS place"), BIT_WIDTHS, ["id"]
    )
    joined_df = spark.range(2).join(packed.rows, "id", "left")
    assert as_tuples(packed.unpack(joined_df)) == [(0, 5), (1, None)]
