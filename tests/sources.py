"""Input tables for the tests. All rows here are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import SOURCES, Source

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "decimal(12,2)": (pa.decimal128(12, 2), lambda value: Decimal(str(value))),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp": (
        pa.timestamp("us", "UTC"),
        lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc),
    ),
}


def rows(columns: str, *values: Sequence) -> list[dict]:
    """Convert tuples to dicts keyed by the given space-separated business column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def _table(
    source: Source, records: Sequence[dict], column_names: list[str]
) -> pa.Table:
    assert {name for record in records for name in record} <= set(source.staged_names)
    columns = []
    for field in source.fields:
        arrow_type, parse = _TYPES[field.kind]
        values = (record.get(field.staged) for record in records)
        columns.append(
            pa.array([None if v is None else parse(v) for v in values], arrow_type)
        )
    return pa.table(columns, column_names)


def staged(spark: SparkSession, source: Source, records: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the source's staging schema, filling omitted columns with nulls."""
    return spark.createDataFrame(_table(source, records, source.staged_names))


def write_file(path: Path, source: Source, records: Sequence[dict]) -> None:
    """Write records to a single Parquet file using the source's stored column names."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(source, records, source.stored_names), path)


def write_sources(folder: Path, **records: Sequence[dict]) -> str:
    """Write all source tables, empty if omitted; extract tables also get a `src_`-prefixed copy."""
    for name, source in SOURCES.items():
        for prefix in ("", "src_") if source.in_extract else ("",):
            write_file(
                folder / f"{prefix}{name}.parquet", source, records.get(name, [])
            )
    return str(folder)


_HOT_KEY_COLUMNS = {
    "src_orders": ["o_custkey"],
    "src_lineitem": ["l_orderkey", "l_partkey", "l_suppkey"],
    "src_partsupp": ["ps_partkey", "ps_suppkey"],
    "customer_feed": ["c_custkey"],
    "line_feed": ["l_orderkey"],
}
_LOG_COLUMNS = {"change_id", "op", "changed_at", "received_at"}
_NEVER_NULL = {
    "line_feed": _LOG_COLUMNS | {"l_orderkey", "l_linenumber"},
    "customer_feed": _LOG_COLUMNS | {"c_custkey"},
    "lineitem": {"l_orderkey"},
}
_UNCONSTRAINED = ("customer", "supplier", "part", "partsupp", "orders", "lineitem")


def write_skewed_dirty_copy(source_folder: Path, folder: Path) -> str:
    """Copy tables, assigning a third of the rows to a hot key and adding nulls and duplicates."""
    rng = random.Random(5)
    non_nullable = {**{f"src_{name}": set() for name in _UNCONSTRAINED}, **_NEVER_NULL}
    for path in sorted(source_folder.glob("*.parquet")):
        table = pq.read_table(path)
        if path.stem in non_nullable:
            records, key_column = table.to_pylist(), table.column_names[0]
            if key_column == "change_id":
                # Redeliveries must be exact duplicates, so re-create them after corrupting rows.
                records = list(
                    {record[key_column]: record for record in records}.values()
                )
            for column in _HOT_KEY_COLUMNS.get(path.stem, []):
                for record in rng.sample(records, len(records) // 3):
                    record[column] = records[0][column]
            for column in (
                name
                for name in table.column_names
                if name not in non_nullable[path.stem]
            ):
                for record in rng.sample(records, len(records) // 30 + 1):
                    record[column] = None
            n_duplicates = len(records) // 15 + 1
            if key_column != "change_id":
                pairs = zip(
                    rng.sample(records, n_duplicates), rng.sample(records, n_duplicates)
                )
                records += [
                    {**value_row, key_column: key_row[key_column]}
                    for key_row, value_row in pairs
                ]
            records += rng.sample(records, n_duplicates)
            table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(table, folder / path.name)
    return str(folder)


SAMPLE_TABLES = {
    "region": rows("region_key region_name", (0, "WEST")),
    "nation": rows(
        "nation_key nation_name region_key", (0, "ALPHA", 0), (1, "BETA", 9)
    ),
    "customer": rows("customer_key nation_key", (1, 0), (2, 0), (3, 1), (4, 7)),
    "supplier": rows("supplier_key nation_key", (1, 0), (2, 0), (3, 1)),
    "part": rows("part_key part_name brand part_type", (1, "bolt", "B1", "SMALL")),
    "partsupp": rows(
        "part_key supplier_key available_quantity supply_cost",
        (1, 1, 10, "1.00"),
        (1, 1, 5, "2.00"),
        (1, 2, 100, "2.00"),
        (1, 3, 7, "9.99"),
        (2, 8, 1, None),
    ),
    "orders": rows(
        "order_key customer_key order_date",
        (10, 1, "2023-01-01"),
        (11, 1, "2023-03-31"),
        (12, 2, "2023-02-28"),
        (13, 3, "2023-04-01"),
        (14, 4, "2024-12-31"),
        (15, 99, "2024-10-01"),
    ),
    "lineitem": rows(
        "order_key line_number part_key supplier_key quantity extended_price discount_pct tax_pct",
        (10, 1, 1, 1, 2, "100.00", "0.10", "0.05"),
        (10, 2, 1, 1, 1, "100.01", "0.07", "0.03"),
        (11, 1, 1, 1, 3, "50.00", "0.00", "0.00"),
        (14, 1, 1, 1, 1, "20.00", "1.00", "0.08"),
        (15, 1, 1, 1, 4, "10.00", "0.00", "0.08"),
        (15, 1, 1, 1, 1, "5.00", None, "0.08"),
        (77, 1, 1, 1, 1, "7.00", "0.00", "0.00"),
    ),
}
