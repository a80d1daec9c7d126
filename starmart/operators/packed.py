"""Lossless bit packing to reduce row size in large shuffles."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

_WORD_BITS = 64


@dataclass(frozen=True)
class _BitField:
    """A column encoded as its value in its smallest unit plus 1; 0 means null or out of range."""

    name: str
    kind: DataType
    bits: int

    @property
    def code(self) -> str:
        return f"_code_{self.name}"

    @property
    def code_sql(self) -> str:
        units_sql = self.name
        if isinstance(self.kind, DateType):
            units_sql = f"unix_date({units_sql})"
        elif isinstance(self.kind, DecimalType):
            units_sql = f"{units_sql} * {10**self.kind.scale}"
        min_sql = self._from_units("0")
        max_sql = self._from_units(str((1 << self.bits) - 2))
        return f"if({self.name} >= {min_sql} AND {self.name} <= {max_sql}, bigint({units_sql}) + 1, 0)"

    def value_sql(self, word_col: str, offset: int, fallback_sql: str) -> str:
        encoded_sql = (
            f"(shiftrightunsigned({word_col}, {offset}) & {(1 << self.bits) - 1}L)"
        )
        decoded_sql = f"cast({self._from_units(f'({encoded_sql} - 1)')} AS {self.kind.simpleString()})"
        return f"if({encoded_sql} = 0, {fallback_sql}, {decoded_sql})"

    def _from_units(self, units_sql: str) -> str:
        if isinstance(self.kind, DateType):
            return f"date_from_unix_date(int({units_sql}))"
        if isinstance(self.kind, DecimalType):
            return f"({units_sql} * 1e-{self.kind.scale}BD)"
        return units_sql


class PackedRows:
    """Rows whose integer, date and decimal columns are bit-packed into a few 64-bit columns.

    A shuffle uses several bytes per column, however small the values are. ``bit_widths`` gives the
    number of bits needed for each column's typical values. It affects only row size: negative or
    oversized values are stored unchanged in an overflow struct that is otherwise null. Packed rows
    are equal if and only if the original rows are. ``exclude_cols``, such as join keys, stay unpacked.
    """

    def __init__(
        self,
        rows: DataFrame,
        bit_widths: Mapping[str, int],
        exclude_cols: Collection[str] = (),
    ):
        self._slots = [
            _BitField(field.name, field.dataType, bit_widths[field.name])
            for field in rows.schema
            if field.name in bit_widths
            and field.name not in exclude_cols
            and isinstance(field.dataType, IntegralType | DateType | DecimalType)
        ]
        self._words = {
            f"_packed_{word[0][0].name}": word
            for word in _assign_word_offsets(self._slots)
        }
        self._rest = f"{min(self._words, default='')}_rest"
        self.rows = self._pack(rows) if self._slots else rows

    def unpack(self, rows: DataFrame) -> DataFrame:
        """Unpack a DataFrame derived from ``self.rows``, placing the restored columns last."""
        decode_exprs = [
            f"{field.value_sql(word_col, offset, f'{self._rest}.{field.name}')} AS {field.name}"
            for word_col, word in self._words.items()
            for field, offset in word
        ]
        return rows.selectExpr("*", *decode_exprs).drop(*self._words, self._rest)

    def _pack(self, rows: DataFrame) -> DataFrame:
        # Encode each column once to keep the generated method small enough for the JVM to compile.
        encoded_df = rows.selectExpr(
            "*", *(f"{field.code_sql} AS {field.code}" for field in self._slots)
        )
        word_exprs = [
            " | ".join(f"shiftleft({field.code}, {offset})" for field, offset in word)
            + f" AS {word_col}"
            for word_col, word in self._words.items()
        ]
        has_overflow = " OR ".join(
            f"({field.code} = 0 AND {field.name} IS NOT NULL)" for field in self._slots
        )
        overflow_fields = ", ".join(
            f"if({field.code} = 0, {field.name}, NULL) AS {field.name}"
            for field in self._slots
        )
        packed_df = encoded_df.selectExpr(
            *word_exprs,
            "*",
            f"if({has_overflow}, struct({overflow_fields}), NULL) AS {self._rest}",
        )
        return packed_df.drop(
            *(name for field in self._slots for name in (field.name, field.code))
        )


def _assign_word_offsets(
    fields: Collection[_BitField],
) -> Iterator[list[tuple[_BitField, int]]]:
    """Yield each word's (field, bit offset) pairs, using first-fit decreasing bin packing."""
    remaining = sorted(fields, key=lambda field: -field.bits)
    while remaining:
        word, used_bits = [], 0
        for field in list(remaining):
            if not word or used_bits + field.bits <= _WORD_BITS:
                word.append((field, used_bits))
                used_bits += field.bits
                remaining.remove(field)
        yield word
