"""Exact decimal arithmetic for money and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums preserve the scale of their inputs: 2 for quantities and prices, 4 for a product of
# two such values (net revenue, cost) and 6 for a product of three (gross revenue).
DECIMAL_38_2 = "decimal(38,2)"
DECIMAL_38_4 = "decimal(38,4)"
DECIMAL_38_6 = "decimal(38,6)"


def total(amount: Column | str, data_type: str = DECIMAL_38_4) -> Column:
    """Return the exact sum of non-null values, or null if there are none."""
    return F.sum(amount).cast(data_type)


def sum_or_zero(amount: Column | str, data_type: str = DECIMAL_38_4) -> Column:
    """Return the exact sum of non-null values, or 0 if there are none."""
    return coalesce_zero(F.sum(amount), data_type)


def coalesce_zero(amount: Column | str, data_type: str = "bigint") -> Column:
    """Replace null with 0 and cast to ``data_type``."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if an operand is null or the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def unit_price(amount: Column | str, quantity: Column | str) -> Column:
    """Divide an amount by a positive quantity, rounding half away from zero to two decimals.

    Spark rounds high-precision decimal division to scale 6, and rounding that again would turn
    0.0049996 into 0.01. Computing whole cents using the remainder avoids this double rounding.
    """
    amount = _to_column(amount)
    quantity = _to_column(quantity)
    dividend = F.abs(amount) * 200 + quantity
    divisor = quantity * 2
    cents = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        "decimal(28,0)"
    )
    return (F.when(amount < 0, -cents).otherwise(cents) / 100).cast("decimal(28,2)")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
