"""The revenue calculation shared by all models, reports and streams."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import AMOUNT

# Proposed discount cap, applied by default in trial builds and backfills.
PROPOSED_MAX_DISCOUNT = Decimal("0.08")


@dataclass(frozen=True)
class RevenueRule:
    """Defines a line's net revenue (price after discount) and gross revenue (net plus tax).

    Both are exact, and null if any operand is null. Rates are fractions and are used as stored,
    except that discounts are capped at ``max_discount`` if it is set.
    """

    max_discount: Decimal | None = None

    def __post_init__(self):
        if self.max_discount is not None and self.max_discount * 100 % 1:
            raise ValueError(
                f"Discounts have two decimal places, unlike {self.max_discount}"
            )

    @property
    def net_sql(self) -> str:
        """Net revenue as a SQL expression over a staged line."""
        discount = "discount_pct"
        if self.max_discount is not None:
            cap = f"cast({self.max_discount:f} AS {AMOUNT})"
            discount = f"if(discount_pct > {cap}, {cap}, discount_pct)"
        return f"(extended_price * (1 - {discount}))"

    @property
    def gross_sql(self) -> str:
        """Gross revenue as a SQL expression over a staged line."""
        return f"({self.net_sql} * (1 + tax_pct))"

    def net(self) -> Column:
        """Return the net revenue of a staged line as a column expression."""
        return F.expr(self.net_sql)

    def priced(self, lines: DataFrame) -> DataFrame:
        """Add or replace the net and gross revenue columns, keeping all other columns."""
        revenue_columns = {
            "net_revenue": self.net(),
            "gross_revenue": F.expr(self.gross_sql),
        }
        return lines.withColumns(revenue_columns)


STANDARD_RULE = RevenueRule()
