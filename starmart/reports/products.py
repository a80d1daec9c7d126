"""Product revenue reports: brand deductions, price-volume bridge and ABC classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.amounts import (
    DECIMAL_38_2,
    DECIMAL_38_4,
    safe_divide,
    total,
    sum_or_zero,
    unit_price,
)
from starmart.functions.dates import order_year
from starmart.functions.frames import union_all, drop_null_rows
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import (
    COPIES,
    join_dimension,
    weighted_measure,
    with_copies,
)
from starmart.operators.ordered import OrderedGroups
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize


def compute_brand_deductions(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Aggregate list revenue, discounts and returns by brand and year."""
    returned_revenue = F.when(
        F.col("return_flag") == "R", weighted_measure("net_revenue")
    )
    part_totals = (
        drop_null_rows(with_copies(lines), "net_revenue")
        .groupBy("part_key", order_year())
        .agg(
            F.sum(COPIES).alias("lines"),
            F.sum(weighted_measure("extended_price")).alias("listed"),
            F.sum(weighted_measure("net_revenue")).alias("net"),
            F.sum(returned_revenue).alias("returned"),
        )
    )
    by_brand = join_dimension(part_totals, parts, "part_key", "brand").groupBy(
        "brand", "order_year"
    )
    list_revenue = total(weighted_measure("listed"), DECIMAL_38_2)
    net_revenue = total(weighted_measure("net"))
    totals = by_brand.agg(
        F.sum(weighted_measure("lines")).alias("line_count"),
        list_revenue.alias("list_revenue"),
        net_revenue.alias("net_revenue"),
        (list_revenue - net_revenue).cast(DECIMAL_38_4).alias("discount_amount"),
        sum_or_zero(weighted_measure("returned")).alias("returned_revenue"),
    )
    return totals.withColumns(
        {
            "discount_rate": safe_divide("discount_amount", "list_revenue"),
            "return_rate": safe_divide("returned_revenue", "net_revenue"),
        }
    )


def discounts_and_returns_by_brand(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report discount and return amounts and rates by brand and year."""
    star = StarSchema(spark, location, marts=marts)
    return compute_brand_deductions(
        star.weighted_lines("order_date"), star["dim_parts"]
    )


def compute_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each part's year-over-year revenue change into volume and price effects.

    The volume effect is the change in quantity at the prior year's unit price. The price effect is
    the residual, so the two always sum exactly to the revenue change.
    """
    valid_lines = drop_null_rows(lines, "part_key", "order_date", "net_revenue").where(
        "quantity > 0"
    )
    sum_exprs = (
        F.sum(weighted_measure(name)).alias(name)
        for name in ("quantity", "net_revenue")
    )
    yearly_totals = materialize(
        with_copies(valid_lines).groupBy("part_key", order_year()).agg(*sum_exprs)
    )
    min_year, max_year = yearly_totals.agg(
        F.min("order_year"), F.max("order_year")
    ).first()
    prior_year_totals = yearly_totals.selectExpr(
        "part_key",
        "order_year + 1 AS order_year",
        "quantity AS prior_quantity",
        "net_revenue AS prior_revenue",
    )
    year = F.col("order_year")
    year_over_year = (
        union_all([yearly_totals, prior_year_totals])
        .where((year > F.lit(min_year)) & (year <= F.lit(max_year)))
        .groupBy("part_key", "order_year")
        .agg(
            *(
                sum_or_zero(name, DECIMAL_38_2).alias(name)
                for name in ("prior_quantity", "quantity")
            ),
            *(
                sum_or_zero(name).alias(name)
                for name in ("prior_revenue", "net_revenue")
            ),
        )
    )
    quantity = F.col("quantity")
    prior_quantity = F.col("prior_quantity")
    movement = (
        F.when(prior_quantity == 0, "new")
        .when(quantity == 0, "lost")
        .otherwise("continuing")
    )
    revenue_change = F.col("net_revenue") - F.col("prior_revenue")
    change_at_prior_price = (quantity - prior_quantity) * unit_price(
        "prior_revenue", prior_quantity
    )
    volume_effect = (
        F.when(movement == "continuing", change_at_prior_price)
        .otherwise(revenue_change)
        .cast(DECIMAL_38_4)
    )
    return year_over_year.select(
        "part_key",
        "order_year",
        movement.alias("movement"),
        "prior_revenue",
        "net_revenue",
        volume_effect.alias("volume_effect"),
    ).withColumn(
        "price_effect", (revenue_change - F.col("volume_effect")).cast(DECIMAL_38_4)
    )


def price_volume_bridge(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report the volume and price effects behind each part's year-over-year revenue change."""
    return compute_revenue_bridge(
        StarSchema(spark, location, marts=marts).weighted_lines("order_date")
    )


def assign_abc_classes(
    priced_lines: DataFrame, parts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank parts with positive revenue and classify each by the share of higher-ranked parts."""
    part_rows = union_all(
        [priced_lines.select("part_key", "net_revenue"), parts.select("part_key")]
    )
    by_part = drop_null_rows(part_rows, "part_key").groupBy("part_key")
    part_revenue = by_part.agg(
        sum_or_zero("net_revenue").alias("net_revenue")
    ).withColumns({"parts": F.lit(1), "earned": F.greatest("net_revenue", F.lit(0))})
    ranking = OrderedGroups.of(part_revenue, [], [-F.col("net_revenue"), "part_key"])
    has_revenue = F.col("net_revenue") > 0
    preceding_revenue = F.col("earned_before")
    total_revenue = F.col("earned_total")

    def is_preceding_share_below(percent: int) -> Column:
        return preceding_revenue * 100 < total_revenue * percent

    abc_class = (
        F.when(~has_revenue, "none")
        .when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
    )
    return ranking.with_running_totals("parts", "earned").rows.select(
        "part_key",
        "net_revenue",
        F.when(has_revenue, F.col("parts_before") + 1).alias("revenue_rank"),
        F.when(
            has_revenue, safe_divide(preceding_revenue + F.col("earned"), total_revenue)
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def part_abc_classes(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Classify parts by cumulative revenue: A for the first 80%, B the next 15%, C the rest."""
    star = StarSchema(spark, location, marts=marts)
    return assign_abc_classes(star["int_lineitem_revenue"], star["dim_parts"])
