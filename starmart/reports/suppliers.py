"""Supplier reports: best offers, scorecards, margins and potential sourcing savings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import DECIMAL_38_4, safe_divide, total, sum_or_zero
from starmart.functions.dates import order_quarter
from starmart.functions.frames import drop_null_rows
from starmart.models.offers import (
    OFFER_KEY,
    filter_deliverable_offers,
    get_min_unit_costs,
)
from starmart.models.revenue import STANDARD_RULE
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import (
    COPIES,
    join_dimension,
    skew_safe_join,
    weighted_measure,
    with_copies,
)
from starmart.operators.ordered import top_n_per_group
from starmart.sources.schemas import AMOUNT
from starmart.storage.namespace import Namespace


def select_best_regional_offers(enriched_offers: DataFrame) -> DataFrame:
    """Select the cheapest offer per part and region; break ties by most stock, then supplier."""
    market_key = ["part_key", "region_name"]
    valid_offers = drop_null_rows(
        filter_deliverable_offers(enriched_offers), *market_key, "supplier_key"
    )
    supplier_offers = valid_offers.groupBy(*market_key, "supplier_key").agg(
        F.min(
            F.struct("supply_cost", (-F.col("available_quantity")).alias("less"))
        ).alias("offer")
    )
    supplier_counts = supplier_offers.groupBy(*market_key).agg(
        F.count("*").alias("supplier_count")
    )

    def get_value_at_rank(rank: int, value: Column) -> Column:
        return F.max(F.when(F.col("place") == rank, value))

    top_offers = top_n_per_group(
        supplier_offers, market_key, ["offer", "supplier_key"], 2, "place"
    )
    best_offers = top_offers.groupBy(*market_key).agg(
        get_value_at_rank(1, F.col("supplier_key")).alias("supplier_key"),
        get_value_at_rank(1, F.col("offer.supply_cost")).alias("supply_cost"),
        get_value_at_rank(1, -F.col("offer.less")).alias("available_quantity"),
        get_value_at_rank(2, F.col("offer.supply_cost")).alias("runner_up_cost"),
    )
    premium = F.col("supply_cost") - F.min("supply_cost").over(
        Window.partitionBy("part_key")
    )
    return best_offers.join(supplier_counts, market_key).select(
        *market_key,
        "supplier_key",
        "supply_cost",
        "available_quantity",
        "supplier_count",
        "runner_up_cost",
        premium.cast(AMOUNT).alias("premium"),
    )


def best_offer_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Report each part's best offer per region and its premium over the cheapest region."""
    return select_best_regional_offers(StarSchema(spark, location).enriched_offers())


def build_scorecards(
    suppliers: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Enrich each supplier dimension row with metrics aggregated from its staged line items."""

    def weighted_mean(value: Column) -> Column:
        weight = F.when(value.isNotNull(), F.col(COPIES))
        return safe_divide(F.sum(value.cast("bigint") * weight), F.sum(weight))

    enriched_lines = join_dimension(
        lines, orders, "order_key", "customer_key", "order_date"
    )
    metrics = enriched_lines.groupBy("supplier_key").agg(
        F.sum(COPIES).alias("line_count"),
        F.count_distinct("customer_key").alias("customer_count"),
        total(weighted_measure(STANDARD_RULE.net_sql)).alias("net_revenue"),
        weighted_mean(F.col("receipt_date") <= F.col("commit_date")).alias(
            "on_time_rate"
        ),
        weighted_mean(F.datediff("ship_date", "order_date")).alias("avg_lead_days"),
        weighted_mean(F.col("return_flag").eqNullSafe("R")).alias("return_rate"),
    )
    supplier_attrs = suppliers.select("supplier_key", "supplier_name", "nation_name")
    return skew_safe_join(supplier_attrs, metrics, "supplier_key").fillna(
        {"line_count": 0, "customer_count": 0}
    )


def supplier_scorecard(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report each supplier's revenue, customer count, on-time rate, lead time and return rate."""
    star = StarSchema(spark, location, marts=marts)
    return build_scorecards(
        star["dim_suppliers"], star["stg_tpch_lineitems"], star["stg_tpch_orders"]
    )


def compute_nation_margins(
    lines: DataFrame, offers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute margins by supplier nation and quarter at each supplier's lowest cost per part."""
    valid_lines = drop_null_rows(with_copies(lines), "net_revenue", "quantity")
    lines_with_cost = skew_safe_join(valid_lines, get_min_unit_costs(offers), OFFER_KEY)
    has_cost = F.col("unit_cost").isNotNull()
    measures = {
        "costed_revenue": F.when(has_cost, F.col("net_revenue")),
        "uncosted_revenue": F.when(~has_cost, F.col("net_revenue")),
        "total_cost": F.col("quantity") * F.col("unit_cost"),
    }
    by_supplier_quarter = lines_with_cost.withColumns(measures).groupBy(
        "supplier_key", order_quarter()
    )
    supplier_totals = by_supplier_quarter.agg(
        *(F.sum(weighted_measure(name)).alias(name) for name in measures)
    )
    totals = (
        join_dimension(supplier_totals, suppliers, "supplier_key", "nation_name")
        .groupBy("nation_name", "order_quarter")
        .agg(*(sum_or_zero(weighted_measure(name)).alias(name) for name in measures))
    )
    margin = (F.col("costed_revenue") - F.col("total_cost")).cast(DECIMAL_38_4)
    return totals.withColumns(
        {"margin": margin, "margin_rate": safe_divide(margin, "costed_revenue")}
    )


def margin_by_supplier_nation(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report margin by supplier nation and quarter, along with revenue that has no known cost."""
    star = StarSchema(spark, location, marts=marts)
    return compute_nation_margins(
        star.weighted_lines("order_date"),
        star["stg_tpch_partsupps"],
        star["dim_suppliers"],
    )


def compute_potential_savings(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare actual cost per supplier with the cost at each part's lowest offer overall."""
    unit_costs = get_min_unit_costs(offers)
    min_costs = unit_costs.groupBy("part_key").agg(F.min("unit_cost").alias("lowest"))
    quantities = (
        lines.where("quantity > 0")
        .groupBy(*OFFER_KEY)
        .agg(F.sum("quantity").alias("units"))
    )
    joined = skew_safe_join(
        quantities.join(unit_costs, list(OFFER_KEY)), min_costs, "part_key"
    )
    totals = joined.groupBy("supplier_key").agg(
        F.count("*").alias("part_count"),
        F.count_if(F.col("unit_cost") > F.col("lowest")).alias("dearer_parts"),
        total(F.col("units") * F.col("unit_cost")).alias("actual_cost"),
        total(F.col("units") * F.col("lowest")).alias("best_cost"),
    )
    return totals.withColumn(
        "saving", (F.col("actual_cost") - F.col("best_cost")).cast(DECIMAL_38_4)
    )


def sourcing_savings(spark: SparkSession, location: str) -> DataFrame:
    """Report potential savings per supplier from sourcing every part at its lowest offered cost."""
    star = StarSchema(spark, location)
    return compute_potential_savings(
        star["stg_tpch_lineitems"], star["stg_tpch_partsupps"]
    )
