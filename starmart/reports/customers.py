"""Customer reports: revenue rankings, RFM scores, cohort retention and revenue movements."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import DECIMAL_38_4, safe_divide, total, sum_or_zero
from starmart.functions.dates import order_quarter, order_year, quarter_number
from starmart.functions.frames import drop_null_rows
from starmart.models.extracts import EXTRACT_TIME
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import join_dimension, skew_safe_join, weighted_measure
from starmart.operators.ordered import top_n_per_group
from starmart.operators.quantiles import exact_percentiles
from starmart.reports.daily import LAST_DAY
from starmart.storage.namespace import Namespace
from starmart.storage.scratch import materialize


def rank_top_customers(
    orders: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank each nation's top customers by yearly net revenue, breaking ties by ascending key."""
    valid_orders = drop_null_rows(orders, "customer_key", "order_date", "net_revenue")
    yearly_totals = valid_orders.groupBy("customer_key", order_year()).agg(
        F.count_distinct("order_key").alias("order_count"),
        total("net_revenue").alias("net_revenue"),
    )
    enriched = join_dimension(yearly_totals, customers, "customer_key", "nation_name")
    enriched = enriched.withColumn(
        "net_revenue", weighted_measure("net_revenue").cast(DECIMAL_38_4)
    )
    market_keys = ["nation_name", "order_year"]
    market_totals = enriched.groupBy(*market_keys).agg(
        F.sum("net_revenue").alias("market_revenue")
    )
    top_customers = top_n_per_group(
        enriched,
        market_keys,
        [F.desc("net_revenue"), "customer_key"],
        limit,
        "revenue_rank",
    )
    return skew_safe_join(
        top_customers, market_totals, market_keys, match_nulls=True
    ).select(
        *market_keys,
        "revenue_rank",
        "customer_key",
        "order_count",
        "net_revenue",
        safe_divide("net_revenue", "market_revenue").alias("revenue_share"),
    )


def top_customers_by_nation(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """List the top ten customers per nation and year, with their revenue share."""
    star = StarSchema(spark, location, marts=marts)
    return rank_top_customers(star["fct_orders"], star["dim_customers"])


def compute_rfm_metrics(
    orders: DataFrame, as_of: date = EXTRACT_TIME.date()
) -> DataFrame:
    """Return recency, frequency and revenue for each customer with orders."""
    return (
        drop_null_rows(orders, "customer_key", "order_date")
        .groupBy("customer_key")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_key").alias("order_count"),
            sum_or_zero("net_revenue").alias("net_revenue"),
        )
    )


def compute_rfm_scores(
    orders: DataFrame, as_of: date = EXTRACT_TIME.date()
) -> DataFrame:
    """Score each metric as 1 + floor(5 * w / n), where w of the n customers rank strictly lower.

    A value has at least a fifth of the customers below it if and only if it exceeds the 20th
    nearest-rank percentile, and likewise for the other quintiles. Twelve exact cut points
    therefore replace three global rankings.
    """
    metrics = materialize(compute_rfm_metrics(orders, as_of))
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("net_revenue"),
    }
    wide_df = metrics.select(
        *(value.cast(DECIMAL_38_4).alias(name) for name, value in score_inputs.items())
    )
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    percentiles = exact_percentiles(
        wide_df.unpivot([], None, "score", "merit"), ["score"], "merit", quintiles
    )
    cut_points = {
        row.score: [row[quintile] for quintile in quintiles]
        for row in percentiles.collect()
    }

    def compute_score(name: str) -> Column:
        exceeded = (
            (score_inputs[name] > cut).cast("int") for cut in cut_points.get(name, [])
        )
        return sum(exceeded, F.lit(1))

    return metrics.withColumns({name: compute_score(name) for name in score_inputs})


def customer_rfm_scores(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    as_of: date = EXTRACT_TIME.date(),
) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and revenue."""
    return compute_rfm_scores(
        StarSchema(spark, location, marts=marts)["fct_orders"], as_of
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute quarterly retention and revenue for cohorts defined by first order quarter."""
    customer_quarters = (
        drop_null_rows(orders, "customer_key", "order_date")
        .groupBy("customer_key", order_quarter())
        .agg(F.sum("net_revenue").alias("net_revenue"))
        .withColumn(
            "cohort_quarter",
            F.min("order_quarter").over(Window.partitionBy("customer_key")),
        )
    )
    cohort_age = quarter_number("order_quarter") - quarter_number("cohort_quarter")
    cohorts = customer_quarters.groupBy(
        "cohort_quarter", cohort_age.alias("quarters_since")
    ).agg(
        F.count("*").alias("active_customers"),
        sum_or_zero("net_revenue").alias("net_revenue"),
    )
    cohort_window = Window.partitionBy("cohort_quarter").orderBy("quarters_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_quarter",
        "quarters_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "net_revenue",
        F.sum("net_revenue").over(cohort_window).alias("cumulative_revenue"),
    )


def customer_cohort_retention(
    spark: SparkSession, location: str, marts: Namespace | None = None
) -> DataFrame:
    """Report retention and revenue over time for each quarterly cohort of new customers."""
    return compute_cohort_retention(
        StarSchema(spark, location, marts=marts)["fct_orders"]
    )


def compute_revenue_movements(
    orders: DataFrame, last_year: int = LAST_DAY.year
) -> DataFrame:
    """Break down the year-over-year revenue change by customer movement type.

    A customer is ``new`` in its first year with orders, ``lost`` in an inactive year after an
    active one, and ``won_back`` after a gap. Otherwise it is ``grew``, ``shrank`` or ``steady``.
    Orders after ``last_year``, the last complete year, are excluded.
    """
    in_period = orders.where(F.col("order_date") <= date(last_year, 12, 31))
    customer_years = drop_null_rows(in_period, "customer_key").groupBy(
        "customer_key", order_year()
    )
    yearly_totals = customer_years.agg(sum_or_zero("net_revenue").alias("revenue"))
    customer_window = Window.partitionBy("customer_key").orderBy("order_year")
    year = F.col("order_year")
    revenue = F.col("revenue")
    zero = F.lit(0).cast(DECIMAL_38_4)
    year_over_year = yearly_totals.withColumns(
        {
            "years_since": year - F.lag(year).over(customer_window),
            "before": F.lag(revenue).over(customer_window),
            "stays": F.equal_null(F.lead(year).over(customer_window), year + 1),
        }
    )
    movement = (
        F.when(F.col("years_since").isNull(), "new")
        .when(F.col("years_since") > 1, "won_back")
        .when(revenue > F.col("before"), "grew")
        .when(revenue < F.col("before"), "shrank")
        .otherwise("steady")
    )
    prior_revenue = F.when(F.col("years_since") == 1, F.col("before")).otherwise(zero)

    def build_event(*values: Column) -> Column:
        names = ("order_year", "movement", "prior_revenue", "net_revenue")
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    churn_event = F.when(
        ~F.col("stays"), build_event(year + 1, F.lit("lost"), revenue, zero)
    )
    events = F.array_compact(
        F.array(build_event(year, movement, prior_revenue, revenue), churn_event)
    )
    grouped_events = year_over_year.select(F.inline(events)).groupBy(
        "order_year", "movement"
    )
    totals = grouped_events.agg(
        F.count("*").alias("customer_count"),
        total("prior_revenue").alias("prior_revenue"),
        total("net_revenue").alias("net_revenue"),
        total(F.col("net_revenue") - F.col("prior_revenue")).alias("revenue_change"),
    )
    # Drop the year after the data ends, in which every customer would appear to have churned.
    # The unpartitioned window is safe because its input has at most six rows per year.
    max_year = F.max(year).over(Window.partitionBy())
    return (
        totals.withColumn("beyond", max_year)
        .where(year < F.col("beyond"))
        .drop("beyond")
    )


def customer_revenue_movements(
    spark: SparkSession,
    location: str,
    marts: Namespace | None = None,
    last_year: int = LAST_DAY.year,
) -> DataFrame:
    """Attribute yearly revenue growth to new, growing, shrinking, lost and won-back customers."""
    return compute_revenue_movements(
        StarSchema(spark, location, marts=marts)["fct_orders"], last_year
    )
