"""Predict churn: the probability that a customer places no order in the coming year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import drop_null_rows
from starmart.learning import DEFAULT_CUTOFF
from starmart.learning.logistic import fit_logistic_regression
from starmart.models.star_schema import StarSchema
from starmart.storage.scratch import materialize

_FEATURES = {
    "silence": "log1p(silent_days)",
    "frequency": "log1p(prior_orders)",
    "recent_frequency": "log1p(orders_last_year)",
    "tenure": "log1p(tenure_days)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "missed_orders": "log1p(silent_days * prior_orders / (tenure_days - silent_days + 180))",
}


def score_churn_risk(
    orders: DataFrame, cutoff: date = DEFAULT_CUTOFF, training_years: int = 3
) -> DataFrame:
    """Return the churn probability and actual label of customers who ordered before ``cutoff``.

    The model is trained on customer snapshots from the same date in earlier years, whose
    twelve-month outcomes were already known at the cutoff.
    """
    snapshots = materialize(_build_yearly_snapshots(orders, cutoff, training_years))
    features_df = snapshots.withColumns(
        {name: F.expr(expression) for name, expression in _FEATURES.items()}
    )
    training_df = features_df.where(F.col("as_of") < cutoff)
    probability = fit_logistic_regression(training_df, list(_FEATURES), "churned")
    return features_df.where(F.col("as_of") == cutoff).select(
        "customer_key",
        "prior_orders",
        "last_order_date",
        "churned",
        probability.alias("churn_probability"),
    )


def _build_yearly_snapshots(
    orders: DataFrame, cutoff: date, lookback_years: int
) -> DataFrame:
    """Build a snapshot of each customer as of the cutoff and the same date in earlier years."""
    snapshot_dates = F.array(
        *(
            F.add_months(F.lit(cutoff), -12 * years_ago)
            for years_ago in range(lookback_years + 1)
        )
    )
    exploded = drop_null_rows(orders, "customer_key", "order_date").withColumn(
        "as_of", F.explode(snapshot_dates)
    )
    order_date = F.col("order_date")
    as_of = F.col("as_of")
    is_prior = order_date < as_of
    snapshots = exploded.groupBy("customer_key", "as_of").agg(
        F.count_distinct(F.when(is_prior, F.col("order_key"))).alias("prior_orders"),
        F.count_if(is_prior & (order_date >= F.add_months(as_of, -12))).alias(
            "orders_last_year"
        ),
        F.max(F.when(is_prior, order_date)).alias("last_order_date"),
        F.datediff(as_of, F.min(order_date)).alias("tenure_days"),
        (~F.bool_or(~is_prior & (order_date < F.add_months(as_of, 12)))).alias(
            "churned"
        ),
    )
    existing_customers = drop_null_rows(snapshots, "last_order_date")
    return existing_customers.withColumn(
        "silent_days", F.datediff(as_of, "last_order_date")
    )


def predict_customer_churn(
    spark: SparkSession,
    location: str,
    cutoff: date = DEFAULT_CUTOFF,
    training_years: int = 3,
) -> DataFrame:
    """Predict which customers will not order for a year, using only the order headers."""
    return score_churn_risk(
        StarSchema(spark, location)["stg_tpch_orders"], cutoff, training_years
    )
