"""Predict, at order time, the probability that a line item arrives after its commit date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.frames import drop_null_rows
from starmart.learning import DEFAULT_CUTOFF
from starmart.learning.logistic import fit_logistic_regression
from starmart.models.star_schema import StarSchema
from starmart.operators.joins import join_parent, skew_safe_join
from starmart.storage.scratch import materialize, scratch_folder

_FACTORS = ("supplier_key", "ship_mode", "order_priority")

# Smoothing prior: each category gets this many pseudo-observations at the global mean.
_PRIOR_DELIVERIES = 3


def score_late_delivery_risk(
    lines: DataFrame, orders: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Score staged line items ordered on or after ``cutoff``, training on those received earlier.

    Supplier, ship mode and priority are target-encoded as the deviation of their mean log lead time
    from the global mean. A logistic regression combines these with the committed lead time.
    Training rows use leave-one-out encoding to avoid target leakage for rare suppliers.
    """
    joined = join_parent(lines, orders, "order_key", "inner")
    labeled = drop_null_rows(joined, "order_date", "commit_date").select(
        "order_key",
        "line_number",
        "order_date",
        "receipt_date",
        *_FACTORS,
        (F.col("receipt_date") > F.col("commit_date")).alias("is_late"),
        _log_days_until("commit_date").alias("allowed"),
    )
    delivered = labeled.where(
        (F.col("order_date") < cutoff) & (F.col("receipt_date") < cutoff)
    )
    log_lead_time = _log_days_until("receipt_date")
    folder = scratch_folder(lines.sparkSession, "history")
    training_df = materialize(
        delivered.select(*_FACTORS, "is_late", "allowed", log_lead_time.alias("took")),
        folder,
    )
    residual = F.col("took") - (training_df.agg(F.avg("took")).first()[0] or 0.0)
    aggregates = F.sum(residual).alias("excess"), F.count("*").alias("n")
    factor_stats = {
        factor: materialize(training_df.groupBy(factor).agg(*aggregates))
        for factor in _FACTORS
    }

    def target_encode(
        df: DataFrame, excluded_residual: Column, excluded_count: int
    ) -> DataFrame:
        smoothed_mean = (F.col("excess") - excluded_residual) / (
            F.col("n") - excluded_count + _PRIOR_DELIVERIES
        )
        for factor, stats in factor_stats.items():
            df = skew_safe_join(df, stats, factor)
            df = df.withColumn(
                f"{factor}_slowness", F.coalesce(smoothed_mean, F.lit(0.0))
            )
            df = df.drop("excess", "n")
        return df

    features = ["allowed", *(f"{factor}_slowness" for factor in _FACTORS)]
    probability = fit_logistic_regression(
        target_encode(training_df, residual, 1), features, "is_late"
    )
    folder.discard()
    scoring_df = target_encode(
        labeled.where(F.col("order_date") >= cutoff), F.lit(0.0), 0
    )
    return scoring_df.select(
        "order_key",
        "line_number",
        "supplier_key",
        "is_late",
        probability.alias("late_probability"),
    )


def _log_days_until(date_col: str) -> Column:
    return F.log(F.greatest(F.datediff(date_col, "order_date"), F.lit(1)))


def predict_late_delivery(
    spark: SparkSession, location: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the late delivery probability and actual outcome of each new line item."""
    star = StarSchema(spark, location)
    return score_late_delivery_risk(
        star["stg_tpch_lineitems"], star["stg_tpch_orders"], cutoff
    )
