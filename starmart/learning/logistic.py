"""Logistic regression fitted on the full training set and returned as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.storage.scratch import materialize, scratch_folder


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    regularization: float = 0.001,
) -> Column:
    """Fit a boolean label and return its probability as an expression over the feature columns.

    If either class is absent, no model is fitted and the result is the Laplace-smoothed positive
    rate. Features must not be null.
    """
    folder = scratch_folder(examples.sparkSession, "examples")
    try:
        training_df = examples.select(
            F.col(label).cast("double").alias("label"), *features
        )
        training_df = materialize(training_df, folder)
        row_count, positive_count = (
            count or 0
            for count in training_df.agg(F.count("*"), F.sum("label")).first()
        )
        if positive_count in (0, row_count):
            return F.lit((positive_count + 1) / (row_count + 2))
        estimator = LogisticRegression(regParam=regularization, maxIter=50)
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector(F.array(*features)))
        )
    finally:
        folder.discard()
    # The last digits depend on task completion order; round them for reproducibility.
    intercept, *coefficients = (
        round(float(c), 6) for c in (model.intercept, *model.coefficients)
    )
    terms = (
        F.col(name) * coefficient for name, coefficient in zip(features, coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
