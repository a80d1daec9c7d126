"""Evaluate the ML models on held-out data against simple baselines and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart import StarSchema
from starmart.learning import (
    anomalies,
    churn,
    forecast,
    late_delivery,
    recommendations,
    segments,
)
from starmart.learning.logistic import fit_logistic_regression
from tests.comparison import as_tuples, run_sql_with_specifications

TRAINING_PERIOD_FILTER = "order_date < '2024-01-01'"


@pytest.fixture(scope="module")
def star(spark, sample_location):
    return StarSchema(spark, sample_location)


def to_pandas(df):
    return pd.DataFrame(as_tuples(df), columns=df.columns)


def assert_prediction_quality(labels, probabilities, min_auc):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = probabilities.rank()[labels].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= min_auc
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_forecast_beats_mean_baseline_without_leakage(star, sample_location):
    report_df = star["mart_sales_by_nation_quarter"]
    forecast_pdf = to_pandas(forecast.forecast_revenue(report_df))
    actuals_query = """
        SELECT nation_name, order_quarter, coalesce(net_revenue, 0)
        FROM mart_sales_by_nation_quarter
        WHERE nation_name IS NOT NULL AND order_quarter IS NOT NULL"""
    revenue = {
        (nation, quarter): value
        for nation, quarter, value in as_tuples(
            run_sql_with_specifications(sample_location, actuals_query)
        )
    }
    history = pd.Series(
        {key: float(value) for key, value in revenue.items() if key[1].year < 2024}
    )
    baseline = history.unstack(fill_value=0).mean(axis=1)
    forecast_keys = [
        (nation, date(2024, month, 1))
        for nation in baseline.index
        for month in (1, 4, 7, 10)
    ]
    assert [row[:3] for row in forecast_pdf.itertuples(False)] == [
        (*k, revenue.get(k, 0)) for k in forecast_keys
    ]
    actual = forecast_pdf.actual_revenue.astype(float)
    baseline_error = (forecast_pdf.nation_name.map(baseline) - actual).abs().sum()
    assert (forecast_pdf.forecast_revenue - actual).abs().sum() <= 0.9 * baseline_error
    history_only_pdf = to_pandas(
        forecast.forecast_revenue(report_df.where("order_quarter < '2024-01-01'"))
    )
    assert (
        history_only_pdf.forecast_revenue.tolist()
        == forecast_pdf.forecast_revenue.tolist()
    )


def test_predicts_late_deliveries_without_leakage(star, sample_location):
    lines_df = star["stg_tpch_lineitems"]
    orders_df = star["stg_tpch_orders"]
    scored_pdf = to_pandas(late_delivery.score_late_delivery_risk(lines_df, orders_df))
    holdout_query = """
        SELECT l_orderkey, l_linenumber, l_suppkey, l_receiptdate > l_commitdate
        FROM src_lineitem JOIN src_orders ON o_orderkey = l_orderkey
        WHERE o_orderdate >= '2024-01-01' AND l_commitdate IS NOT NULL"""
    assert (
        len(scored_pdf)
        == run_sql_with_specifications(sample_location, holdout_query).num_rows
    )
    assert scored_pdf.late_probability.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna(subset="is_late")
    assert_prediction_quality(labeled_pdf.is_late, labeled_pdf.late_probability, 0.75)
    masked_receipt_date = F.expr("if(receipt_date < '2024-01-01', receipt_date, NULL)")
    history_only_pdf = to_pandas(
        late_delivery.score_late_delivery_risk(
            lines_df.withColumn("receipt_date", masked_receipt_date), orders_df
        )
    )
    assert np.allclose(
        sorted(history_only_pdf.late_probability),
        sorted(scored_pdf.late_probability),
        rtol=1e-9,
    )


def test_predicts_churn_without_leakage(star, sample_location):
    orders_df = star["stg_tpch_orders"]
    risk_df = churn.score_churn_risk(orders_df)
    expected_query = f"""
        SELECT customer_key, count(DISTINCT order_key) FILTER ({TRAINING_PERIOD_FILTER}),
               max(order_date) FILTER ({TRAINING_PERIOD_FILTER}) AS latest, NOT bool_or(year(order_date) = 2024)
        FROM fct_orders WHERE customer_key IS NOT NULL GROUP BY ALL HAVING latest IS NOT NULL"""
    assert as_tuples(risk_df.drop("churn_probability")) == as_tuples(
        run_sql_with_specifications(sample_location, expected_query)
    )
    scored_pdf = to_pandas(risk_df)
    assert_prediction_quality(scored_pdf.churned, scored_pdf.churn_probability, 0.8)
    history_only_pdf = to_pandas(
        churn.score_churn_risk(orders_df.where(TRAINING_PERIOD_FILTER))
    )
    assert np.allclose(
        history_only_pdf.churn_probability, scored_pdf.churn_probability, rtol=1e-9
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(star):
    customers_pdf = to_pandas(segments.assign_behavioral_segments(star["fct_orders"]))
    log_features = np.log1p(
        customers_pdf[["recency_days", "order_count", "net_revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.cluster_id).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(customers_pdf)), customers_pdf.cluster_id
    ]
    assert assigned_sq_distances.sum() <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def get_purchases_by_customer(location, period_filter):
    query = f"""
        SELECT customer_key, list(DISTINCT part_key) FROM fct_order_line_items
        WHERE customer_key IS NOT NULL AND part_key IS NOT NULL AND {period_filter} GROUP BY ALL"""
    return {
        customer: set(parts)
        for customer, parts in as_tuples(run_sql_with_specifications(location, query))
    }


def get_validated_recommendations(spark, location):
    """Return recommendations by customer, asserting they are complete, unpurchased and ranked."""
    history = get_purchases_by_customer(location, TRAINING_PERIOD_FILTER)
    catalog = set().union(*history.values())
    recs_by_customer = dict(
        iter(
            to_pandas(recommendations.recommend_parts(spark, location)).groupby(
                "customer_key"
            )
        )
    )
    assert recs_by_customer.keys() == {
        customer for customer, purchased in history.items() if purchased != catalog
    }
    for customer, recs_pdf in recs_by_customer.items():
        candidates = catalog - history[customer]
        assert recs_pdf.rec_rank.tolist() == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert recs_pdf.part_key.is_unique and set(recs_pdf.part_key) <= candidates
        assert (
            recs_pdf.score.is_monotonic_decreasing and np.isfinite(recs_pdf.score).all()
        )
    return {
        customer: set(recs_pdf.part_key)
        for customer, recs_pdf in recs_by_customer.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sample_location):
    history = get_purchases_by_customer(sample_location, TRAINING_PERIOD_FILTER)
    holdout = get_purchases_by_customer(
        sample_location, f"NOT {TRAINING_PERIOD_FILTER}"
    )
    buyer_counts = pd.Series(
        [part for purchased in history.values() for part in purchased]
    ).value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda part: (-buyer_counts[part], part)
    )
    baseline = {
        c: {*[p for p in best_sellers if p not in purchased][:10]}
        for c, purchased in history.items()
    }

    def count_hits(recs_by_customer):
        return sum(
            len(parts & holdout.get(customer, set()))
            for customer, parts in recs_by_customer.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, sample_location)
    ) > 1.5 * count_hits(baseline)


def test_recommends_all_remaining_parts_when_few_are_unpurchased(spark, odd_location):
    assert get_validated_recommendations(spark, odd_location)


def test_flags_missing_day_duplicate_load_and_revenue_spike(star):
    # Scale the sample up 20x and inject synthetic faults on three high-volume days.
    missing_date = date(2024, 11, 12)
    duplicate_date = date(2024, 11, 19)
    spike_date = date(2024, 11, 26)
    order_date = F.col("order_date")
    jitter = (F.xxhash64("order_key", "copy") % 3 * 7).cast("int")
    replicated_df = star["fct_orders"].withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20)))
    )
    orders_df = replicated_df.withColumn("order_date", order_date + jitter).where(
        F.year(order_date).between(2019, 2024)
    )
    revenue = F.col("net_revenue") * F.when(order_date == spike_date, 10).otherwise(1)
    corrupted_df = orders_df.where(order_date != missing_date).union(
        orders_df.where(order_date == duplicate_date)
    )
    scored_pdf = to_pandas(
        anomalies.score_sales_anomalies(
            corrupted_df.withColumn("net_revenue", revenue), star["dim_customers"]
        )
    )
    overall_findings = (
        scored_pdf[scored_pdf.scope == "all"].set_index("order_date").finding
    )
    assert overall_findings[[missing_date, duplicate_date, spike_date]].tolist() == [
        "missing_orders",
        "order_spike",
        "revenue_spike",
    ]


def test_anomaly_false_positive_rate_is_low(spark, sample_location):
    scored_pdf = to_pandas(anomalies.detect_revenue_anomalies(spark, sample_location))
    assert scored_pdf.is_anomaly.mean() < 0.005
    assert scored_pdf.expected_orders.sum() == pytest.approx(
        scored_pdf.order_count.sum(), rel=0.05
    )


def test_flags_outlier_date_without_extending_calendar(star):
    orders_df = star["fct_orders"]
    outlier_df = (
        orders_df.orderBy("order_key")
        .limit(1)
        .withColumn("order_date", F.lit(date(1924, 5, 5)))
    )
    scored_pdf = to_pandas(
        anomalies.score_sales_anomalies(
            orders_df.union(outlier_df), star["dim_customers"]
        )
    )
    out_of_range_pdf = scored_pdf[scored_pdf.order_date < date(2019, 1, 1)]
    assert out_of_range_pdf.finding.tolist() == ["stray_date", "stray_date"]
    assert scored_pdf.is_anomaly.mean() < 0.005


def test_flags_trailing_outage_but_no_outlier_dates_under_rapid_growth(spark, star):
    # Volume triples every year, and data for the last twelve days of 2024 is missing.
    orders_df = spark.range(2180).selectExpr(
        "date_add(DATE '2019-01-01', int(id)) AS order_date",
        "explode(sequence(1, int(pow(3, id / 365)))) AS order_key",
        "-1L AS customer_key",
        "100.0 AS net_revenue",
    )
    scored_df = anomalies.score_sales_anomalies(
        orders_df, star["dim_customers"], through=date(2024, 12, 31)
    )
    flagged_df = scored_df.where("scope = 'all' AND is_anomaly").select(
        "order_date", "finding"
    )
    assert as_tuples(flagged_df) == [
        (date(2024, 12, day), "missing_orders") for day in range(20, 32)
    ]


def test_forecast_is_robust_to_outlier_date(star):
    report_df = star["mart_sales_by_nation_quarter"].where("nation_name IS NOT NULL")
    first_row_df = report_df.orderBy("nation_name", "order_quarter").limit(1)
    corrupted_df = report_df.union(
        first_row_df.withColumn("order_quarter", F.lit(date(1924, 1, 1)))
    )
    baseline, perturbed = (
        to_pandas(forecast.forecast_revenue(df)).forecast_revenue
        for df in (report_df, corrupted_df)
    )
    assert perturbed.sum() == pytest.approx(baseline.sum(), rel=0.03)


def test_logistic_regression_handles_small_scale_features(spark):
    training_df = spark.range(200).selectExpr(
        "id % 2 = 0 AS is_even", "id % 2 / 1000 AS tiny"
    )
    probability = fit_logistic_regression(training_df, ["tiny"], "is_even")
    assert training_df.where((probability > 0.9) != F.col("is_even")).isEmpty()
