"""Order failure prediction: the probability that an order is cancelled or returned rather than delivered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, log

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import zero_if_null
from tillbook.learning.probability import (
    fit_logistic_regression,
    evaluate_probabilities,
)
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sales import filter_orders_with_customer
from tillbook.session import materialize

FINAL_STATUSES = ("DELIVERED", "CANCELLED", "RETURNED")

# Smoothing pseudo-count, in orders, that shrinks each group's failure rate towards the prior rate.
_PRIOR_ORDERS = 6


def predict_failures(
    orders: DataFrame, customers: DataFrame, cutoff: date, until: date
) -> DataFrame:
    """Return ``order_id, failed, failure_probability, region_failure_rate`` for orders with a final status placed in
    ``[cutoff, until)``.

    The features are smoothed failure rates by region, customer type and customer. To avoid target leakage, the rates
    and the model use only orders before the cutoff, and each training order is excluded from its own customer's rate.
    """
    finalized_orders = materialize(
        orders.filter(
            col("status").isin(*FINAL_STATUSES)
            & (col("order_date") < timestamp_ntz_literal(until))
        )
        .select(
            *("order_id", "customer_id", "region_code"),
            (col("status") != "DELIVERED").alias("failed"),
            (col("order_date") < timestamp_ntz_literal(cutoff)).alias("in_training"),
        )
        .distinct()
        .join(customers.select("customer_id", "customer_type"), "customer_id", "left")
    )
    train_df = finalized_orders.filter("in_training")
    order_count, failure_count = train_df.agg(count("*"), count_if("failed")).first()
    overall_rate = lit((failure_count + 1) / (order_count + 2))

    enriched_df = finalized_orders.join(
        _aggregate_failure_counts(filter_orders_with_customer(train_df), "customer_id"),
        "customer_id",
        "left",
    )
    for group_key in ("region_code", "customer_type"):
        enriched_df = null_safe_join(
            enriched_df,
            _aggregate_failure_counts(train_df, group_key),
            [group_key],
            "left",
        )
    self_count = (col("in_training") & col("customer_id").isNotNull()).cast("int")
    region_rate = _smoothed_failure_rate("region_code", overall_rate)
    type_rate = _smoothed_failure_rate("customer_type", overall_rate)
    customer_rate = _smoothed_failure_rate(
        "customer_id", type_rate, self_count, self_count * col("failed").cast("int")
    )
    features = [
        log(rate / (1 - rate)) for rate in (region_rate, type_rate, customer_rate)
    ]

    probability = fit_logistic_regression(
        enriched_df.filter("in_training"), features, "failed"
    )
    return enriched_df.filter(~col("in_training")).select(
        "order_id",
        "failed",
        probability.alias("failure_probability"),
        region_rate.alias("region_failure_rate"),
    )


def evaluate_failure_predictions(predictions: DataFrame) -> DataFrame:
    """Evaluate failure predictions against a baseline that uses only the regional failure rate."""
    return evaluate_probabilities(
        predictions,
        "failed",
        "failure_probability",
        {"region": col("region_failure_rate")},
    )


def _aggregate_failure_counts(train_df: DataFrame, group_key: str) -> DataFrame:
    aggregations = count("*").alias(f"{group_key}_orders"), count_if("failed").alias(
        f"{group_key}_failures"
    )
    return materialize(train_df.groupBy(group_key).agg(*aggregations))


def _smoothed_failure_rate(
    group_key: str,
    prior_rate: Column,
    excluded_orders: Column | int = 0,
    excluded_failures: Column | int = 0,
) -> Column:
    smoothed_failures = (
        zero_if_null(f"{group_key}_failures")
        - excluded_failures
        + _PRIOR_ORDERS * prior_rate
    )
    return smoothed_failures / (
        zero_if_null(f"{group_key}_orders") - excluded_orders + _PRIOR_ORDERS
    )
