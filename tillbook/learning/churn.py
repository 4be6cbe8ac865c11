"""Customer churn prediction: the probability of placing no orders within the prediction horizon."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillbook.functions.dates import truncate_to_day
from tillbook.learning.probability import (
    fit_logistic_regression,
    evaluate_probabilities,
)
from tillbook.model import CUSTOMER_TYPES
from tillbook.operators.sales import filter_orders_with_customer
from tillbook.session import materialize

_DAYS_PER_YEAR = 365


def predict_churn(
    orders: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return ``customer_id, recency_days, churned, churn_probability`` for customers who ordered before ``cutoff``.

    ``churned`` is the ground-truth label, held out from training: no order in the ``horizon_days`` starting at the
    cutoff. The model is trained on two earlier cutoffs whose labels were fully observed by ``cutoff``: the most
    recent one, and the one a year earlier, to capture seasonality.
    """
    lookback_days = {horizon_days, max(horizon_days, _DAYS_PER_YEAR)}
    cutoffs = [cutoff, *(cutoff - timedelta(days=days) for days in lookback_days)]
    customer_types = customers.select("customer_id", "customer_type")
    snapshots = materialize(
        _build_customer_snapshots(orders, cutoffs, horizon_days).join(
            customer_types, "customer_id", "left"
        )
    )
    probability = fit_logistic_regression(
        snapshots.filter(col("cutoff") < cutoff), _features(), "churned"
    )
    return snapshots.filter(col("cutoff") == cutoff).select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def evaluate_churn_predictions(predictions: DataFrame) -> DataFrame:
    """Evaluate churn predictions against a recency-only baseline."""
    return evaluate_probabilities(
        predictions, "churned", "churn_probability", {"recency": col("recency_days")}
    )


def _build_customer_snapshots(
    orders: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a churn label for each customer and cutoff."""
    order_age = datediff("cutoff", "day")
    past_order_age = when(order_age > 0, order_age)
    return (
        filter_orders_with_customer(orders)
        .select("order_id", "customer_id", truncate_to_day("order_date").alias("day"))
        .distinct()
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(past_order_age).alias("recency_days"),
            F.max(past_order_age).alias("tenure_days"),
            count(past_order_age).alias("orders"),
            count_if(past_order_age <= horizon_days).alias("recent_orders"),
            count_if(past_order_age <= _DAYS_PER_YEAR).alias("orders_in_year"),
            (count_if(order_age.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )
        .filter(col("orders") > 0)
    )


def _features() -> list[Column]:
    numeric_columns = (
        "recency_days",
        "tenure_days",
        "orders",
        "recent_orders",
        "orders_in_year",
    )
    # Expected orders since the last one, given the customer's order frequency. A high value suggests churn.
    missed_orders = (col("orders") - 1) * col("recency_days") / col("tenure_days")
    return [
        *map(log1p, numeric_columns),
        col("recency_days") / _DAYS_PER_YEAR,
        log1p(missed_orders),
        *(
            col("customer_type").eqNullSafe(customer_type)
            for customer_type in CUSTOMER_TYPES
        ),
    ]
