"""Machine learning entry points. Each writes an evaluation report to ``out`` and returns its predictions."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import (
    categories,
    churn,
    failed_orders,
    forecast,
    recommendations,
    segments,
)
from tillbook.model import PRODUCTS
from tillbook.queries.delivery import EXTRACT_TIME, SourceTables
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.parquet import store

logger = logging.getLogger(__name__)

CHURN_HORIZON_DAYS = 90
FORECAST_DAYS = 28


def _start_of_year(as_of: datetime) -> date:
    return date(as_of.year, 1, 1)


def _report_model_quality(metrics: DataFrame, model_name: str, out: str | None) -> None:
    path = out or new_scratch_path(metrics.sparkSession, f"{model_name}-quality")
    logger.info(
        "Quality of the %s model, in full at %s: %s",
        model_name,
        path,
        store(metrics, path).take(10),
    )


def predict_customer_churn(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Predict each customer's probability of placing no order in the 90 days before ``as_of``, with actual labels."""
    tables = SourceTables(spark, data_dir)
    cutoff = as_of.date() - timedelta(days=CHURN_HORIZON_DAYS)
    predictions = churn.predict_churn(
        tables.orders, tables.customers, cutoff, CHURN_HORIZON_DAYS
    )
    _report_model_quality(churn.evaluate_churn_predictions(predictions), "churn", out)
    return predictions


def predict_failed_orders(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Predict the cancellation or return probability of this year's finalized orders, training on prior years."""
    tables = SourceTables(spark, data_dir)
    predictions = failed_orders.predict_failures(
        tables.orders, tables.customers, _start_of_year(as_of), as_of.date()
    )
    _report_model_quality(
        failed_orders.evaluate_failure_predictions(predictions), "failed-orders", out
    )
    return predictions.drop("region_failure_rate")


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend, and report sizes and centroids."""
    tables = SourceTables(spark, data_dir)
    segmented = segments.cluster_customers(tables.orders, tables.items, as_of)
    _report_model_quality(segments.summarize_segments(segmented), "segments", out)
    return segmented


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Recommend ten new products per customer, training on prior years and reporting hits on this year's purchases."""
    tables = SourceTables(spark, data_dir)
    orders = tables.orders
    items = tables.items
    cutoff = _start_of_year(as_of)
    recs = recommendations.recommend_products(orders, items, cutoff)
    _report_model_quality(
        recommendations.evaluate_recommendations(
            recs, orders, items, cutoff, as_of.date()
        ),
        "recommender",
        out,
    )
    return recs.model


def forecast_regional_revenue(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Backtest the daily revenue forecast per region on the last four weeks, returning forecasts and actuals."""
    tables = SourceTables(spark, data_dir)
    start_date = as_of.date() - timedelta(days=FORECAST_DAYS)
    predictions = materialize(
        forecast.forecast_regional_revenue(
            tables.orders, tables.items, start_date, FORECAST_DAYS
        )
    )
    _report_model_quality(forecast.evaluate_forecast(predictions), "forecast", out)
    return predictions.drop("last_week_revenue")


def fill_missing_categories(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict each product's category from its name and cost, training only on the other products."""
    predictions = materialize(
        categories.predict_categories(SourceTables(spark, data_dir).raw(PRODUCTS))
    )
    _report_model_quality(
        categories.evaluate_category_predictions(predictions), "categories", out
    )
    return predictions
