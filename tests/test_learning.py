"""Each model must beat its baseline on held-out data, avoid data leakage, and handle edge-case rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import shops
from tests.comparing import assert_matches_sql, rows, sql_rows
from tests.shops import make_product
from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.learning import (
    categories,
    churn,
    failed_orders,
    forecast,
    recommendations,
    segments,
)
from tillbook.learning.probability import evaluate_probabilities
from tillbook.queries import models
from tillbook.queries import sql_terms as sql
from tillbook.queries.customer_value import RFM_SCORES_SQL
from tillbook.queries.delivery import SourceTables
from tillbook.session import create_literal_df

NEW_YEAR = date(2026, 1, 1)


@pytest.fixture
def learn(spark, medium_dir, tmp_path):
    """Provide a function that runs a model's entry point and returns its predictions and evaluation report rows."""
    return lambda query: (
        query(spark, medium_dir, str(tmp_path)),
        spark.read.parquet(str(tmp_path)).collect(),
    )


@pytest.fixture
def tables(spark, medium_dir):
    return SourceTables(spark, medium_dir)


def before(orders, cutoff):
    return orders.filter(col("order_date") < timestamp_ntz_literal(cutoff))


def assert_same_scores(left_df, right_df, *columns):
    scores = [
        {row[:-1]: row[-1] for row in rows(df, *columns)} for df in (left_df, right_df)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_auc_counts_ties_as_half(spark):
    scored = create_literal_df(
        spark,
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)],
        "chance double, won boolean",
    )
    metrics = evaluate_probabilities(
        scored, "won", "chance", {"reversed": -col("chance")}
    )
    assert rows(metrics) == [
        ("model", 4, 0.5, 0.875, pytest.approx(0.13)),
        ("reversed", 4, 0.5, 0.125, None),
    ]


def test_churn_model_beats_recency_baseline_without_leakage(learn, tables):
    predictions, report = learn(models.predict_customer_churn)
    model, baseline = sorted(report)
    assert model.auc > baseline.auc
    assert model.mean_squared_error < model.outcome_share * (1 - model.outcome_share)
    cutoff = date(2026, 4, 9)
    history_only = churn.predict_churn(
        before(tables.orders, cutoff), tables.customers, cutoff
    )
    assert_same_scores(predictions, history_only, "customer_id", "churn_probability")


def test_failure_model_beats_region_baseline_without_label_leakage(learn, tables):
    predictions, report = learn(models.predict_failed_orders)
    model, baseline = sorted(report)
    assert model.auc > baseline.auc + 0.03
    status = col("status")
    is_held_out = (col("order_date") >= timestamp_ntz_literal(NEW_YEAR)) & status.isin(
        *failed_orders.FINAL_STATUSES
    )
    masked_orders = tables.orders.withColumn(
        "status", when(is_held_out, "CANCELLED").otherwise(status)
    )
    masked_predictions = failed_orders.predict_failures(
        masked_orders, tables.customers, NEW_YEAR, shops.AS_OF.date()
    )
    assert_same_scores(
        predictions, masked_predictions, "order_id", "failure_probability"
    )


def test_forecast_beats_last_week_baseline_without_leakage(learn, tables):
    predictions, report = learn(models.forecast_regional_revenue)
    assert sum(region.forecast_error for region in report) < sum(
        region.last_week_error for region in report
    )
    first_day = date(2026, 6, 10)
    history_only = forecast.forecast_regional_revenue(
        before(tables.orders, first_day), tables.items, first_day
    )
    assert_same_scores(
        predictions, history_only, "region_code", "forecast_day", "forecast_revenue"
    )


def test_recommendations_beat_best_seller_baseline_without_leakage(learn, tables):
    predictions, report = learn(models.recommend_products)
    baseline, model = sorted(report)
    assert model.offers == baseline.offers and model.hits > baseline.hits
    history_only = recommendations.recommend_products(
        before(tables.orders, NEW_YEAR), tables.items, NEW_YEAR
    )
    assert rows(history_only.model) == rows(predictions)


def test_category_model_beats_majority_class_baseline(learn):
    _, (metrics,) = learn(models.fill_missing_categories)
    assert 1 - metrics.accuracy < (1 - metrics.commonest_accuracy) / 4


def test_category_prediction_excludes_own_label(spark):
    labeled = [
        ("red mug", "Home"),
        ("Big Mug", "Home"),
        (" MUG", "Typo"),
        ("kite", "Toys"),
        ("toy kite", "Toys"),
    ]
    products = [
        make_product(key, *fields)
        for key, fields in enumerate([*labeled, ("Kite 2", None), ("", None)])
    ]
    predicted = rows(
        categories.predict_categories(shops.raw_shop(spark, products=products).products)
    )
    assert [label for *_, label in predicted] == [
        "Home",
        "Home",
        "Home",
        "Toys",
        "Toys",
        "Toys",
        "Home",
    ]
    single_label_df = shops.raw_shop(
        spark, products=[make_product(1), make_product(2, category=None)]
    ).products
    assert rows(categories.predict_categories(single_label_df)) == [
        (1, "Toys", None),
        (2, None, "Toys"),
    ]


def test_segments_are_compact_and_match_report(learn):
    segmented, report = learn(models.cluster_customers)
    data = np.array(rows(segmented), dtype=float)
    log_features = np.log1p(data[:, 1:4].clip(min=0))
    labels = data[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.99
    assert ((points - centroids[labels]) ** 2).sum() < (points**2).sum() / 2
    assert [row.customer_count for row in sorted(report)] == list(np.bincount(labels))
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


@pytest.mark.parametrize(
    ("baskets", "expected"), [([[1]], [0]), ([[1], [1], [1, 2]], [1, 1, 0])]
)
def test_fewer_distinct_customers_than_segments(spark, baskets, expected):
    shop = shops.make_shop_from_baskets(spark, baskets)
    segmented = segments.cluster_customers(shop.orders, shop.items, shops.AS_OF)
    assert [segment for *_, segment in rows(segmented)] == expected


def test_churn_labels_match_sql_on_edge_cases(spark, odd_dir):
    predictions = models.predict_customer_churn(spark, odd_dir)
    expected_sql = f"""
        SELECT customer_id,
               (DATE '2026-04-09' - (max(order_date) FILTER (order_date < '2026-04-09'))::DATE)::INTEGER recency_days,
               NOT bool_or(order_date >= '2026-04-09' AND order_date < {sql.AS_OF}) AS churned
        FROM {sql.PARSED_ORDERS} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING recency_days IS NOT NULL"""
    valid_df = predictions.filter("churn_probability BETWEEN 0 AND 1")
    assert_matches_sql(valid_df.drop("churn_probability"), odd_dir, expected_sql)


def test_failure_labels_match_sql_on_edge_cases(spark, odd_dir):
    valid_df = models.predict_failed_orders(spark, odd_dir).filter(
        "failure_probability BETWEEN 0 AND 1"
    )
    expected_sql = f"""
        SELECT order_id, status <> 'DELIVERED' AS failed FROM {sql.DISTINCT_ORDERS}
        WHERE status IN ('DELIVERED', 'CANCELLED', 'RETURNED')
            AND year(order_date) = 2026 AND order_date < {sql.AS_OF}"""
    assert_matches_sql(valid_df.drop("failure_probability"), odd_dir, expected_sql)


def test_actual_revenue_matches_sql_on_edge_cases(spark, odd_dir):
    finite_df = models.forecast_regional_revenue(spark, odd_dir).filter(
        "abs(forecast_revenue) < 1e300"
    )
    expected_sql = f"""
        SELECT region_code, forecast_day,
               {sql.double("coalesce(sum(net) FILTER (order_date::DATE = forecast_day), 0)")} AS actual_revenue
        FROM (SELECT *, DATE '2026-06-10' + unnest(range(28))::INTEGER AS forecast_day FROM {sql.SALES})
        WHERE region_code IS NOT NULL GROUP BY 1, 2 HAVING min(order_date) < '2026-06-10'"""
    assert_matches_sql(finite_df.drop("forecast_revenue"), odd_dir, expected_sql)


def test_segment_features_match_sql_on_edge_cases(spark, odd_dir):
    segmented = models.cluster_customers(spark, odd_dir).filter(
        "segment BETWEEN 0 AND 3"
    )
    expected_sql = (
        f"SELECT customer_id, recency_days, frequency, monetary FROM ({RFM_SCORES_SQL})"
    )
    assert_matches_sql(segmented.drop("segment"), odd_dir, expected_sql)


def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, as_if_large, odd_dir
):
    purchased = dict(
        sql_rows(
            odd_dir,
            f"""SELECT customer_id, list(product_id) FROM {sql.CUSTOMER_SALES}
                WHERE quantity > 0 AND product_id IS NOT NULL AND order_date < '2026-01-01' GROUP BY 1""",
        )
    )
    recommended = defaultdict(dict)
    for customer_id, rank, product_id in rows(
        models.recommend_products(spark, odd_dir)
    ):
        recommended[customer_id][rank] = product_id
    assert set(recommended) <= set(purchased)
    for customer_id, product_ids in purchased.items():
        eligible = set().union(*purchased.values()) - set(product_ids)
        assert list(recommended[customer_id]) == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len(set(recommended[customer_id].values()) & eligible) == len(
            recommended[customer_id]
        )


@pytest.mark.parametrize(
    "query",
    [
        models.predict_customer_churn,
        models.predict_failed_orders,
        models.cluster_customers,
        models.recommend_products,
        models.forecast_regional_revenue,
        models.fill_missing_categories,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
