"""Tests for the shuffle volume of date range reports."""

from __future__ import annotations

from pyspark.sql.functions import col, date_add, lit

from tests import shops
from tests.comparing import rows
from tests.test_costs import stages_run
from tillbook.model import REQUESTS
from tillbook.operators.reports import get_period_top_products


def test_days_in_same_ranges_are_aggregated_before_shuffle(spark):
    order_date = date_add(lit("2026-01-01"), col("id").cast("int")).cast(
        "timestamp_ntz"
    )
    orders = spark.range(0, 20, 1, 1).select(
        col("id").alias("order_id"), order_date.alias("order_date")
    )
    items = spark.range(0, 10_000, 1, 1).selectExpr(
        "id % 20 AS order_id",
        "id div 20 AS product_id",
        "1 AS quantity",
        "decimal(id div 20) AS unit_price",
    )
    products = spark.range(500).selectExpr(
        "id AS product_id", "string(id) AS product_name"
    )
    requests = [
        (1, "monthly", "2026-01-01", "2026-01-18"),
        (2, "weekly", "2026-01-05", "2026-01-11"),
    ]
    with stages_run(spark) as stages:
        actual = rows(
            get_period_top_products(
                shops.table(spark, REQUESTS, requests), orders, items, products, count=1
            )
        )
    assert actual == [(1, 1, "499", 18 * 499), (2, 1, "499", 7 * 499)]
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 2 * 500
