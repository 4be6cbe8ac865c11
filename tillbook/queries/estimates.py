"""Approximate queries that accept a documented error in exchange for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.money import zero_if_null
from tillbook.operators import estimates
from tillbook.operators.affinity import most_frequent_pairs
from tillbook.operators.sales import compute_customer_totals
from tillbook.queries.delivery import SourceTables
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.parquet import store


def approx_unique_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write compact daily sketches and use them to estimate distinct customers per day, week, month and overall."""
    sketches = estimates.build_daily_customer_sketches(
        SourceTables(spark, data_dir).orders
    )
    return estimates.estimate_unique_customers(
        store(sketches, out or new_scratch_path(spark, "customer-sketches"))
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 75th, 90th and 99th percentiles of order value per region."""
    tables = SourceTables(spark, data_dir)
    return estimates.estimate_order_value_percentiles(tables.orders, tables.items)


def approx_customer_quartiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write three approximate lifetime value cutoffs and use them to assign customers with purchases to quartiles."""
    tables = SourceTables(spark, data_dir)
    total_value = zero_if_null("revenue").cast("double").alias("total_value")
    totals = materialize(
        compute_customer_totals(tables.orders, tables.items).select(
            "customer_id", total_value
        )
    )
    cutoffs = store(
        estimates.quartile_cutoffs(totals),
        out or new_scratch_path(spark, "quartile-cutoffs"),
    )
    return totals.withColumn(
        "quartile", estimates.assign_quartile(col("total_value"), cutoffs)
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 product pairs most frequently bought together without counting every pair."""
    tables = SourceTables(spark, data_dir)
    return most_frequent_pairs(tables.orders, tables.items).withColumnRenamed(
        "together", "estimated_count"
    )
