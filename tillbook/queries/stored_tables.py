"""Export the standard analyses and run ad hoc SQL against the stored, cleaned tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.exports import export_analyses
from tillbook.queries import (
    affinity,
    customer_habits,
    customer_value,
    products,
    retention,
    revenue,
)
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import EXTRACT_TIME, SourceTables
from tillbook.session import new_scratch_path
from tillbook.sources.parquet import query_tables, store_tables

_STANDARD_ANALYSES = {
    "category_revenue": revenue.CATEGORY_REVENUE_SQL,
    "top_customers": customer_value.TOP_CUSTOMERS_SQL,
    "monthly_order_counts": revenue.MONTHLY_ORDER_COUNTS_SQL,
    "never_delivered_customers": customer_habits.NEVER_DELIVERED_CUSTOMERS_SQL,
    "net_returned_products": products.NET_RETURNED_PRODUCTS_SQL,
    "category_return_rate": products.CATEGORY_RETURN_RATE_SQL,
    "regional_running_revenue": revenue.REGIONAL_RUNNING_REVENUE_SQL,
    "product_rank_in_category": products.PRODUCT_RANK_IN_CATEGORY_SQL,
    "order_gap_risk": customer_habits.ORDER_GAP_RISK_SQL,
    "monthly_spend_tiers": customer_value.MONTHLY_SPEND_TIERS_SQL,
    "customer_value_quartiles": customer_value.CUSTOMER_VALUE_QUARTILES_SQL,
    "year_over_year_revenue": revenue.YEAR_OVER_YEAR_REVENUE_SQL,
    "category_shift": customer_habits.CATEGORY_SHIFT_SQL,
    "revenue_concentration": customer_value.REVENUE_CONCENTRATION_SQL,
    "cohort_retention": retention.COHORT_RETENTION_SQL,
    "product_pairs": affinity.PRODUCT_PAIRS_SQL,
}

EXPORT_ANALYSES_JOB_SQL = " UNION ALL ".join(
    f"SELECT {number} AS analysis_number, '{name}' AS name, count(*) AS row_count, NULL::VARCHAR AS error FROM ({query})"
    for number, (name, query) in enumerate(_STANDARD_ANALYSES.items(), start=1)
)


def export_analyses_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    compressed: bool = True,
) -> DataFrame:
    """Write the cleaned tables, export the sixteen standard analyses from them, and return each export's outcome.
    The CSV files are gzip-compressed unless ``compressed`` is False."""
    out = out or new_scratch_path(spark, "exports")
    store_tables(SourceTables(spark, data_dir).shop, f"{out}/tables")
    return export_analyses(
        spark, f"{out}/tables", f"{out}/analyses", as_of, compressed=compressed
    )


# The default Spark SQL query and the values bound to its named parameters.
SALES_BY_CUSTOMER_TYPE = """
    WITH chosen AS (
        SELECT order_id, customer_id, region_code, count(*) AS copies
        FROM shop_orders WHERE status = :status AND order_date >= :start AND order_date < :end
        GROUP BY order_id, customer_id, region_code
    ), order_values AS (
        SELECT customer_id, region_code, copies, sum(quantity * unit_price * (100 - discount_percent) * 0.01) AS net
        FROM chosen JOIN order_items USING (order_id)
        GROUP BY order_id, customer_id, region_code, copies
    )
    SELECT region_code, customer_type, count(*) AS order_count, CAST(sum(net * copies) AS DOUBLE) AS revenue
    FROM order_values LEFT JOIN shop_customers USING (customer_id)
    GROUP BY region_code, customer_type
"""
DELIVERED_IN_MARCH = {
    "status": "DELIVERED",
    "start": datetime(2026, 3, 1),
    "end": datetime(2026, 4, 1),
}

QUERY_STORED_TABLES_SQL = f"""
    SELECT region_code, customer_type, count(DISTINCT order_id) AS order_count, {sql.double("sum(net)")} AS revenue
    FROM {sql.SALES} LEFT JOIN shop_customers USING (customer_id)
    WHERE status = 'DELIVERED' AND {sql.ORDER_MONTH} = '2026-03' GROUP BY ALL
"""


def query_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    query: str = SALES_BY_CUSTOMER_TYPE,
    parameters: Mapping[str, object] = DELIVERED_IN_MARCH,
) -> DataFrame:
    """Write the cleaned tables and run a SQL query against them. The default query returns order count and revenue
    per region and customer type for delivered orders placed in March 2026."""
    out = out or new_scratch_path(spark, "tables")
    store_tables(SourceTables(spark, data_dir).shop, out)
    return query_tables(spark, out, query, parameters)
