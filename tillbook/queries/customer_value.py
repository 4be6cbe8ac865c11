"""Customer value metrics and segmentation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import customer_value
from tillbook.queries import sql_terms as sql
from tillbook.queries.customer_habits import (
    NEVER_DELIVERED_CUSTOMERS_SQL,
    ORDER_GAP_RISK_SQL,
)
from tillbook.queries.delivery import EXTRACT_TIME, SourceTables
from tillbook.session import new_scratch_path
from tillbook.sources.parquet import store

_CUSTOMER_TOTALS = f"(SELECT customer_id, sum(net) AS total FROM {sql.CUSTOMER_SALES} GROUP BY customer_id)"
_RISK_FLAGS = f"(SELECT DISTINCT customer_id, risk_flag FROM ({ORDER_GAP_RISK_SQL}))"
_SPEND_TIER = "CASE WHEN sum(net) > 10000 THEN 'High' WHEN sum(net) >= 5000 THEN 'Medium' ELSE 'Low' END"

TOP_CUSTOMERS_SQL = f"""
    SELECT customer_id, {sql.double("round(total, 2)")} AS total_value
    FROM {_CUSTOMER_TOTALS} ORDER BY round(total, 2) DESC NULLS LAST, customer_id LIMIT 10
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total order value."""
    tables = SourceTables(spark, data_dir)
    return customer_value.top_customers(tables.orders, tables.items)


CUSTOMER_VALUE_QUARTILES_SQL = f"""
    SELECT customer_id, {sql.double("total")} AS total_value,
           (ntile(4) OVER (ORDER BY total DESC NULLS LAST, customer_id))::INTEGER AS quartile,
           ['Platinum', 'Gold', 'Silver', 'Bronze'][quartile] AS quartile_label
    FROM {_CUSTOMER_TOTALS}
"""


def customer_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers with purchases to equal-sized quartiles by lifetime value."""
    tables = SourceTables(spark, data_dir)
    return customer_value.customer_value_quartiles(tables.orders, tables.items)


REVENUE_CONCENTRATION_SQL = f"""
    SELECT customer_id, {sql.double("total")} AS revenue, {sql.double("sum(total) OVER better")} AS cumulative_revenue,
           {sql.rounded_ratio("100 * sum(total) OVER better", "sum(total) OVER ()", 2)} AS cumulative_percent
    FROM {_CUSTOMER_TOTALS} WINDOW better AS (ORDER BY total DESC NULLS LAST)
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share over customers ranked by descending revenue."""
    tables = SourceTables(spark, data_dir)
    return customer_value.revenue_concentration(tables.orders, tables.items)


MONTHLY_SPEND_TIERS_SQL = f"""
    SELECT month, spend_category, count(*) AS customer_count
    FROM (
        SELECT customer_id, {sql.ORDER_MONTH} AS month, {_SPEND_TIER} AS spend_category FROM {sql.CUSTOMER_SALES} GROUP BY ALL
    )
    GROUP BY ALL
"""


def monthly_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in the high, medium and low spend tiers per month."""
    tables = SourceTables(spark, data_dir)
    return customer_value.monthly_spend_tiers(tables.orders, tables.items)


SPEND_TIER_MIGRATION_SQL = f"""
    WITH tiers AS (
        SELECT customer_id, date_trunc('month', order_date) AS first_day, {_SPEND_TIER} AS tier
        FROM {sql.CUSTOMER_SALES} WHERE order_date IS NOT NULL GROUP BY ALL
    )
    SELECT strftime(first_day, '%Y-%m') AS month, coalesce(earlier.tier, 'None') AS from_tier,
           coalesce(tiers.tier, 'None') AS to_tier, count(*) AS customer_count
    FROM tiers
    FULL JOIN (SELECT * REPLACE (first_day + INTERVAL 1 MONTH AS first_day) FROM tiers) earlier
        USING (customer_id, first_day)
    GROUP BY ALL
"""


def spend_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by month-over-month spend tier transition."""
    tables = SourceTables(spark, data_dir)
    return customer_value.spend_tier_migration(tables.orders, tables.items)


RFM_SCORES_SQL = f"""
    SELECT customer_id, recency_days, frequency, {sql.double("total")} AS monetary,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM (
        SELECT customer_id, ({sql.AS_OF}::DATE - max(order_date)::DATE)::INTEGER AS recency_days,
               count(DISTINCT order_id) AS frequency, coalesce(sum(net), 0) AS total
        FROM {sql.PARSED_ORDERS} LEFT JOIN {sql.LINES} USING (order_id)
        WHERE customer_id IS NOT NULL AND order_date <= {sql.AS_OF} GROUP BY customer_id
    )
"""


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value."""
    tables = SourceTables(spark, data_dir)
    return customer_value.rfm_scores(tables.orders, tables.items, as_of)


CUSTOMER_PROFILES_SQL = f"""
    SELECT customer_id, {sql.is_valid_email()} AS email_valid, count(DISTINCT order_id) AS order_count,
           min(order_date) AS first_order, max(order_date) AS last_order, total_value, quartile_label, risk_flag
    FROM shop_customers
    LEFT JOIN {sql.PARSED_ORDERS} USING (customer_id)
    LEFT JOIN ({CUSTOMER_VALUE_QUARTILES_SQL}) USING (customer_id)
    LEFT JOIN {_RISK_FLAGS} USING (customer_id)
    GROUP BY ALL
"""


def customer_profiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the profiles table with one row per registered customer, and return the stored rows."""
    tables = SourceTables(spark, data_dir)
    profiles = customer_value.customer_profiles(
        tables.customers, tables.orders, tables.items
    )
    return store(profiles, out or new_scratch_path(spark, "profiles"))


REVENUE_AT_RISK_SQL = f"""
    SELECT quartile_label, risk_flag, count(*) AS customer_count,
           {sql.double("coalesce(sum(total), 0)")} AS total_value,
           count(*) FILTER (customer_id IN ({NEVER_DELIVERED_CUSTOMERS_SQL})) AS never_delivered
    FROM ({CUSTOMER_VALUE_QUARTILES_SQL}) JOIN {_CUSTOMER_TOTALS} USING (customer_id) JOIN {_RISK_FLAGS} USING (customer_id)
    GROUP BY quartile_label, risk_flag
"""


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime value by quartile and risk flag, with a count of customers who have no delivered orders."""
    tables = SourceTables(spark, data_dir)
    return customer_value.revenue_at_risk(tables.orders, tables.items)
