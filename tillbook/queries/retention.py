"""Customer retention and cohort queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import retention
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import EXTRACT_TIME, SourceTables

_COHORT_MEMBERS = """(
    SELECT customer_id, date_trunc('month', registration_date) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS total_customers
    FROM shop_customers WHERE registration_date IS NOT NULL
)"""
_DATED_ORDERS = f"(SELECT * FROM {sql.PARSED_ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"

COHORT_RETENTION_SQL = f"""
    SELECT *, {sql.rounded_ratio("100 * active_customers", "total_customers", 2)} AS retention_rate
    FROM (
        SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, order_date)::INTEGER month_number,
               count(DISTINCT customer_id) AS active_customers, total_customers
        FROM {_COHORT_MEMBERS} JOIN {_DATED_ORDERS} USING (customer_id) GROUP BY ALL
    )
    WHERE month_number IN (0, 1, 2, 3)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each monthly registration cohort for its first four calendar months."""
    tables = SourceTables(spark, data_dir)
    return retention.cohort_retention(tables.customers, tables.orders)


COHORT_REVENUE_CURVES_SQL = f"""
    WITH months AS (
        SELECT *, unnest(generate_series(0, date_diff('month', cohort, {sql.AS_OF})))::INTEGER AS month_number
        FROM (SELECT DISTINCT cohort, total_customers FROM {_COHORT_MEMBERS})
    ), earned AS (
        SELECT cohort, date_diff('month', cohort, order_date) AS month_number, sum(net) AS total
        FROM {_COHORT_MEMBERS} JOIN {sql.SALES} USING (customer_id) GROUP BY ALL
    )
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_number, total_customers,
           {sql.double("coalesce(total, 0)")} AS revenue,
           {sql.double("sum(coalesce(total, 0)) OVER (PARTITION BY cohort ORDER BY month_number)")} / total_customers
               AS cumulative_per_customer
    FROM months LEFT JOIN earned USING (cohort, month_number)
"""


def cohort_revenue_curves(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return cumulative revenue per registered customer by cohort and months since registration."""
    tables = SourceTables(spark, data_dir)
    return retention.cohort_revenue_curves(
        tables.customers, tables.orders, tables.items, as_of
    )


MONTHLY_CUSTOMER_FLOWS_SQL = f"""
    WITH active AS (
        SELECT DISTINCT customer_id, date_trunc('month', order_date) AS first_day,
               min(first_day) OVER (PARTITION BY customer_id) AS debut
        FROM {_DATED_ORDERS}
    )
    SELECT strftime(first_day, '%Y-%m') AS month,
           count(*) FILTER (debut = first_day) AS new_customers,
           count(*) FILTER (debut < first_day AND was_active) AS retained_customers,
           count(*) FILTER (debut < first_day AND was_active IS NULL) AS returning_customers,
           count(*) FILTER (debut IS NULL) AS lapsed_customers
    FROM active
    FULL JOIN (SELECT customer_id, first_day + INTERVAL 1 MONTH AS first_day, true AS was_active FROM active)
        USING (customer_id, first_day)
    GROUP BY 1
"""


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return retention.monthly_customer_flows(SourceTables(spark, data_dir).orders)


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
    SELECT day + age AS report_day,
           count(DISTINCT customer_id) FILTER (age < 1) AS active_1d,
           count(DISTINCT customer_id) FILTER (age < 7) AS active_7d,
           count(DISTINCT customer_id) AS active_30d
    FROM (SELECT customer_id, order_date::DATE AS day, unnest(range(30))::INTEGER AS age FROM {_DATED_ORDERS})
    GROUP BY 1
"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's exact count of distinct active customers over trailing 1-, 7- and 30-day windows."""
    return retention.rolling_active_customers(SourceTables(spark, data_dir).orders)
