"""Revenue and order queries by category, region and time period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import revenue
from tillbook.operators.quality import STRICT, clean_tables
from tillbook.plans.fact_table import write_sales_facts
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import EXTRACT_TIME, SourceTables
from tillbook.session import new_scratch_path

CATEGORY_REVENUE_SQL = f"""
    SELECT category, {sql.double("round(sum(net), 2)")} AS revenue
    FROM {sql.LINES} JOIN shop_products USING (product_id) GROUP BY category
"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per product category."""
    tables = SourceTables(spark, data_dir)
    return revenue.category_revenue(tables.items, tables.products)


STRICT_CATEGORY_REVENUE_SQL = f"""
    SELECT category, {sql.double("round(sum(net), 2)")} AS revenue
    FROM {sql.LINES} JOIN shop_products USING (product_id) JOIN {sql.DISTINCT_ORDERS} USING (order_id)
    WHERE ({sql.IS_INVALID_DISCOUNT} OR quantity = 0 OR order_date > {sql.AS_OF}) IS NOT TRUE
    GROUP BY category
"""


def strict_category_revenue(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return net revenue per category, excluding orphan items, invalid discounts, zero quantities and future orders."""
    shop = clean_tables(SourceTables(spark, data_dir).raw_shop, as_of, STRICT).shop
    return revenue.category_revenue(shop.items, shop.products)


MONTHLY_ORDER_COUNTS_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS month, count(*) AS order_count
    FROM {sql.PARSED_ORDERS} WHERE order_date >= {sql.AS_OF} - INTERVAL 12 MONTH GROUP BY ALL
"""


def monthly_order_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count orders per month, starting twelve months before ``as_of``."""
    return revenue.monthly_order_counts(SourceTables(spark, data_dir).orders, as_of)


REGIONAL_RUNNING_REVENUE_SQL = f"""
    SELECT region_code, day AS order_date, {sql.double("sum(net)")} AS daily_revenue,
           {sql.double("sum(sum(net)) OVER (PARTITION BY region_code ORDER BY day NULLS FIRST)")} AS running_total
    FROM (SELECT *, order_date::DATE AS day FROM {sql.SALES}) GROUP BY region_code, day
"""


def regional_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net revenue and its running total per region."""
    tables = SourceTables(spark, data_dir)
    return revenue.regional_running_revenue(tables.orders, tables.items)


YEAR_OVER_YEAR_REVENUE_SQL = f"""
    WITH months AS (SELECT date_trunc('month', order_date) AS first_day, sum(net) AS total FROM {sql.SALES} GROUP BY 1)
    SELECT strftime(this.first_day, '%Y') AS year, strftime(this.first_day, '%m') AS month,
           {sql.double("this.total")} AS revenue, {sql.double("base.total")} AS prev_year_revenue,
           {sql.rounded_ratio("100 * (this.total - base.total)", "base.total", 2)} AS yoy_growth_percent
    FROM months this LEFT JOIN months base ON base.first_day + INTERVAL 1 YEAR = this.first_day
"""


def year_over_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's net revenue with the same month of the previous year."""
    tables = SourceTables(spark, data_dir)
    return revenue.year_over_year_revenue(tables.orders, tables.items)


REGIONAL_REVENUE_ANOMALIES_SQL = f"""
    WITH daily AS (
        SELECT region_code, order_date::DATE AS order_day, sum(net) AS total
        FROM {sql.SALES} WHERE region_code IS NOT NULL AND order_date < {sql.AS_OF} GROUP BY ALL
    ), calendar AS (
        SELECT region_code, unnest(range(min(order_day), {sql.AS_OF}, INTERVAL 1 DAY))::DATE AS order_day
        FROM daily GROUP BY region_code
    ), series AS (
        SELECT region_code, order_day, coalesce(total, 0) AS total
        FROM calendar LEFT JOIN daily USING (region_code, order_day)
    )
    SELECT region_code, order_day, {sql.double("total")} AS revenue,
           CASE WHEN count(*) OVER past = 28 THEN {sql.double("sum(total) OVER past")} / 28 END AS trailing_mean,
           CASE WHEN count(*) OVER past = 28 THEN stddev_samp(total) OVER past END AS trailing_stddev,
           coalesce(abs(28 * total - sum(total) OVER past) / 28 > 3 * trailing_stddev, false) AS is_anomaly
    FROM series
    WINDOW past AS (PARTITION BY region_code ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""


def regional_revenue_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return daily revenue per region, flagging three-sigma outliers relative to the preceding 28 days."""
    tables = SourceTables(spark, data_dir)
    return revenue.regional_revenue_anomalies(tables.orders, tables.items, as_of)


ORDER_STATUS_MIX_SQL = f"""
    SELECT region_code, {sql.ORDER_MONTH} AS month,
           count(*) FILTER (status = 'PLACED') AS placed, count(*) FILTER (status = 'SHIPPED') AS shipped,
           count(*) FILTER (status = 'DELIVERED') AS delivered, count(*) FILTER (status = 'CANCELLED') AS cancelled,
           count(*) FILTER (status = 'RETURNED') AS returned,
           count(*) - placed - shipped - delivered - cancelled - returned AS other_status,
           delivered / count(*) AS delivered_share
    FROM {sql.DISTINCT_ORDERS} GROUP BY 1, 2
"""


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by status and the delivered share for each region and month."""
    return revenue.order_status_mix(SourceTables(spark, data_dir).orders)


REVENUE_CUBE_SQL = f"""
    SELECT grouping(region_code, category, month)::INTEGER AS rolled_up, region_code, category, month,
           {sql.double("coalesce(sum(net), 0)")} AS revenue,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, {sql.ORDER_MONTH} AS month FROM {sql.SALES} JOIN shop_products USING (product_id))
    GROUP BY CUBE (region_code, category, month) HAVING count(*) > 0
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and customer count by region, category and month, including all subtotals."""
    tables = SourceTables(spark, data_dir)
    return revenue.revenue_cube(tables.orders, tables.items, tables.products)


SALES_FACT_TABLE_SQL = f"""
    SELECT item_id, order_id, product_id, customer_id, order_date, {sql.ORDER_MONTH} AS order_month, status,
           region_code, category, customer_type, quantity, {sql.double("net")} AS net, {sql.IS_ORPHAN} AS is_orphan
    FROM {sql.DISTINCT_LINES}
    LEFT JOIN {sql.DISTINCT_ORDERS} USING (order_id)
    LEFT JOIN shop_products USING (product_id)
    LEFT JOIN shop_customers USING (customer_id)
"""


def sales_fact_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return order items enriched with order, product and customer attributes, partitioned by month."""
    return write_sales_facts(
        SourceTables(spark, data_dir).shop,
        out or new_scratch_path(spark, "sales-facts"),
    )
