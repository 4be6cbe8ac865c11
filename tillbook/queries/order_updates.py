"""Entry points that apply order updates to stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import ITEM_ARRIVALS, ORDER_ARRIVALS
from tillbook.operators import order_versions
from tillbook.plans.daily_close import DailyClose
from tillbook.plans.order_updates import DailyRevenue, CurrentOrdersTable
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import SourceTables
from tillbook.session import new_scratch_path
from tillbook.sources.parquet import store

MERGE_ORDER_UPDATES_SQL = f"""
    SELECT order_id, customer_id, order_date, status, region_code, update_id,
           CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'inserted'
                WHEN update_id IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM {sql.CURRENT_ORDERS}
"""


def merge_order_updates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the orders table, upsert updates and late-arriving orders, and return the stored table."""
    tables = SourceTables(spark, data_dir)
    orders_table = CurrentOrdersTable(spark, out or new_scratch_path(spark, "orders"))
    orders_table.load(tables.orders)
    orders_table.merge(tables.updates)
    return orders_table.read()


ORDER_STATUS_HISTORY_SQL = f"""
    WITH changes AS (
        SELECT * FROM {sql.ORDER_VERSIONS}
        WINDOW versions AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
        QUALIFY row_number() OVER versions = 1 OR status IS DISTINCT FROM lag(status) OVER versions
    )
    SELECT order_id, (row_number() OVER kept)::INTEGER AS version_number, status, updated_at AS valid_from,
           lead(updated_at) OVER kept AS valid_to, lead(update_id) OVER kept IS NULL AS is_current
    FROM changes WINDOW kept AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
"""


def order_status_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each order's status history with validity intervals (SCD Type 2), overwriting the existing table."""
    tables = SourceTables(spark, data_dir)
    history = order_versions.build_order_status_history(tables.orders, tables.updates)
    return store(history, out or new_scratch_path(spark, "status-history"))


REFRESH_DAILY_REVENUE_SQL = f"""
    SELECT region_code, order_date::DATE AS order_day, count(DISTINCT order_id) AS order_count,
           {sql.double("coalesce(sum(net), 0)")} AS revenue
    FROM {sql.CURRENT_ORDERS} JOIN {sql.DISTINCT_LINES} USING (order_id) GROUP BY ALL
"""


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily revenue per region, incrementally refresh the groups affected by updates, and return the summary."""
    tables = SourceTables(spark, data_dir)
    summary = DailyRevenue(spark, out or new_scratch_path(spark, "daily-revenue"))
    summary.build(tables.orders, tables.items)
    summary.refresh(tables.updates, tables.items)
    return summary.read()


DAILY_CLOSE_JOB_SQL = f"""
    WITH counted AS (
        SELECT order_id, customer_id, net, order_date::DATE AS order_day,
               greatest(order_date, order_came, line_came)::DATE AS counts_from
        FROM {sql.DISTINCT_ORDERS} JOIN {sql.DISTINCT_LINES} USING (order_id)
        JOIN (SELECT order_id, min(arrived_at) AS order_came FROM order_arrivals GROUP BY ALL) USING (order_id)
        JOIN (SELECT item_id, min(arrived_at) AS line_came FROM item_arrivals GROUP BY ALL) USING (item_id)
        WHERE order_date IS NOT NULL
    )
    SELECT order_day, close_day, count(DISTINCT counts_from)::INTEGER AS version,
           count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
           {sql.double("coalesce(sum(net), 0)")} AS revenue
    FROM (SELECT DISTINCT order_day, counts_from AS close_day FROM counted) JOIN counted USING (order_day)
    WHERE counts_from <= close_day GROUP BY ALL
"""


def daily_close_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    last_day: date = date.max,
) -> DataFrame:
    """Run the daily close for open days up to ``last_day``, and return all stored versions of each daily report."""
    tables = SourceTables(spark, data_dir)
    daily_close = DailyClose(spark, out or new_scratch_path(spark, "daily-close"))
    daily_close.close(
        tables.orders,
        tables.items,
        tables.raw(ORDER_ARRIVALS),
        tables.raw(ITEM_ARRIVALS),
        last_day,
    )
    return daily_close.read()
