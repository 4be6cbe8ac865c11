"""Data quality queries that detect, count and quarantine invalid rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import quality
from tillbook.plans.quarantine import OrphanQuarantine, quarantine_tables
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import EXTRACT_TIME, SourceTables
from tillbook.session import new_scratch_path
from tillbook.sources import issue_report

INVALID_EMAILS_SQL = (
    f"SELECT customer_id, email FROM shop_customers WHERE NOT {sql.is_valid_email()}"
)


def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose email address is missing or malformed."""
    return quality.invalid_emails(SourceTables(spark, data_dir).customers)


ORPHAN_ITEMS_SQL = f"SELECT * FROM order_items WHERE {sql.IS_ORPHAN}"


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with no matching order."""
    tables = SourceTables(spark, data_dir)
    return quality.orphan_rows(tables.items, tables.orders, "order_id")


INVALID_DISCOUNTS_SQL = f"""
    SELECT *, (CASE WHEN discount_percent < 0 THEN 0 ELSE 100 END)::DECIMAL(5, 2) AS capped_discount
    FROM order_items WHERE {sql.IS_INVALID_DISCOUNT}
"""


def invalid_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a discount outside 0 to 100, along with the discount clamped to that range."""
    return quality.invalid_discounts(SourceTables(spark, data_dir).items)


ZERO_QUANTITY_ITEMS_SQL = "SELECT * FROM order_items WHERE quantity = 0"


def zero_quantity_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a quantity of zero."""
    return quality.zero_quantity_items(SourceTables(spark, data_dir).items)


FUTURE_ORDERS_SQL = f"SELECT * FROM {sql.PARSED_ORDERS} WHERE order_date > {sql.AS_OF}"


def future_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return orders dated after ``as_of``, which defaults to the extract time."""
    return quality.future_orders(SourceTables(spark, data_dir).orders, as_of)


ISSUE_SUMMARY_SQL = f"""
    SELECT 'shop_customers' AS table_name, 'invalid_email' AS issue, count(*) AS row_count FROM ({INVALID_EMAILS_SQL})
    UNION ALL SELECT 'shop_orders', 'missing_customer', count(*) FROM shop_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'shop_orders', 'unparseable_date', count(*) FROM {sql.PARSED_ORDERS} WHERE order_date IS NULL
    UNION ALL SELECT 'shop_orders', 'future_order', count(*) FROM ({FUTURE_ORDERS_SQL})
    UNION ALL SELECT 'order_items', 'orphan_item', count(*) FROM ({ORPHAN_ITEMS_SQL})
    UNION ALL SELECT 'order_items', 'invalid_discount', count(*) FROM ({INVALID_DISCOUNTS_SQL})
    UNION ALL SELECT 'order_items', 'zero_quantity', count(*) FROM ({ZERO_QUANTITY_ITEMS_SQL})
"""


def issue_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count the rows that violate each of the seven data quality rules."""
    return quality.issue_summary(SourceTables(spark, data_dir).shop, as_of)


WRITE_ISSUE_REPORT_SQL = f"""
    SELECT line_number, label || ': ' || row_count AS line_text
    FROM ({ISSUE_SUMMARY_SQL})
    JOIN (
        VALUES (1, 'missing_customer', 'Orders with missing customer_id'),
               (2, 'invalid_email', 'Invalid emails found'),
               (3, 'orphan_item', 'order_items with invalid order_id')
    ) AS lines (line_number, issue, label) USING (issue)
"""


def write_issue_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the three-line text report of issue counts, then read it back and return its lines."""
    path = f"{out or new_scratch_path(spark, 'issues')}/{issue_report.REPORT_NAME}"
    issue_report.write_issue_report(issue_summary(spark, data_dir), path)
    return issue_report.read_issue_report(spark, path).select(
        "line_number", "line_text"
    )


QUARANTINE_JOB_SQL = f"""
    WITH reasoned AS (
        SELECT 'shop_customers' AS table_name, customer_id AS row_id,
               CASE WHEN {sql.is_valid_email()} THEN '' ELSE 'invalid_email' END AS reasons
        FROM shop_customers
        UNION ALL
        SELECT 'shop_orders', order_id, concat_ws(',',
            CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
            CASE WHEN order_date IS NULL THEN 'unparseable_date' END,
            CASE WHEN order_date > {sql.AS_OF} THEN 'future_order' END)
        FROM {sql.PARSED_ORDERS}
        UNION ALL
        SELECT 'order_items', item_id, concat_ws(',',
            CASE WHEN {sql.IS_ORPHAN} THEN 'orphan_item' END,
            CASE WHEN {sql.IS_INVALID_DISCOUNT} THEN 'invalid_discount' END,
            CASE WHEN quantity = 0 THEN 'zero_quantity' END,
            CASE WHEN order_id IN (SELECT order_id FROM ({FUTURE_ORDERS_SQL})) THEN 'future_order' END)
        FROM order_items
    )
    SELECT table_name, row_id,
           reasons = '' OR (table_name <> 'order_items' AND NOT contains(reasons, 'future_order')) AS kept,
           nullif(reasons, '') AS reasons
    FROM reasoned
"""


def quarantine_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write accepted and quarantined rows under the strict policy, and return each row's status and violations."""
    return quarantine_tables(
        SourceTables(spark, data_dir).shop,
        out or new_scratch_path(spark, "quarantine"),
        as_of,
    )


RELEASE_LATE_ORPHANS_SQL = f"""
    SELECT item_id, order_id, CASE WHEN count(update_id) > 0 THEN 'released' ELSE 'held' END AS outcome,
           min(updated_at) AS released_at
    FROM ({ORPHAN_ITEMS_SQL}) LEFT JOIN order_updates USING (order_id)
    GROUP BY item_id, order_id
"""


def release_late_orphans(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine orphan items, release those whose order arrives in the updates, and return each item's outcome."""
    tables = SourceTables(spark, data_dir)
    quarantine = OrphanQuarantine(spark, out or new_scratch_path(spark, "orphans"))
    quarantine.load(tables.items, tables.orders)
    quarantine.release(tables.updates)
    return quarantine.outcomes()
