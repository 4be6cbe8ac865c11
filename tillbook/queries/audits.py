"""Source data audits that supplement the fixed data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillbook.model import ORDERS, RAW_SCHEMAS, SHOP_TABLES
from tillbook.operators import audits
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import SourceTables

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({field.name}) AS n FROM {table} GROUP BY {field.name}))
               AS top_count,
           {f"max(length({field.name}))" if field.dataType == StringType() else "NULL"}::INTEGER AS max_length
    FROM {table}
    """ for table in SHOP_TABLES for field in RAW_SCHEMAS[table])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, cardinality, skew and string length for every column of the four raw tables."""
    return audits.profile_columns(SourceTables(spark, data_dir).raw_shop.by_name())


ORDER_DATE_LAYOUTS_SQL = rf"""
    SELECT regexp_replace(regexp_replace(order_date, '\d+', '9', 'g'), '\p{{L}}+', 'a', 'g') AS shape,
           CASE WHEN parsed IS NULL THEN NULL WHEN contains(order_date, ':') THEN 'yyyy-M-d H:m:s' ELSE 'd-M-yyyy' END
               AS layout,
           count(*) AS row_count, min(parsed) AS earliest, max(parsed) AS latest
    FROM (SELECT order_date, {sql.parse_order_time()} AS parsed FROM shop_orders)
    GROUP BY ALL
"""


def order_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw order date formats and report which ones the cleaning step can parse."""
    return audits.profile_order_date_formats(SourceTables(spark, data_dir).raw(ORDERS))


BROKEN_REFERENCES_SQL = f"""
    SELECT 'unknown_customer' AS issue, order_id AS row_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION
    SELECT 'order_without_lines', order_id FROM shop_orders ANTI JOIN order_items USING (order_id)
    UNION
    SELECT 'order_before_registration', order_id
    FROM {sql.PARSED_ORDERS} JOIN shop_customers USING (customer_id) WHERE order_date::DATE < registration_date
    UNION
    SELECT 'unknown_product', item_id FROM order_items ANTI JOIN shop_products USING (product_id)
"""


def find_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown customers and products, orders without lines, and orders that predate customer registration."""
    return audits.broken_references(SourceTables(spark, data_dir).shop)


PRICE_OUTLIER_LINES_SQL = f"""
    SELECT item_id, product_id, unit_price, {sql.double("usual")} AS median_price
    FROM (
        SELECT *, median(unit_price::DECIMAL(20, 3)) OVER product AS usual, count(*) OVER product AS lines
        FROM {sql.DISTINCT_LINES} WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
        WINDOW product AS (PARTITION BY product_id)
    )
    WHERE lines >= 5 AND (unit_price > 3 * usual OR 3 * unit_price < usual)
"""


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines priced above three times, or below a third of, the product's median price."""
    return audits.find_price_outliers(SourceTables(spark, data_dir).items)


_CAPPED_DISCOUNT = "CASE WHEN discount_percent < 0 THEN 0 WHEN discount_percent > 100 THEN 100 ELSE discount_percent END"

DISCOUNT_POLICY_REVENUE_SQL = f"""
    SELECT category, count(*) FILTER ({sql.IS_INVALID_DISCOUNT}) AS invalid_lines,
           {sql.double("coalesce(sum(net), 0)")} AS revenue_kept,
           {sql.double(f"coalesce(sum(net) FILTER (NOT {sql.IS_INVALID_DISCOUNT}), 0)")} AS revenue_excluded,
           {sql.double(f"coalesce(sum({sql.net(_CAPPED_DISCOUNT)}), 0)")} AS revenue_capped
    FROM {sql.LINES} JOIN shop_products USING (product_id)
    GROUP BY category
"""


def discount_policy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per category with invalid discounts kept, excluded and capped."""
    tables = SourceTables(spark, data_dir)
    return audits.compare_discount_policies(tables.items, tables.products)


REVENUE_RECONCILIATION_SQL = f"""
    SELECT CASE WHEN copies IS NULL THEN 'no_order' WHEN customer_id IS NULL THEN 'no_customer' ELSE 'customer' END
               AS order_link,
           coalesce(product_id IN (SELECT product_id FROM shop_products), false) AS product_known,
           count(*) AS line_count,
           {sql.double("coalesce(sum(net), 0)")} AS revenue,
           {sql.double("coalesce(sum(net * (copies - 1)), 0)")} AS repeat_revenue
    FROM {sql.LINES}
    LEFT JOIN (SELECT order_id, customer_id, count(*) AS copies FROM shop_orders GROUP BY ALL) USING (order_id)
    GROUP BY 1, 2
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down line counts and revenue by order, customer and product match to reconcile totals across analyses."""
    tables = SourceTables(spark, data_dir)
    return audits.reconcile_revenue(tables.orders, tables.items, tables.products)
