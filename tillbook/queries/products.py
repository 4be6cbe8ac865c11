"""Sales and return metrics by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import products
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import SourceTables

NET_RETURNED_PRODUCTS_SQL = f"""
    SELECT product_id, {sql.UNITS_BOUGHT} AS purchased, {sql.UNITS_RETURNED} AS returned
    FROM order_items GROUP BY ALL HAVING sum(quantity) < 0
"""


def net_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with more units returned than purchased."""
    return products.net_returned_products(SourceTables(spark, data_dir).items)


CATEGORY_RETURN_RATE_SQL = f"""
    SELECT category, {sql.rounded_ratio(sql.UNITS_RETURNED, "sum(abs(quantity::BIGINT))", 4)} AS return_rate
    FROM order_items JOIN shop_products USING (product_id) GROUP BY category
"""


def category_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of units returned per category."""
    tables = SourceTables(spark, data_dir)
    return products.category_return_rate(tables.items, tables.products)


PRODUCT_RANK_IN_CATEGORY_SQL = f"""
    SELECT category, product_name, {sql.double("sum(net)")} AS total_revenue,
           (dense_rank() OVER (PARTITION BY category ORDER BY sum(net) DESC NULLS LAST))::INTEGER AS rank_in_category
    FROM {sql.LINES} JOIN {sql.CLEAN_PRODUCTS} USING (product_id) GROUP BY category, product_name
"""


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by net revenue within each category."""
    tables = SourceTables(spark, data_dir)
    return products.product_rank_in_category(tables.items, tables.products)


PRODUCT_SCORECARD_SQL = f"""
    WITH totals AS (
        SELECT product_id, category, cost_price, {sql.UNITS_BOUGHT} AS purchased, {sql.UNITS_RETURNED} AS returned,
               coalesce(sum(net), 0) AS total
        FROM shop_products LEFT JOIN {sql.LINES} USING (product_id) GROUP BY ALL
    ), shares AS (
        SELECT *, sum(greatest(total, 0)) OVER (PARTITION BY category) AS whole,
               coalesce(sum(greatest(total, 0)) OVER (
                   PARTITION BY category ORDER BY total DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
               ), 0) AS ahead
        FROM totals
    )
    SELECT product_id, category, purchased, returned, {sql.double("total")} AS revenue,
           {sql.double("total - cost_price * (purchased - returned)")} AS margin,
           CASE WHEN total <= 0 THEN 'C' WHEN ahead < 0.8 * whole THEN 'A' WHEN ahead < 0.95 * whole THEN 'B' ELSE 'C'
           END AS abc_class
    FROM shares
"""


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, revenue, margin over cost and ABC class for every product in the catalogue."""
    tables = SourceTables(spark, data_dir)
    return products.product_scorecard(tables.items, tables.products)


MATCH_RETURNS_TO_PURCHASES_SQL = f"""
    WITH lines AS (SELECT DISTINCT * FROM {sql.CUSTOMER_SALES} WHERE order_date IS NOT NULL AND product_id IS NOT NULL)
    SELECT back.item_id AS return_item_id, back.customer_id, back.product_id, sale.item_id AS purchase_item_id,
           date_diff('second', sale.order_date, back.order_date) / 86400 AS days_since_purchase
    FROM (SELECT * FROM lines WHERE quantity < 0) back
    LEFT JOIN (SELECT * FROM lines WHERE quantity > 0) sale
        ON sale.customer_id = back.customer_id AND sale.product_id = back.product_id
        AND sale.order_date <= back.order_date
    QUALIFY row_number() OVER (PARTITION BY back.item_id ORDER BY sale.order_date DESC, sale.item_id DESC) = 1
"""


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each return line to the customer's most recent purchase of the same product, if any."""
    tables = SourceTables(spark, data_dir)
    return products.match_returns_to_purchases(tables.orders, tables.items)


DISCOUNT_RESPONSE_SQL = f"""
    WITH moments AS (
        SELECT category, count(*) AS line_count, avg(x) AS mean_x, avg(y) AS mean_y,
               nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
               nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
               (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
        FROM (
            SELECT category, discount_percent AS x, quantity::BIGINT AS y
            FROM {sql.DISTINCT_LINES} JOIN shop_products USING (product_id)
            WHERE quantity > 0 AND NOT {sql.IS_INVALID_DISCOUNT}
        )
        GROUP BY category
    )
    SELECT category, line_count, mean_y - xy / xx * mean_x AS intercept, xy / xx AS slope,
           xy * xy / (xx * yy) AS r_squared
    FROM moments
"""


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of line quantity on discount percentage for each category."""
    tables = SourceTables(spark, data_dir)
    return products.discount_response(tables.items, tables.products)
