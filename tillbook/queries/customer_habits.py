"""Customer ordering patterns and account linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import accounts, customer_habits
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import SourceTables

NEVER_DELIVERED_CUSTOMERS_SQL = """
    SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL
    EXCEPT
    SELECT customer_id FROM shop_orders WHERE status = 'DELIVERED'
"""


def never_delivered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have ordered but never had an order delivered."""
    return customer_habits.never_delivered_customers(
        SourceTables(spark, data_dir).orders
    )


ORDER_GAP_RISK_SQL = f"""
    SELECT customer_id, order_date, previous_order_date, seconds / 86400 AS days_gap,
           CASE WHEN sum(seconds - 30 * 86400) OVER (PARTITION BY customer_id) > 0 THEN 'At Risk' ELSE 'Normal' END
               AS risk_flag
    FROM (
        SELECT *, lag(order_date) OVER history AS previous_order_date,
               date_diff('second', previous_order_date, order_date) AS seconds
        FROM {sql.PARSED_ORDERS} WHERE customer_id IS NOT NULL
        WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST)
    )
"""


def order_gap_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each customer's consecutive orders, flagging customers with a mean gap over 30 days."""
    return customer_habits.order_gap_risk(SourceTables(spark, data_dir).orders)


CATEGORY_SHIFT_SQL = f"""
    SELECT customer_id,
           first(category ORDER BY order_date NULLS FIRST, product_id) AS first_category,
           first(category ORDER BY order_date DESC NULLS LAST, product_id) AS last_category,
           if(first_category <> last_category, 'Yes', 'No') AS category_shift
    FROM {sql.CUSTOMER_SALES} JOIN shop_products USING (product_id) GROUP BY customer_id
"""


def category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and latest product category, and whether they differ."""
    tables = SourceTables(spark, data_dir)
    return customer_habits.category_shift(tables.orders, tables.items, tables.products)


CATEGORY_TRANSITIONS_SQL = f"""
    WITH visits AS (
        SELECT customer_id, order_date, order_id, category
        FROM (SELECT DISTINCT * FROM {sql.CUSTOMER_SALES}) JOIN shop_products USING (product_id)
        WHERE order_date IS NOT NULL AND quantity > 0 AND category IS NOT NULL
        GROUP BY customer_id, order_date, order_id, category
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sum(quantity) DESC, category) = 1
    ), steps AS (
        SELECT lag(category) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS from_category,
               category AS to_category
        FROM visits
    )
    SELECT from_category, to_category, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
    FROM steps WHERE from_category IS NOT NULL GROUP BY from_category, to_category
"""


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category transition counts and shares across each customer's consecutive orders."""
    tables = SourceTables(spark, data_dir)
    return customer_habits.category_transitions(
        tables.orders, tables.items, tables.products
    )


LINKED_CUSTOMER_ACCOUNTS_SQL = f"""
    WITH RECURSIVE people AS (
        SELECT customer_id, registration_date, lower(trim(email, ' ')) AS email,
               nullif(lower(trim(customer_name, ' ')), '') AS name
        FROM shop_customers
    ), links AS (
        SELECT a.customer_id AS one, b.customer_id AS other
        FROM people a JOIN people b USING (email) WHERE {sql.is_valid_email()}
        UNION
        SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (name, registration_date)
    ), reachable AS (
        SELECT customer_id, customer_id AS reached FROM shop_customers
        UNION
        SELECT customer_id, other FROM reachable JOIN links ON one = reached
    )
    SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
"""


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a connected component, matching on email or on name and registration date."""
    return accounts.link_customer_accounts(SourceTables(spark, data_dir).customers)
