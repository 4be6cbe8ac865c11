"""DuckDB SQL fragments shared by the reference statements that define each query's expected result."""

from __future__ import annotations


def parse_order_time(column: str = "order_date") -> str:
    """Return SQL that parses a timestamp in either of the two accepted formats."""
    return rf"""CASE
        WHEN regexp_matches({column}, '0000') THEN NULL
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({column}, '\d\d?-\d\d?-\d{{4}}') THEN try_strptime({column}, '%d-%m-%Y')
    END"""


def strip_whitespace(column: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({column}, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g')"


def is_valid_email(column: str = "email") -> str:
    """Return a SQL predicate that checks for a basic email address format."""
    return rf"coalesce(regexp_full_match({column}, '[^@]+@[^@]+\.[^@]+'), false)"


def net(discount: str = "discount_percent") -> str:
    """Return SQL for an order item's exact net amount after discount."""
    return f"(quantity * unit_price::DECIMAL(20, 2) * (100 - {discount}) * 0.01)"


def double(amount: str) -> str:
    """Return SQL that casts an exact amount to the nearest double."""
    return f"({amount})::VARCHAR::DOUBLE"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for an exact quotient rounded once, half away from zero, or null if the denominator is 0."""
    dividend, divisor = (
        f"(({term})::DECIMAL(30, 6) * 1000000)::HUGEINT"
        for term in (numerator, denominator)
    )
    abs_quotient = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return (
        f"(sign({dividend}) * sign({divisor}) * ({abs_quotient}))::DOUBLE / {10**scale}"
    )


AS_OF = "TIMESTAMP '2026-07-08 00:00:00'"
ORDER_MONTH = "strftime(order_date, '%Y-%m')"
IS_INVALID_DISCOUNT = "(discount_percent < 0 OR discount_percent > 100)"
IS_ORPHAN = "(order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders))"
UNITS_BOUGHT = "coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT"
UNITS_RETURNED = "coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT"

PARSED_ORDERS = (
    f"(SELECT * REPLACE ({parse_order_time()} AS order_date) FROM shop_orders)"
)
DISTINCT_ORDERS = f"(SELECT DISTINCT * FROM {PARSED_ORDERS})"
LINES = f"(SELECT *, {net()} AS net FROM order_items)"
DISTINCT_LINES = f"(SELECT DISTINCT * FROM {LINES})"
SALES = f"(SELECT * FROM {PARSED_ORDERS} JOIN {LINES} USING (order_id))"
CUSTOMER_SALES = f"(SELECT * FROM {SALES} WHERE customer_id IS NOT NULL)"

CLEAN_PRODUCTS = rf"""(
    SELECT product_id,
           nullif(array_to_string(list_transform(string_split(name, ''), lambda letter, place: CASE
               WHEN place > 1 AND regexp_matches(name[place - 1], '[\p{{Ll}}\p{{Lu}}\p{{Lt}}]') THEN lower(letter)
               ELSE upper(letter)
           END), ''), '') AS product_name,
           category, subcategory, cost_price
    FROM (SELECT *, {strip_whitespace("product_name")} AS name FROM shop_products)
)"""

BASKETS = """(
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE quantity > 0 AND product_id IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)
)"""

ORDER_VERSIONS = """(
    SELECT DISTINCT * FROM shop_orders UNION ALL BY NAME SELECT DISTINCT * FROM order_updates
)"""

CURRENT_ORDERS = f"""(
    SELECT * REPLACE ({parse_order_time()} AS order_date) FROM {ORDER_VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)"""
