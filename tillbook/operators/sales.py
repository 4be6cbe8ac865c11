"""Joins and aggregations of order lines by order and product. All revenue analyses build on these.

Source duplicates affect the totals: a duplicate line counts each time, and a duplicate order row multiplies its lines.
Duplicates are counted rather than joined, so they cause no join fan-out. Pass tables through
``audits.deduplicate_rows`` first to count everything once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, lit

from tillbook.functions.money import net, units_bought, units_returned


def filter_orders_with_customer(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``customer_id``, avoiding data skew on the null key."""
    return orders.filter(col("customer_id").isNotNull())


def filter_orders_with_date(orders: DataFrame) -> DataFrame:
    """Return orders with a successfully parsed (non-null) ``order_date``."""
    return orders.filter(col("order_date").isNotNull())


def filter_purchases(items: DataFrame) -> DataFrame:
    """Return purchase lines: those with a positive quantity and a non-null ``product_id``."""
    return items.filter((col("quantity") > 0) & col("product_id").isNotNull())


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` and add the row count as ``copies``. Rows that share a key must be identical."""
    value_aggs = [any_value(name).alias(name) for name in df.columns if name != key]
    return df.groupBy(key).agg(*value_aggs, count("*").alias("copies"))


def deduplicate_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Return distinct order lines, selecting only ``item_id`` and the given columns."""
    return items.select("item_id", *columns).distinct()


def sum_distinct_lines_by_order(items: DataFrame) -> DataFrame:
    """Return ``order_id, revenue``, summed over deduplicated lines."""
    lines = deduplicate_lines(
        items, "order_id", "quantity", "unit_price", "discount_percent"
    )
    return lines.groupBy("order_id").agg(F.sum(net()).alias("revenue"))


def compute_order_totals(
    orders: DataFrame, items: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Return one row per order with its original columns, ``copies`` and exact ``revenue``.

    Orders without lines are excluded unless ``keep_empty`` is set, in which case ``has_lines`` is false for them.
    Both sides are pre-aggregated to one row per order before their only shuffle, which the join reuses.
    """
    per_order = items.groupBy("order_id").agg(
        F.sum(net()).alias("revenue"), lit(True).alias("has_lines")
    )
    joined = deduplicate_with_counts(orders, "order_id").join(
        per_order, "order_id", "left" if keep_empty else "inner"
    )
    return joined.withColumns(
        {
            "revenue": col("revenue") * col("copies"),
            "has_lines": col("has_lines").isNotNull(),
        }
    )


def compute_customer_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``customer_id`` and lifetime ``revenue`` for each customer who has an order with lines."""
    return (
        filter_orders_with_customer(compute_order_totals(orders, items))
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    )


def line_aggregates() -> list[Column]:
    """Return the ``purchased``, ``returned`` and ``revenue`` aggregate expressions for order lines."""
    return [
        F.sum(units_bought()).alias("purchased"),
        F.sum(units_returned()).alias("returned"),
        F.sum(net()).alias("revenue"),
    ]


def compute_product_totals(items: DataFrame) -> DataFrame:
    """Return ``product_id, purchased, returned, revenue``. Orders are not joined, so orphan lines are included.

    Aggregating before the catalogue join avoids shuffling individual lines, even for heavily skewed products.
    """
    return items.groupBy("product_id").agg(*line_aggregates())
