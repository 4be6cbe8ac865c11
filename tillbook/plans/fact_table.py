"""The denormalized sales fact table, partitioned by order month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.functions.dates import month_label
from tillbook.model import Shop
from tillbook.operators.joins import select_distinct_keys, filter_by_keys
from tillbook.operators.revenue import sales_facts
from tillbook.operators.sales import filter_orders_with_date
from tillbook.session import materialize
from tillbook.sources.parquet import store

# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_sales_facts(shop: Shop, path: str) -> DataFrame:
    """Overwrite the whole fact table and read it back. Filters on ``order_month`` benefit from partition pruning.

    Rows are rebalanced by month first, to split skewed months over many tasks and avoid writing small files.
    """
    return store(
        sales_facts(shop).hint("rebalance", "order_month"), path, "order_month"
    )


def reload_sales_month(shop: Shop, path: str, month: str | None) -> None:
    """Overwrite only the partition for ``month`` (``yyyy-MM``, or None for lines without a month).

    The partition directory is written directly, so it is cleared even if the month no longer has any lines. Lines from
    other months are filtered out before any deduplication or join.
    """
    if month is not None:
        month = datetime.strptime(month, "%Y-%m").date().isoformat()[:-3]
    store(
        sales_facts(filter_shop_by_month(shop, month)).drop("order_month"),
        f"{path}/order_month={month or _NULL_PARTITION}",
    )


def filter_shop_by_month(shop: Shop, month: str | None) -> Shop:
    """Filter the shop's orders and lines to one ``yyyy-MM`` month, or to those without a month if None."""
    orders = materialize(
        shop.orders.filter(month_label("order_date").eqNullSafe(lit(month))).distinct()
    )
    if month is not None:
        return shop._replace(
            orders=orders, items=filter_by_keys(shop.items, orders, "order_id")
        )
    undated_items = shop.items.join(
        select_distinct_keys(filter_orders_with_date(shop.orders), "order_id"),
        "order_id",
        "left_anti",
    )
    return shop._replace(orders=orders, items=undated_items)
