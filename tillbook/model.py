"""Table names, declared schemas and a container for the shop's four main tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ITEMS = "order_items"
UPDATES = "order_updates"
CSV_LINES = "csv_lines"
REQUESTS = "report_requests"
ORDER_ARRIVALS = "order_arrivals"
ITEM_ARRIVALS = "item_arrivals"

SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)

# Order statuses and customer types as they appear in the source data.
STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")

_ID = LongType()
_TEXT = StringType()
_PRICE = DecimalType(12, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw table schemas: order timestamps are strings in mixed formats.
RAW_SCHEMAS = {
    CUSTOMERS: _build_schema(
        customer_id=_ID,
        customer_name=_TEXT,
        email=_TEXT,
        registration_date=DateType(),
        customer_type=_TEXT,
    ),
    PRODUCTS: _build_schema(
        product_id=_ID,
        product_name=_TEXT,
        category=_TEXT,
        subcategory=_TEXT,
        cost_price=_PRICE,
    ),
    ORDERS: _build_schema(
        order_id=_ID, customer_id=_ID, order_date=_TEXT, status=_TEXT, region_code=_TEXT
    ),
    ITEMS: _build_schema(
        item_id=_ID,
        order_id=_ID,
        product_id=_ID,
        quantity=IntegerType(),
        unit_price=_PRICE,
        discount_percent=DecimalType(5, 2),
    ),
    UPDATES: _build_schema(
        update_id=_ID,
        order_id=_ID,
        customer_id=_ID,
        order_date=_TEXT,
        status=_TEXT,
        region_code=_TEXT,
        updated_at=TimestampNTZType(),
    ),
    CSV_LINES: _build_schema(line_id=_ID, feed=_TEXT, line_text=_TEXT),
    REQUESTS: _build_schema(
        request_id=_ID, report_type=_TEXT, start_date=_TEXT, end_date=_TEXT
    ),
    ORDER_ARRIVALS: _build_schema(
        arrival_id=_ID, order_id=_ID, arrived_at=TimestampNTZType()
    ),
    ITEM_ARRIVALS: _build_schema(
        arrival_id=_ID, item_id=_ID, arrived_at=TimestampNTZType()
    ),
}

# Cleaned table schemas: order timestamps are parsed and have no time zone.
CLEAN_SCHEMAS = {name: RAW_SCHEMAS[name] for name in SHOP_TABLES} | {
    ORDERS: _build_schema(
        order_id=_ID,
        customer_id=_ID,
        order_date=TimestampNTZType(),
        status=_TEXT,
        region_code=_TEXT,
    )
}


class Shop(NamedTuple):
    """The four main tables. Orders reference customers, and items (order lines) reference orders and products."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def build(cls, get_table: Callable[[str], DataFrame]) -> Shop:
        """Build a ``Shop`` by calling ``get_table`` with each table name."""
        return cls(*map(get_table, SHOP_TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four DataFrames keyed by table name."""
        return dict(zip(SHOP_TABLES, self))
