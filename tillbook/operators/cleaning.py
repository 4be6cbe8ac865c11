"""Idempotent cleaning transformations that require no shuffle and drop no rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tillbook.functions.dates import (
    ORDER_TIMESTAMP_FORMATS,
    TimestampFormat,
    parse_time,
)
from tillbook.functions.text import empty_as_null, strip_whitespace, title_case
from tillbook.model import Shop


def normalize_timestamps(
    df: DataFrame,
    column: str,
    formats: Sequence[TimestampFormat] = ORDER_TIMESTAMP_FORMATS,
) -> DataFrame:
    """Parse a string column into timestamps without a time zone. Values that match no format become null."""
    if not _is_string_column(df, column):
        return df
    return df.withColumn(column, parse_time(col(column), formats))


def flag_missing_keys(df: DataFrame, column: str, flag_column: str) -> DataFrame:
    """Add ``flag_column``, true where the key is missing. Empty strings count as missing and become null."""
    if _is_string_column(df, column):
        df = df.withColumn(column, empty_as_null(col(column)))
    return df.withColumn(flag_column, col(column).isNull())


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse ``order_date`` and add a ``customer_missing`` flag."""
    return flag_missing_keys(
        normalize_timestamps(orders, "order_date"), "customer_id", "customer_missing"
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Trim and title-case product names. Blank names become null."""
    return products.withColumn(
        "product_name", title_case(empty_as_null(strip_whitespace(col("product_name"))))
    )


def clean_tables(raw: Shop) -> Shop:
    """Return the four tables with order timestamps parsed and product names normalized. No columns are added."""
    return raw._replace(
        products=clean_products(raw.products),
        orders=normalize_timestamps(raw.orders, "order_date"),
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)
