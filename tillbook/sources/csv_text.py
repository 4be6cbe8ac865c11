"""Parse a string column of CSV lines into typed columns, with per-row error reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions.dates import parse_time
from tillbook.functions.text import empty_as_null, parse_number
from tillbook.model import ITEMS, ORDERS, RAW_SCHEMAS

# Matches one field and its trailing comma. A field is either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and append the order columns and an ``error`` column. Empty lines and headers are skipped.

    The error is ``field_count`` unless there are exactly five fields, and ``bad_id`` if the order ID is missing or
    either ID is not a non-negative integer. Invalid rows keep their raw text, and their order columns are null.
    """
    schema = RAW_SCHEMAS[ORDERS]
    parsed_df = _split_fields(lines, schema).withColumns(
        {
            "has_customer": col("customer_id").isNotNull(),
            "order_id": _parse_id(col("order_id")),
            "customer_id": _parse_id(col("customer_id")),
            "order_date": parse_time(col("order_date")),
        }
    )
    has_bad_id = col("order_id").isNull() | (
        col("has_customer") & col("customer_id").isNull()
    )
    validated_df = parsed_df.withColumn(
        "error", when(~col("complete"), "field_count").when(has_bad_id, "bad_id")
    )
    is_valid = col("error").isNull()
    return validated_df.select(
        *lines.columns,
        *(when(is_valid, col(name)).alias(name) for name in schema.names),
        "error",
    )


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and append the order item columns and ``bad_fields``. Empty lines and headers are skipped.

    A field that cannot be parsed as its column's numeric type becomes null and counts as bad. All fields count as
    bad unless the line has exactly six.
    """
    schema = RAW_SCHEMAS[ITEMS]
    non_null_count = sum(col(name).isNotNull().cast("int") for name in schema.names)
    parsed_df = _split_fields(lines, schema).withColumns(
        {"filled_as_text": non_null_count}
        | {
            field.name: parse_number(col(field.name), field.dataType)
            for field in schema
        }
    )
    bad_field_count = when(
        col("complete"), col("filled_as_text") - non_null_count
    ).otherwise(len(schema))
    return parsed_df.select(
        *lines.columns, *schema.names, bad_field_count.alias("bad_fields")
    )


def _split_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split each line into one string column per ``schema`` field; all are null if the line is not ``complete``."""
    text = col("line_text")
    records_df = lines.filter(~text.isin("", ",".join(schema.names))).withColumn(
        "fields", regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN))
    )
    is_complete = size("fields") == len(schema)
    return records_df.select(
        *lines.columns,
        is_complete.alias("complete"),
        *(
            when(is_complete, _unquote(get("fields", index))).alias(name)
            for index, name in enumerate(schema.names)
        ),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return empty_as_null(
        when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
    )


def _parse_id(text: Column) -> Column:
    return regexp_extract(text, r"\A(\d++)(?:\.0)?\z", 1).try_cast("long")
