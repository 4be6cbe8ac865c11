"""Source table cleaning, CSV ingestion and CSV export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.model import CSV_LINES, ITEMS, ORDERS, PRODUCTS
from tillbook.operators import audits, cleaning, defects
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import SourceTables
from tillbook.session import run_concurrently, new_scratch_path
from tillbook.sources.csv_files import read_csv_table, write_csv_table
from tillbook.sources.csv_text import parse_item_lines, parse_order_lines
from tillbook.sources.parquet import store, write_raw_tables

CLEAN_ORDERS_SQL = (
    f"SELECT *, customer_id IS NULL AS customer_missing FROM {sql.PARSED_ORDERS}"
)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order rows with ``order_date`` parsed as a timestamp and missing customers flagged."""
    return cleaning.clean_orders(SourceTables(spark, data_dir).raw(ORDERS))


CLEAN_PRODUCTS_SQL = f"SELECT * FROM {sql.CLEAN_PRODUCTS}"


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with trimmed, title-cased names."""
    return cleaning.clean_products(SourceTables(spark, data_dir).raw(PRODUCTS))


DROP_REPEATED_ROWS_SQL = """
    SELECT 'shop_orders' AS table_name, order_id AS row_id, count(*) AS copies FROM shop_orders GROUP BY order_id
    UNION ALL
    SELECT 'order_items', item_id, count(*) FROM order_items GROUP BY item_id
"""


def drop_repeated_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write orders and order lines deduplicated to one whole row per ID, and return the source row count per ID."""
    out = out or new_scratch_path(spark, "distinct-rows")

    def write_deduplicated(table: str) -> DataFrame:
        stored = store(
            audits.deduplicate_rows(SourceTables(spark, data_dir).raw(table)),
            f"{out}/{table}",
        )
        return stored.select(
            lit(table).alias("table_name"), stored[0].alias("row_id"), "copies"
        )

    orders, items = run_concurrently(
        spark, [partial(write_deduplicated, table) for table in (ORDERS, ITEMS)]
    )
    return orders.union(items)


INJECT_DEFECTS_SQL = f"""
    SELECT 'broken_email' AS defect, customer_id AS row_id, replace(replace(email, '@', ''), '.com', '') AS new_value
    FROM shop_customers WHERE customer_id % 50 = 0
    UNION ALL
    SELECT 'messy_name', product_id, '  ' || lower(product_name) || '   ' FROM shop_products WHERE product_id % 10 = 0
    UNION ALL
    SELECT 'missing_customer', order_id, NULL FROM shop_orders WHERE (order_id % 20 + 20) % 20 = 7
    UNION ALL
    SELECT 'day_first_date', order_id,
           coalesce(CASE WHEN contains(order_date, ':') THEN strftime({sql.parse_order_time()}, '%d-%m-%Y') END, order_date)
    FROM shop_orders WHERE (order_id % 20 + 20) % 20 = 3
    UNION ALL
    SELECT 'orphan_item', item_id, (-item_id)::VARCHAR FROM order_items WHERE item_id % 100 = 0
    UNION ALL
    SELECT 'negated_quantity', item_id, (-quantity::BIGINT)::VARCHAR
    FROM order_items WHERE (item_id % 100 + 100) % 100 IN (1, 2, 3)
    UNION ALL
    SELECT 'invalid_discount', item_id, '110.00' FROM order_items WHERE item_id % 7 = 0
"""


def inject_defects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a copy of the four raw tables with seven known defect types injected, and return the change log."""
    raw = SourceTables(spark, data_dir).raw_shop
    write_raw_tables(
        defects.inject_defects(raw), out or new_scratch_path(spark, "dirtied")
    )
    return defects.build_defect_log(raw)


def _read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return (
        SourceTables(spark, data_dir)
        .raw(CSV_LINES)
        .filter(col("feed") == feed)
        .drop("feed")
    )


def _fields_sql(feed: str, header: str) -> str:
    return f"""(
        SELECT line_id, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda text: nullif(CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '""', '"') ELSE text END, '')
        ) AS fields
        FROM csv_lines WHERE feed = '{feed}' AND line_text NOT IN ('', '{header}')
    )"""


READ_ORDERS_CSV_SQL = rf"""
    WITH numbered AS (
        SELECT *, list_transform(fields, lambda text: TRY_CAST(regexp_extract(text, '^(\d+)(\.0)?$', 1) AS BIGINT)) ids
        FROM {_fields_sql("orders", "order_id,customer_id,order_date,status,region_code")}
    ), checked AS (
        SELECT *, CASE WHEN len(fields) <> 5 THEN 'field_count'
                       WHEN ids[1] IS NULL OR (fields[2] IS NOT NULL AND ids[2] IS NULL) THEN 'bad_id' END AS error
        FROM numbered
    )
    SELECT line_id, ids[1] AS order_id, ids[2] AS customer_id, {sql.parse_order_time("fields[3]")} AS order_date,
           fields[4] AS status, fields[5] AS region_code, error
    FROM checked WHERE error IS NULL
    UNION ALL BY NAME
    SELECT line_id, error FROM checked WHERE error IS NOT NULL
"""


def read_orders_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse a branch's orders CSV feed into typed rows with a nullable error column. Rejected lines are also written
    out with their raw text."""
    parsed = parse_order_lines(_read_feed(spark, data_dir, "orders"))
    rejected = parsed.select("line_id", "line_text", "error").dropna(subset=["error"])
    store(rejected, out or new_scratch_path(spark, "rejected-lines"))
    return parsed.drop("line_text")


READ_ITEMS_CSV_SQL = rf"""
    WITH numbers AS (
        SELECT line_id, fields,
               list_transform(fields, lambda text: regexp_extract(text, '^(-?\d+)(\.0+)?$', 1)) AS wholes,
               list_transform(fields, lambda text: regexp_extract(text, '^(-?\d+(\.\d{{1,3}})?)\d*$', 1)) AS decimals
        FROM (
            SELECT line_id, CASE WHEN len(fields) = 6 THEN fields END AS fields
            FROM {_fields_sql("order_items", "item_id,order_id,product_id,quantity,unit_price,discount_percent")}
        )
    )
    SELECT line_id, TRY_CAST(wholes[1] AS BIGINT) AS item_id, TRY_CAST(wholes[2] AS BIGINT) AS order_id,
           TRY_CAST(wholes[3] AS BIGINT) AS product_id, TRY_CAST(wholes[4] AS INTEGER) AS quantity,
           TRY_CAST(decimals[5] AS DECIMAL(12, 2)) AS unit_price,
           TRY_CAST(decimals[6] AS DECIMAL(5, 2)) AS discount_percent,
           coalesce(
               list_count(fields) - list_count([item_id, order_id, product_id, quantity, unit_price, discount_percent]),
               6
           )::INTEGER AS bad_fields
    FROM numbers
"""


def read_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a branch's order items CSV feed into exact numeric types, counting the unparseable fields per row."""
    return parse_item_lines(_read_feed(spark, data_dir, "order_items")).drop(
        "line_text"
    )


WRITE_CUSTOMERS_CSV_SQL = """
    SELECT customer_id, nullif(customer_name, '') AS customer_name, nullif(email, '') AS email, registration_date,
           nullif(customer_type, '') AS customer_type
    FROM shop_customers
"""


def write_customers_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export customers to CSV twice, overwriting the first export, and read the result back."""
    customers = SourceTables(spark, data_dir).customers
    out = out or new_scratch_path(spark, "customers-csv")
    for _ in range(2):
        write_csv_table(customers, out)
    return read_csv_table(spark, out, customers.schema)
