"""Data quality audits for incoming data: duplicates, column profiles, referential integrity and price outliers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from tillbook.functions.dates import (
    ORDER_TIMESTAMP_FORMATS,
    truncate_to_day,
    parse_time,
)
from tillbook.functions.money import net, zero_if_null, amounts_as_doubles
from tillbook.functions.text import is_valid_email
from tillbook.model import Shop
from tillbook.operators import windows
from tillbook.operators.joins import select_distinct_keys, build_lookup, filter_by_keys
from tillbook.operators.quality import (
    capped_discount,
    has_invalid_discount,
    with_order_found,
)
from tillbook.operators.sales import (
    deduplicate_with_counts,
    deduplicate_lines,
    filter_orders_with_customer,
)
from tillbook.session import (
    materialize_in_small_partitions,
    materialize,
    create_literal_df,
    estimate_partition_count,
)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on the first column, keeping one full row per key and its input row count in ``copies``.

    Nearly all rows are unique, so map-side aggregation would hold a task's entire input in memory. Duplicates are
    pre-aggregated only within each Arrow batch, which is enough to stop a hot key from overloading one task.
    """
    key, *value_columns = df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = pc.value_counts(batch[key]).flatten()
            yield batch.take(pc.index_in(keys, value_set=batch[key])).append_column(
                "copies", counts
            )

    preaggregated = df.mapInArrow(
        deduplicate_batches, df.withColumn("copies", lit(1).cast("long")).schema
    )
    grouped = preaggregated.repartition(estimate_partition_count(df), key).groupBy(key)
    return grouped.agg(
        *(any_value(name).alias(name) for name in value_columns),
        F.sum("copies").alias("copies"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, top value frequency and, for strings,
    maximum length. Each table is scanned once."""
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        string_values = array(*(col(name).cast("string") for name in df.columns))
        unpivoted = df.select(posexplode(string_values).alias("column_number", "value"))
        unpivoted_dfs.append(
            unpivoted.withColumn(
                "column_number", col("column_number") + len(column_metadata)
            )
        )
        column_metadata += [
            (table_name, name, data_type == "string") for name, data_type in df.dtypes
        ]

    value_counts = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("column_number", "value")
        .count()
    )
    is_null = col("value").isNull()
    column_stats = value_counts.groupBy("column_number").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(when(~is_null, col("count"))).alias("top_count"),
        F.max(length("value")).alias("max_length"),
    )
    metadata_df = create_literal_df(
        column_stats.sparkSession,
        [(index, *metadata) for index, metadata in enumerate(column_metadata)],
        "column_number int, table_name string, column_name string, is_text boolean",
    )
    return metadata_df.join(column_stats, "column_number", "left").select(
        "table_name",
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def profile_order_date_formats(raw_orders: DataFrame) -> DataFrame:
    """Profile raw order timestamps to detect format drift in a source.

    Returns one row per ``shape`` (digit runs masked as 9, letter runs as a) and ``layout`` (the format that parses
    the value, or null if none does).
    """
    raw_date = col("order_date")
    pattern = regexp_replace(regexp_replace(raw_date, r"\d+", "9"), r"\p{L}+", "a")
    format_name = coalesce(
        *(
            when(fmt.parse(raw_date).isNotNull(), fmt.name)
            for fmt in ORDER_TIMESTAMP_FORMATS
        )
    )
    return raw_orders.groupBy(pattern.alias("shape"), format_name.alias("layout")).agg(
        count("*").alias("row_count"),
        F.min(parse_time(raw_date)).alias("earliest"),
        F.max(parse_time(raw_date)).alias("latest"),
    )


def build_cleaning_audit(shop: Shop) -> DataFrame:
    """Return an audit record for each row of the four cleaned tables, with the columns cleaning may have changed
    (``order_date``, ``product_name``) and the row's ``issue`` in the issue report, if any.
    """

    def flag_issue(name: str, condition: Column) -> Column:
        return when(condition, name).alias("issue")

    audited = Shop(
        shop.customers.select(
            "customer_id", flag_issue("invalid_email", ~is_valid_email(col("email")))
        ),
        shop.products.select("product_id", "product_name"),
        shop.orders.select(
            "order_id",
            "order_date",
            flag_issue("missing_customer", col("customer_id").isNull()),
        ),
        with_order_found(shop.items, shop.orders).select(
            "item_id", flag_issue("orphan_item", ~col("order_found"))
        ),
    )
    audit_dfs = [
        df.withColumnRenamed(df.columns[0], "row_id").withColumn(
            "table_name", lit(table_name)
        )
        for table_name, df in audited.by_name().items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), audit_dfs
    )
    return combined.select(
        "table_name", "row_id", "order_date", "product_name", "issue"
    )


def broken_references(shop: Shop) -> DataFrame:
    """Return ``issue, row_id`` for orders that have an unknown customer, have no lines or predate the customer's
    registration, and for lines with an unknown product. Duplicate rows are reported once.
    """
    accounts = shop.customers.select(
        "customer_id", "registration_date", lit(True).alias("registered")
    )
    orders = select_distinct_keys(
        filter_orders_with_customer(shop.orders),
        "order_id",
        "customer_id",
        truncate_to_day("order_date").alias("day"),
    )
    account_issue = when(col("registered").isNull(), "unknown_customer").when(
        col("day") < col("registration_date"), "order_before_registration"
    )
    account_checks = orders.join(accounts, "customer_id", "left").select(
        account_issue.alias("issue"), "order_id"
    )

    order_ids = shop.orders.select("order_id", lit(False).alias("has_lines"))
    order_ids = order_ids.union(shop.items.select("order_id", lit(True)).dropna())
    empty_orders = (
        order_ids.groupBy("order_id")
        .agg(F.max("has_lines").alias("has_lines"))
        .filter(~col("has_lines"))
    )
    order_issues = account_checks.union(
        empty_orders.select(lit("order_without_lines"), "order_id")
    )
    unmatched_items = (
        shop.items.join(shop.products, "product_id", "left_anti")
        .select("item_id")
        .distinct()
    )
    return (
        materialize_in_small_partitions(order_issues.filter(col("issue").isNotNull()))
        .union(unmatched_items.select(lit("unknown_product"), "item_id"))
        .toDF("issue", "row_id")
    )


def find_price_outliers(
    items: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return lines priced above ``median * factor`` or below ``median / factor``, using each product's exact median.

    Products with fewer than ``min_lines`` priced lines have no reliable baseline and are skipped. Duplicate rows are
    counted once.
    """
    priced_items = items.dropna(subset=["product_id", "unit_price"]).select(
        "item_id", "product_id", "unit_price"
    )
    # Skip the sort for products whose maximum price is within the factor of their minimum: they have no outliers.
    price_ranges = priced_items.groupBy("product_id").agg(
        (F.max("unit_price") > F.min("unit_price") * factor).alias("is_wide")
    )
    priced_items = filter_by_keys(
        priced_items, materialize(price_ranges.filter("is_wide")), "product_id"
    )
    ranked = windows.sliced_window(
        deduplicate_lines(priced_items, "product_id", "unit_price").drop("item_id"),
        ["product_id"],
        ["unit_price"],
        place=windows.row_number(),
        lines=windows.group_size(),
    )
    line_count = col("lines")
    median_rows = ranked.filter(
        (line_count >= min_lines)
        & (2 * col("place")).between(line_count, line_count + 2)
    )
    medians = materialize(
        median_rows.groupBy("product_id").agg(avg("unit_price").alias("median_price"))
    )

    price = col("unit_price")
    median = col("median_price")
    outliers = priced_items.join(medians, "product_id").filter(
        (price > median * factor) | (price * factor < median)
    )
    return select_distinct_keys(
        outliers, *priced_items.columns, *amounts_as_doubles("median_price")
    )


def compare_discount_policies(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compare revenue per category when invalid discounts are kept, excluded or capped."""
    is_invalid = has_invalid_discount()
    revenue_exprs = {
        "revenue_kept": net(),
        "revenue_excluded": when(~is_invalid, net()),
        "revenue_capped": net(capped_discount()),
    }
    product_totals = items.groupBy("product_id").agg(
        count_if(is_invalid).alias("invalid_lines"),
        *(F.sum(amount).alias(name) for name, amount in revenue_exprs.items()),
    )
    return (
        product_totals.join(products, "product_id")
        .groupBy("category")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("invalid_lines", *revenue_exprs)
            )
        )
        .select("category", "invalid_lines", *amounts_as_doubles(*revenue_exprs))
    )


def reconcile_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Break down line counts and revenue by join match status to explain why totals differ between analyses.

    Category metrics require a known product, regional metrics an order, and customer metrics an order with a customer.
    ``repeat_revenue`` is the extra revenue that duplicate order rows add in any join to orders.
    """
    order_lookup = build_lookup(
        orders,
        "order_id",
        isnotnull("customer_id").alias("has_customer"),
        copies=count("*"),
    )
    product_lookup = products.select("product_id", lit(True).alias("catalogued"))
    has_customer = col("has_customer")
    order_link = (
        when(has_customer, "customer")
        .when(~has_customer, "no_customer")
        .otherwise("no_order")
    )
    subtotals = (
        items.join(order_lookup, "order_id", "left")
        .join(product_lookup, "product_id", "left")
        .groupBy(
            order_link.alias("order_link"),
            col("catalogued").isNotNull().alias("product_known"),
            "copies",
        )
        .agg(count("*").alias("line_count"), F.sum(net()).alias("revenue"))
    )
    return subtotals.groupBy("order_link", "product_known").agg(
        F.sum("line_count").alias("line_count"),
        zero_if_null(F.sum("revenue")).cast("double").alias("revenue"),
        zero_if_null(F.sum(col("revenue") * (col("copies") - 1)))
        .cast("double")
        .alias("repeat_revenue"),
    )
