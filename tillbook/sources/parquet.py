"""Read and write raw Parquet tables and the cleaned tables used by analyses and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import DayRange, in_day_ranges, truncate_to_month
from tillbook.model import CLEAN_SCHEMAS, ITEMS, ORDERS, RAW_SCHEMAS, Shop
from tillbook.operators.joins import build_lookup
from tillbook.session import run_concurrently
from tillbook.sources import files

_MONTH_COLUMN = "order_month"
_WRITE_OPTIONS = {
    # Each task splits its sorted orders into files with contiguous time ranges, without a shuffle.
    ORDERS: {"maxRecordsPerFile": "250000"},
    # These IDs have high cardinality, so dictionary encoding only wastes time and space.
    ITEMS: {
        f"parquet.enable.dictionary#{name}": "false" for name in ("item_id", "order_id")
    },
}


def read_raw_table(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Read the raw table at ``<directory>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
        f"{directory}/{table_name}.parquet"
    )


def store(rows: DataFrame, path: str, *partition_by: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    files.check_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.options(**options)
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression="zstd",
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_raw_tables(raw_tables: Shop, directory: str) -> None:
    """Write the four raw tables in the layout that ``read_raw_table`` expects."""
    writes = [
        partial(store, df, f"{directory}/{name}.parquet")
        for name, df in raw_tables.by_name().items()
    ]
    run_concurrently(raw_tables.orders.sparkSession, writes)


def store_tables(shop: Shop, root: str) -> Shop:
    """Create or overwrite the four cleaned tables under ``root`` and return DataFrames that read from them.

    Each orders file covers a contiguous time range, so filters on ``order_date`` can skip files using Parquet
    statistics. Line items have no timestamp, so they are partitioned by order month for pruning in ``open_tables``.
    """
    order_months = build_lookup(
        shop.orders,
        "order_id",
        **{_MONTH_COLUMN: F.min(truncate_to_month("order_date"))},
    )
    output_tables = shop._replace(
        orders=shop.orders.sortWithinPartitions("order_date"),
        items=shop.items.join(order_months, "order_id", "left").select(
            *shop.items.columns, _MONTH_COLUMN
        ),
    )
    writes = [
        partial(
            store,
            df,
            f"{root}/{name}",
            *({_MONTH_COLUMN} & set(df.columns)),
            **_WRITE_OPTIONS.get(name, {}),
        )
        for name, df in output_tables.by_name().items()
    ]
    run_concurrently(shop.orders.sparkSession, writes)
    return open_tables(shop.orders.sparkSession, root)


def open_tables(
    spark: SparkSession, root: str, day_ranges: Sequence[DayRange] | None = None
) -> Shop:
    """Read the four cleaned tables written under ``root`` by this or an earlier run.

    If ``day_ranges`` is given, filter orders to those ranges and prune line items to the overlapping month partitions.
    """

    def read_table(name: str) -> DataFrame:
        schema = CLEAN_SCHEMAS[name]
        df = spark.read.schema(f"{schema.toDDL()}, {_MONTH_COLUMN} date").parquet(
            f"{root}/{name}"
        )
        if name == ORDERS and day_ranges is not None:
            df = df.filter(in_day_ranges(col("order_date"), day_ranges))
        if name == ITEMS and day_ranges is not None:
            predicates = (
                col(_MONTH_COLUMN).between(truncate_to_month(r.first_day), r.last_day)
                for r in day_ranges
            )
            df = df.filter(reduce(or_, predicates, lit(False)))
        return df.select(*schema.names)

    return Shop.build(read_table)


def query_tables(
    spark: SparkSession,
    root: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register the stored tables as temporary views under their own names and run a Spark SQL query.

    Spark binds ``parameters`` to the ``:name`` markers, which prevents SQL injection through their values.
    """
    for name, df in open_tables(spark, root).by_name().items():
        df.createOrReplaceTempView(name)
    return spark.sql(
        sql,
        args={
            name: _to_sql_parameter(spark, value)
            for name, value in (parameters or {}).items()
        },
    )


def _to_sql_parameter(spark: SparkSession, value: object) -> object:
    """Bind a naive ``datetime`` as ``timestamp_ntz`` to match order times; PySpark would apply the system time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return lit(spark._jvm.java.time.LocalDateTime.parse(value.isoformat()))
    return value
