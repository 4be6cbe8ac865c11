"""Streaming jobs for raw orders and order updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_sub, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.dates import truncate_to_day, timestamp_ntz_literal
from tillbook.model import CLEAN_SCHEMAS, ORDERS
from tillbook.operators.cleaning import clean_orders
from tillbook.operators.customer_habits import (
    RISK_GAP_DAYS,
    mean_gap_days,
    order_rhythm,
    risk_flag,
)
from tillbook.operators.sales import filter_orders_with_customer
from tillbook.plans.order_updates import CurrentOrdersTable
from tillbook.plans.summaries import refresh_summary
from tillbook.sources.versioned import VersionedTable
from tillbook.streaming.job import StreamJob, deduplicate_stream, build_upsert_writer


class CleanOrders(StreamJob):
    """Cleans orders and appends each to a table exactly once. The state is the set of order IDs seen."""

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        cleaned = clean_orders(deduplicate_stream(orders, "order_id"))
        return cleaned.writeStream.format("parquet").option(
            "path", f"{self.root}/orders"
        )

    def read(self) -> DataFrame:
        schema = f"{CLEAN_SCHEMAS[ORDERS].toDDL()}, customer_missing boolean"
        return self.spark.read.schema(schema).parquet(f"{self.root}/orders")


class TrailingOrderCounts(StreamJob):
    """Counts distinct orders per region in sliding windows of ``days`` days, one starting every midnight.

    Orders dated after ``as_of`` are excluded. A late-arriving order updates all of its windows, however old they are.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_of: datetime, days: int = 7
    ) -> None:
        super().__init__(spark, root)
        self.as_of = as_of
        self.days = days
        self.counts = VersionedTable(
            spark,
            f"{root}/counts",
            "region_code string, period_start date, order_count long, missing_customer_count long",
            key=["region_code", "period_start"],
        )

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        counts = (
            clean_orders(deduplicate_stream(orders, "order_id"))
            .filter(col("order_date") <= timestamp_ntz_literal(self.as_of))
            .withColumn("days_back", explode(lit(list(range(self.days)))))
            .groupBy(
                "region_code",
                date_sub(truncate_to_day("order_date"), "days_back").alias(
                    "period_start"
                ),
            )
            .agg(
                count("*").alias("order_count"),
                count_if("customer_missing").alias("missing_customer_count"),
            )
        )
        return build_upsert_writer(self.counts, counts)

    def read(self) -> DataFrame:
        return self.counts.read()


class CustomerRisk(StreamJob):
    """Maintains each customer's mean gap between orders and risk flag.

    The state is a count and two timestamps per customer, all independent of arrival order.
    """

    def __init__(
        self, spark: SparkSession, root: str, threshold_days: float = RISK_GAP_DAYS
    ) -> None:
        super().__init__(spark, root)
        self.threshold_days = threshold_days
        self.customers = VersionedTable(
            spark,
            f"{root}/customers",
            "customer_id long, dated_orders long, first_order timestamp_ntz, last_order timestamp_ntz, "
            "mean_gap_days double, risk_flag string",
            key=["customer_id"],
        )

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        order_stats = (
            filter_orders_with_customer(clean_orders(orders))
            .groupBy("customer_id")
            .agg(*order_rhythm())
        )
        risk = order_stats.withColumns(
            {
                "mean_gap_days": mean_gap_days(),
                "risk_flag": risk_flag(self.threshold_days),
            }
        )
        return build_upsert_writer(self.customers, risk)

    def read(self) -> DataFrame:
        return self.customers.read()


class OrderUpserts(StreamJob):
    """Merges a stream of order updates into the orders table and maintains order counts per region and status."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.orders = CurrentOrdersTable(spark, f"{root}/orders")
        self.board = VersionedTable(
            spark,
            f"{root}/board",
            "region_code string, status string, order_count long, updated_count long",
            key=["region_code", "status"],
        )

    def load(self, orders: DataFrame) -> None:
        """Load the initial snapshot of cleaned orders that updates apply to. Call once, before the first start."""
        self.orders.load(orders)
        refresh_summary(self.board, self.orders.table, _status_count_contribution)

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return updates.writeStream.foreachBatch(self._apply)

    def _apply(self, updates: DataFrame, _batch_id: int) -> None:
        self.orders.merge(updates)
        refresh_summary(self.board, self.orders.table, _status_count_contribution)

    def read(self) -> DataFrame:
        return self.board.read().filter(col("order_count") > 0)


def _status_count_contribution(orders: DataFrame) -> DataFrame:
    was_updated = col("update_id").isNotNull().cast("int")
    return orders.select(
        "region_code",
        "status",
        lit(1).alias("order_count"),
        was_updated.alias("updated_count"),
    )
