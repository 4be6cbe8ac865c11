"""Stored tables that apply order updates incrementally, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.functions.dates import truncate_to_day
from tillbook.functions.money import AMOUNT_TYPE, zero_if_null, amounts_as_doubles
from tillbook.operators.joins import filter_by_keys
from tillbook.operators.order_versions import (
    build_initial_versions,
    get_latest_updates,
    filter_newer_updates,
)
from tillbook.operators.sales import sum_distinct_lines_by_order
from tillbook.plans.summaries import refresh_summary
from tillbook.session import cached, materialize
from tillbook.sources.versioned import VersionedTable


class CurrentOrdersTable:
    """The current version of every order, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(
            spark,
            root,
            "order_id long, customer_id long, order_date timestamp_ntz, status string, region_code string, "
            "update_id long, updated_at timestamp_ntz, in_extract boolean",
            key=["order_id"],
        )

    def load(self, orders: DataFrame) -> None:
        """Overwrite the table with the cleaned orders of an extract."""
        self.table.replace(
            build_initial_versions(orders).withColumn("in_extract", lit(True))
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert raw updates, writing only the orders that change. An older version never replaces a newer one, so
        duplicate and out-of-order updates are safe."""
        with cached(get_latest_updates(updates)) as latest_updates:
            newer_updates = filter_newer_updates(
                latest_updates, self.table.read(keys=latest_updates)
            )
            self.table.upsert(
                newer_updates.withColumn(
                    "in_extract", coalesce("stored.in_extract", lit(False))
                )
            )

    def read(self) -> DataFrame:
        """Return the orders with their latest applied ``update_id`` and an ``action``: kept, updated or inserted."""
        action = (
            when(~col("in_extract"), "inserted")
            .when(col("update_id").isNotNull(), "updated")
            .otherwise("kept")
        )
        return (
            self.table.read()
            .withColumn("action", action)
            .drop("updated_at", "in_extract")
        )


class DailyRevenue:
    """Order count and revenue per region and day, stored under ``root``. Duplicate rows count once.

    A separate ledger table records each order's group and revenue, so an update can subtract the order from its
    previous group without reading that day's other orders.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.ledger = VersionedTable(
            spark,
            f"{root}/ledger",
            "order_id long, region_code string, order_date timestamp_ntz, update_id long, updated_at timestamp_ntz, "
            f"revenue {AMOUNT_TYPE}",
            key=["order_id"],
        )
        self.summary = VersionedTable(
            spark,
            f"{root}/summary",
            f"region_code string, order_day date, order_count long, revenue {AMOUNT_TYPE}",
            key=["region_code", "order_day"],
        )

    def build(self, orders: DataFrame, items: DataFrame) -> None:
        """Build the full summary from the cleaned orders of an extract."""
        self.ledger.replace(_with_order_revenue(build_initial_versions(orders), items))
        refresh_summary(self.summary, self.ledger, _daily_contribution)

    def refresh(self, updates: DataFrame, items: DataFrame) -> None:
        """Apply raw updates, rewriting only the previous and new groups of the updated orders.

        Existing orders reuse the revenue stored in the ledger, so lines are aggregated only for new orders.
        """
        with cached(get_latest_updates(updates)) as latest_updates:
            newer_updates = materialize(
                filter_newer_updates(
                    latest_updates, self.ledger.read(keys=latest_updates)
                )
            )
        existing_orders = newer_updates.filter(col("stored").isNotNull()).withColumn(
            "revenue", col("stored.revenue")
        )
        new_orders = newer_updates.filter(col("stored").isNull())
        new_lines = filter_by_keys(
            items, materialize(new_orders.select("order_id")), "order_id"
        )
        self.ledger.upsert(
            existing_orders.unionByName(_with_order_revenue(new_orders, new_lines))
        )
        refresh_summary(self.summary, self.ledger, _daily_contribution)

    def read(self) -> DataFrame:
        """Return ``region_code, order_day, order_count, revenue`` for groups that have an order with lines."""
        non_empty_groups = self.summary.read().filter(col("order_count") > 0)
        return non_empty_groups.select(
            "region_code", "order_day", "order_count", *amounts_as_doubles("revenue")
        )


def _with_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's ``revenue``, which is null if and only if the order has no lines."""
    return orders.join(
        sum_distinct_lines_by_order(items).withColumn(
            "revenue", zero_if_null("revenue")
        ),
        "order_id",
        "left",
    )


def _daily_contribution(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("revenue").isNotNull()).select(
        "region_code",
        truncate_to_day("order_date").alias("order_day"),
        lit(1).alias("order_count"),
        "revenue",
    )
