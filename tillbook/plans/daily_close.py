"""End-of-day snapshots of the daily sales report, including restatements caused by late-arriving rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    grouping,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.functions.dates import truncate_to_day
from tillbook.functions.money import AMOUNT_TYPE, net, zero_if_null, amounts_as_doubles
from tillbook.operators.joins import select_distinct_keys, filter_by_keys
from tillbook.operators.sales import deduplicate_lines, filter_orders_with_date
from tillbook.session import materialize
from tillbook.sources.versioned import VersionedTable

_DAY_KEYS = ["order_day", "close_day"]
_METRIC_COLUMNS = ("version", "total_orders", "unique_customers", "revenue")


class DailyClose:
    """The version history of each order day's report, stored under ``root``.

    A row's arrival time is its earliest logged timestamp; rows without one are excluded and duplicates count once.
    A line is reported from its ``close_day``: the latest of the order day, the order's arrival day and its own. Closed
    days are immutable, so close a day only once the arrival logs are complete through the end of that day.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        metrics_ddl = f"version int, total_orders long, unique_customers long, revenue {AMOUNT_TYPE}"
        # The table version is the ordinal of the last closed day, so data and progress are committed together.
        self.table = VersionedTable(
            spark, root, f"order_day date, close_day date, {metrics_ddl}", key=_DAY_KEYS
        )

    def close(
        self,
        orders: DataFrame,
        items: DataFrame,
        order_arrivals: DataFrame,
        item_arrivals: DataFrame,
        last_day: date,
    ) -> None:
        """Add report versions for all open days through ``last_day``, leaving stored versions unchanged.

        Runs after the first are incremental: they aggregate lines only for the customer-days that have new data.
        """
        closed_ordinal = self.table.version()
        if last_day.toordinal() <= closed_ordinal:
            return
        dated_orders = (
            filter_orders_with_date(orders)
            .select(
                "order_id",
                "customer_id",
                truncate_to_day("order_date").alias("order_day"),
            )
            .distinct()
        )
        arrived_orders = dated_orders.join(
            _get_first_arrival_days(order_arrivals, "order_id"), "order_id"
        )
        arrived_orders = arrived_orders.withColumn(
            "counts_from", greatest("order_day", "arrival_day")
        ).drop("arrival_day")
        if closed_ordinal:
            arrived_orders, items, item_arrivals = _filter_changed_after(
                date.fromordinal(closed_ordinal), arrived_orders, items, item_arrivals
            )

        lines = deduplicate_lines(
            items.withColumn("revenue", zero_if_null(net())), "order_id", "revenue"
        )
        per_order = lines.join(
            _get_first_arrival_days(item_arrivals, "item_id"), "item_id"
        ).groupBy("order_id", "arrival_day")
        sales = per_order.agg(F.sum("revenue").alias("revenue")).join(
            arrived_orders, "order_id"
        )
        deltas = _compute_daily_deltas(
            sales.withColumn("close_day", greatest("counts_from", "arrival_day"))
        )
        is_open = (datediff("close_day", _date_literal(date.min)) >= closed_ordinal) & (
            col("close_day") <= _date_literal(last_day)
        )
        self.table.upsert(
            self._continued(deltas.filter(is_open)).filter(is_open),
            version=last_day.toordinal(),
        )

    def read(self) -> DataFrame:
        """Return ``order_day, close_day, version, total_orders, unique_customers, revenue`` for all stored versions."""
        return self.table.read().select(
            *self.table.columns[:-1], *amounts_as_doubles("revenue")
        )

    def _continued(self, deltas: DataFrame) -> DataFrame:
        """Compute running totals of the deltas, starting from each order day's latest stored version."""
        latest = (
            self.table.read()
            .groupBy("order_day")
            .agg(F.max(struct("close_day", *_METRIC_COLUMNS)).alias("last"))
        )
        running_window = Window.partitionBy("order_day").orderBy("close_day")
        combined = latest.select("order_day", "last.*").unionByName(deltas)
        return combined.withColumns(
            {name: F.sum(name).over(running_window) for name in _METRIC_COLUMNS}
        )


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def _get_first_arrival_days(arrivals: DataFrame, key: str) -> DataFrame:
    return arrivals.groupBy(key).agg(
        truncate_to_day(F.min("arrived_at")).alias("arrival_day")
    )


def _filter_changed_after(
    day: date, orders: DataFrame, items: DataFrame, item_arrivals: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter the three tables to orders with new data after ``day``, plus their customers' same-day orders."""
    buyer_key = struct(
        "order_day",
        "customer_id",
        when(isnull("customer_id"), col("order_id")).alias("anonymous"),
    )
    orders = orders.withColumn("buyer", buyer_key)
    new_item_ids = materialize(
        item_arrivals.filter(truncate_to_day("arrived_at") > _date_literal(day)).select(
            "item_id"
        )
    )
    affected_order_ids = materialize(
        select_distinct_keys(filter_by_keys(items, new_item_ids, "item_id"), "order_id")
    )
    changed_orders = orders.filter(col("counts_from") > _date_literal(day)).union(
        filter_by_keys(orders, affected_order_ids, "order_id")
    )
    orders = materialize(
        filter_by_keys(
            orders, materialize(select_distinct_keys(changed_orders, "buyer")), "buyer"
        )
    )
    items = materialize(filter_by_keys(items, orders, "order_id"))
    return (
        orders,
        items,
        filter_by_keys(
            item_arrivals, select_distinct_keys(items, "item_id"), "item_id"
        ),
    )


def _compute_daily_deltas(sales: DataFrame) -> DataFrame:
    """Compute metric deltas per order day and close day. Orders and customers count on their first close day."""
    levels = ["close_day", "order_id", "customer_id"]
    is_day_level, is_order_level, is_customer_level = (
        grouping(level) == 0 for level in levels
    )
    sales_with_day = sales.withColumn("day", col("close_day"))
    first_seen = sales_with_day.groupingSets(
        [["order_day", level] for level in levels], "order_day", *levels
    ).agg(
        F.min("day").alias("first_day"),
        is_day_level.cast("int").alias("version"),
        is_order_level.cast("int").alias("total_orders"),
        (is_customer_level & col("customer_id").isNotNull())
        .cast("int")
        .alias("unique_customers"),
        when(is_day_level, F.sum("revenue")).alias("revenue"),
    )
    per_day = first_seen.groupBy("order_day", col("first_day").alias("close_day"))
    return per_day.agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
