"""Streaming data quality checks for line items."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.model import ITEMS, RAW_SCHEMAS
from tillbook.operators.quality import line_issues, with_order_found
from tillbook.session import (
    PRESERVE_PARTITIONING_SETTINGS,
    cached,
    materialize,
    persisted,
    run_concurrently,
    create_literal_df,
)
from tillbook.sources import files
from tillbook.sources.versioned import VersionedTable
from tillbook.streaming.job import StreamJob

ROUTES = ("accepted", "quarantine")
_LINE_KEYS = ["order_id", "item_id"]


class ItemQuarantine(StreamJob):
    """Routes each line item, with all its columns, to ``accepted`` or, with its first failed check, to ``quarantine``.

    Orders are a static table. Each batch overwrites its own partition in both output tables, so replays are idempotent.
    """

    def writer(self, items: DataFrame, orders: DataFrame) -> DataStreamWriter:
        order_ids = materialize(orders.select("order_id").distinct())
        return items.writeStream.foreachBatch(
            lambda batch, batch_id: self._route(batch, batch_id, order_ids)
        )

    def _route(self, items: DataFrame, batch_id: int, order_ids: DataFrame) -> None:
        issues = line_issues()
        reason = coalesce(
            *(when(condition, issue) for issue, condition in issues.items())
        )
        # Semi-join the orders to the batch's IDs first, so a small batch does not shuffle the whole orders table.
        with cached(items.select("order_id").distinct()) as batch_order_ids:
            joined = with_order_found(
                items, order_ids.join(batch_order_ids, "order_id", "left_semi")
            )
            checked = joined.select(*items.columns, reason.alias("reason"))
            with cached(checked):
                outputs = (
                    checked.filter(col("reason").isNull()).drop("reason"),
                    checked.dropna(subset=["reason"]),
                )
                writes = [
                    partial(
                        df.write.parquet,
                        f"{self.root}/{route}/batch={batch_id}",
                        mode="overwrite",
                    )
                    for route, df in zip(ROUTES, outputs)
                ]
                run_concurrently(self.spark, writes)

    def lines(self, route: str) -> DataFrame:
        """Read the full line items from the ``route`` table, with a ``reason`` that is null for accepted rows."""
        schema = f"{RAW_SCHEMAS[ITEMS].toDDL()}, reason string"
        if not files.exists(self.spark, f"{self.root}/{route}"):
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).parquet(f"{self.root}/{route}").drop("batch")
        )

    def read(self) -> DataFrame:
        accepted, rejected = (
            self.lines(route).withColumn("route", lit(route)) for route in ROUTES
        )
        return accepted.unionByName(rejected).select("item_id", "route", "reason")


class OrphanAlerts(StreamJob):
    """Raises an alert when a line item's order has not arrived within the ``patience`` grace period, and withdraws
    it if the order arrives later.

    All streams need an ``arrived_at`` column (see ``with_arrival_time``); duplicates use the earliest arrival time.
    The clock is the persisted maximum arrival time, not wall-clock time. Alerts therefore depend only on the
    timestamped rows, not on processing order or batch boundaries, and processing a backlog raises no false alerts.
    To raise alerts while both sources are idle, pass a ``heartbeats`` stream, whose timestamps also advance the clock.

    Each batch reads the line items still within the grace period, and otherwise only stored rows for its own orders.
    """

    def __init__(
        self, spark: SparkSession, root: str, patience: timedelta = timedelta(hours=1)
    ) -> None:
        super().__init__(spark, root)
        self.patience = patience
        item_ddl = "order_id long, item_id long, arrived_at timestamp_ntz"
        arrival_ddl = "order_came_at timestamp_ntz"
        self.clock = VersionedTable(
            spark, f"{root}/clock", "arrived_at timestamp_ntz", key=["arrived_at"]
        )
        self.orders = VersionedTable(
            spark, f"{root}/orders", f"order_id long, {arrival_ddl}", key=["order_id"]
        )
        self.waiting = VersionedTable(
            spark, f"{root}/waiting", item_ddl, key=["arrived_at", "item_id"]
        )
        self.alerts = VersionedTable(
            spark,
            f"{root}/alerts",
            f"{item_ddl}, {arrival_ddl}, state string",
            key=_LINE_KEYS,
        )

    def writer(
        self, orders: DataFrame, items: DataFrame, *heartbeats: DataFrame
    ) -> DataStreamWriter:
        streams = [
            items.select(*_LINE_KEYS, "arrived_at"),
            orders.select("order_id", "arrived_at"),
        ]
        streams += [heartbeat.select("arrived_at") for heartbeat in heartbeats]
        events = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return events.writeStream.foreachBatch(self._advance)

    def _advance(self, batch: DataFrame, _batch_id: int) -> None:
        """Process one micro-batch. Every table stores a minimum or maximum, so replays are idempotent."""
        is_item = col("item_id").isNotNull()
        first_arrival = F.min(when(~is_item, col("arrived_at"))).alias("first")
        with persisted(batch), cached(
            batch.groupBy("order_id").agg(first_arrival), PRESERVE_PARTITIONING_SETTINGS
        ) as batch_orders:
            arrival_times = self.clock.read().union(batch.select("arrived_at"))
            if (now := arrival_times.agg(F.max("arrived_at")).first()[0]) is None:
                return
            stored_orders = self.orders.read(keys=batch_orders, match_nulls=False)
            order_arrival = least("first", "order_came_at")
            is_changed = ~order_arrival.eqNullSafe(col("order_came_at"))
            merged = batch_orders.join(stored_orders, "order_id", "left").select(
                "order_id", order_arrival, is_changed
            )
            known_orders = materialize(
                merged.toDF(*self.orders.columns, "is_news").dropna()
            )
            writes = [
                partial(
                    self.clock.replace,
                    create_literal_df(self.spark, [(now,)], self.clock.schema),
                ),
                partial(self.orders.upsert, known_orders.filter("is_news")),
            ]
            run_concurrently(self.spark, writes)
            self._review(
                batch.filter(is_item),
                batch_orders,
                known_orders.drop("is_news"),
                timestamp_ntz_literal(now),
            )

    def _review(
        self,
        items: DataFrame,
        batch_orders: DataFrame,
        known_orders: DataFrame,
        now: Column,
    ) -> None:
        """Update the alert state of the batch's line items, pending items, and existing alerts for ``batch_orders``.

        ``known_orders`` only needs to cover this batch: any other order that an item is waiting for has not arrived.
        """
        missing_order_id = col("order_id").isNull()
        alerted = self.alerts.read(keys=batch_orders, match_nulls=False)
        alerted = alerted.union(
            self.alerts.read(keys=items.filter(missing_order_id)).filter(
                missing_order_id
            )
        )
        item_events = items.union(self.waiting.read()).withColumn(
            "was_alerted", lit(False)
        )
        item_events = item_events.union(alerted.select(*items.columns, lit(True))).join(
            known_orders, "order_id", "left"
        )
        deadline = col("arrived_at") + lit(self.patience)
        order_arrival = col("order_came_at")
        state = (
            when(order_arrival > deadline, "withdrawn")
            .when(order_arrival.isNotNull(), "matched")
            .when(now > deadline, "open")
        )
        # If the order met the deadline for one copy of an item, only an earlier duplicate can make it overdue.
        candidates = item_events.filter(
            col("was_alerted") | ~state.eqNullSafe("matched")
        )
        earliest = candidates.groupBy(*_LINE_KEYS, "order_came_at").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        with cached(earliest.withColumn("state", state)) as item_states:
            # Write alerts first, so a failure between the writes cannot drop a pending item without saving its alert.
            self.alerts.upsert(item_states.filter(col("state").isNotNull()))
            self.waiting.replace(item_states.filter(col("state").isNull()))

    def read(self) -> DataFrame:
        """Return one row per alert: its line item, ``state`` (open or withdrawn), and overdue and withdrawal times."""
        alerts = self.alerts.read().filter(col("state") != "matched")
        return alerts.select(
            *("item_id", "order_id", "state", "arrived_at"),
            (col("arrived_at") + lit(self.patience)).alias("overdue_at"),
            col("order_came_at").alias("withdrawn_at"),
        )
