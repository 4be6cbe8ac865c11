"""Streaming jobs that incrementally update revenue aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.dates import truncate_to_day
from tillbook.functions.money import (
    AMOUNT_TYPE,
    net,
    zero_if_null,
    amounts_as_doubles,
    return_rate,
)
from tillbook.operators.cleaning import normalize_timestamps
from tillbook.operators.sales import deduplicate_with_counts, line_aggregates
from tillbook.plans.summaries import refresh_summary
from tillbook.session import PRESERVE_PARTITIONING_SETTINGS, cached
from tillbook.sources.versioned import VersionedTable
from tillbook.streaming.job import StreamJob

_LINE_COLUMNS = ["order_id", "item_id", "quantity", "unit_price", "discount_percent"]


class CategoryRevenue(StreamJob):
    """Maintains line count, revenue and return rate per category from a line item stream and a static products table.

    Each batch is pre-aggregated by product before the join, which a streaming join could not do. This avoids skew:
    one best-selling product would otherwise send a large part of every batch to one task.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.totals = VersionedTable(
            spark,
            f"{root}/totals",
            f"category string, line_count long, purchased long, returned long, revenue {AMOUNT_TYPE}",
            key=["category"],
        )

    def writer(self, items: DataFrame, products: DataFrame) -> DataStreamWriter:
        return items.writeStream.foreachBatch(
            lambda batch, batch_id: self._add(batch, batch_id, products)
        )

    def _add(self, items: DataFrame, batch_id: int, products: DataFrame) -> None:
        # The table version is the number of committed batches, so a replayed batch is detected and skipped.
        if self.totals.version() > batch_id:
            return
        product_totals = items.groupBy("product_id").agg(
            count("*").alias("line_count"), *line_aggregates()
        )
        increments = product_totals.join(products, "product_id").select(
            *self.totals.columns
        )
        sums = [F.sum(name).alias(name) for name in self.totals.columns[1:]]
        self.totals.replace(
            self.totals.read().union(increments).groupBy("category").agg(*sums),
            version=batch_id + 1,
        )

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "category",
            "line_count",
            F.round("revenue", 2).cast("double").alias("revenue"),
            return_rate(col("purchased"), col("returned")).alias("return_rate"),
        )


class RegionalRevenue(StreamJob):
    """Maintains line count and revenue per region and day from streams of orders and line items.

    Each item is counted once, as soon as both it and its order have arrived. A stream-stream join would keep every
    item in state indefinitely. Instead, both streams are upserted into a per-order ledger that holds early items as a
    count and a sum, and only item IDs are retained. Each batch is joined to both tables, avoiding per-row lookups.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        summary_schema = f"region_code string, order_day date, line_count long, revenue {AMOUNT_TYPE}"
        ledger_schema = f"order_id long, is_placed boolean, {summary_schema}"
        self.seen = VersionedTable(
            spark, f"{root}/seen", "item_id long", key=["item_id"]
        )
        self.ledger = VersionedTable(
            spark, f"{root}/ledger", ledger_schema, key=["order_id"]
        )
        self.summary = VersionedTable(
            spark, f"{root}/summary", summary_schema, key=["region_code", "order_day"]
        )

    def writer(self, orders: DataFrame, items: DataFrame) -> DataStreamWriter:
        headers = orders.select(
            "order_id", "region_code", "order_date", lit(True).alias("is_placed")
        )
        events = headers.unionByName(
            items.select(*_LINE_COLUMNS), allowMissingColumns=True
        ).dropna(subset=["order_id"])
        return events.writeStream.foreachBatch(self._publish)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        # The table version is the number of committed batches, so a replayed batch is not applied twice.
        if self.ledger.version() <= batch_id:
            self._book(batch, batch_id)
        is_matched = col("is_placed") & (col("line_count") > 0)
        refresh_summary(
            self.summary,
            self.ledger,
            lambda orders: orders.filter(is_matched).select(*self.summary.columns),
        )

    def _book(self, batch: DataFrame, batch_id: int) -> None:
        header_cols = ("is_placed", "region_code", "order_day")
        metric_cols = ("line_count", "revenue")
        orders = normalize_timestamps(batch.filter("is_placed"), "order_date")
        headers = orders.withColumn("order_day", truncate_to_day("order_date")).select(
            "order_id", *header_cols
        )
        items = deduplicate_with_counts(
            batch.filter(isnull("is_placed")), "item_id"
        ).select(*_LINE_COLUMNS)
        with cached(items, PRESERVE_PARTITIONING_SETTINGS):
            if self.seen.version() <= batch_id:
                self.seen.upsert(items, version=batch_id + 1)
            new_items = items.join(
                self.seen.read(batch_id, items, match_nulls=False),
                "item_id",
                "left_anti",
            )
            increments = new_items.groupBy("order_id").agg(
                count("*").alias("line_count"), F.sum(net()).alias("revenue")
            )
            changes = increments.join(
                deduplicate_with_counts(headers, "order_id"), "order_id", "full"
            ).drop("copies")
            with cached(
                changes := changes.repartition("order_id"),
                PRESERVE_PARTITIONING_SETTINGS,
            ):
                existing = self.ledger.read(keys=changes, match_nulls=False).alias(
                    "booked"
                )
                joined = changes.alias("changes").join(existing, "order_id", "left")
                merged = joined.select(
                    "order_id",
                    *(
                        coalesce(f"changes.{name}", f"booked.{name}").alias(name)
                        for name in header_cols
                    ),
                    *(
                        (
                            zero_if_null(f"changes.{name}")
                            + zero_if_null(f"booked.{name}")
                        ).alias(name)
                        for name in metric_cols
                    ),
                )
                self.ledger.upsert(merged, version=batch_id + 1)

    def read(self) -> DataFrame:
        return self.summary.read().select(
            "region_code", "order_day", "line_count", *amounts_as_doubles("revenue")
        )
