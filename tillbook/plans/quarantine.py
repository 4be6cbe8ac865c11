"""Jobs that quarantine invalid rows and release orphan lines when their order arrives."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, split, when

from tillbook.model import ITEMS, RAW_SCHEMAS, Shop
from tillbook.operators.joins import select_distinct_keys
from tillbook.operators.quality import STRICT, Policy, apply_quality_policy, orphan_rows
from tillbook.operators.sales import deduplicate_with_counts
from tillbook.session import cached, materialize, run_concurrently
from tillbook.sources.parquet import store
from tillbook.sources.versioned import VersionedTable


def quarantine_tables(
    shop: Shop, root: str, as_of: datetime, policy: Policy = STRICT
) -> DataFrame:
    """Apply a data quality policy to repaired tables and write the results, overwriting any previous output.

    Usable rows go to ``<root>/<table>/kept=true`` and quarantined rows to ``kept=false``, both with all columns and
    their reasons, in one pass over each table. Row counts per table and reason go to ``<root>/reason_counts``.
    Returns ``table_name, row_id, kept, reasons`` for every stored row.
    """

    def write_table(table_name: str, validated_df: DataFrame) -> DataFrame:
        stored = store(validated_df, f"{root}/{table_name}", "kept")
        return stored.select(
            lit(table_name).alias("table_name"),
            stored[0].alias("row_id"),
            "kept",
            "reasons",
        )

    write_tasks = [
        partial(write_table, table_name, df)
        for table_name, df in apply_quality_policy(shop, policy, as_of).items()
    ]
    validation_results = reduce(
        DataFrame.unionByName, run_concurrently(shop.orders.sparkSession, write_tasks)
    )
    reason_counts = (
        validation_results.withColumn("reason", explode(split("reasons", ",")))
        .groupBy("table_name", "reason")
        .agg(
            count("*").alias("row_count"),
            count_if(~col("kept")).alias("quarantined_count"),
        )
    )
    store(reason_counts, f"{root}/reason_counts")
    return validation_results


class OrphanQuarantine:
    """Deduplicated order lines in two tables under ``root``: ``accepted``, and ``held`` if their order is missing."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        item_ddl = RAW_SCHEMAS[ITEMS].toDDL()
        self.accepted = VersionedTable(
            spark,
            f"{root}/accepted",
            f"{item_ddl}, released_at timestamp_ntz",
            key=["item_id"],
        )
        self.held = VersionedTable(spark, f"{root}/held", item_ddl, key=["item_id"])

    def load(self, items: DataFrame, orders: DataFrame) -> None:
        """Overwrite both tables from an extract: accept lines with a matching order and quarantine the rest."""
        self.held.replace(
            select_distinct_keys(orphan_rows(items, orders, "order_id"), *items.columns)
        )
        accepted = deduplicate_with_counts(items, "item_id").join(
            self.held.read(), "item_id", "left_anti"
        )
        self.accepted.replace(
            accepted.withColumn("released_at", lit(None).cast("timestamp_ntz"))
        )

    def release(self, updates: DataFrame) -> None:
        """Move held lines whose order is in ``updates`` to ``accepted``, recording the order's earliest update time.

        Lines are written to ``accepted`` before they are removed from ``held``. If the job fails between the two
        writes, a rerun upserts the same lines, so none are lost or duplicated.
        """
        arrivals = materialize(
            updates.groupBy("order_id").agg(F.min("updated_at").alias("released_at"))
        )
        with cached(self.held.read().join(arrivals, "order_id", "left")) as lines:
            released = lines.filter(col("released_at").isNotNull())
            if not released.isEmpty():
                self.accepted.upsert(released)
                self.held.replace(lines.filter(col("released_at").isNull()))

    def outcomes(self) -> DataFrame:
        """Return ``item_id, order_id, outcome, released_at`` for every line that has ever been quarantined."""
        released = self.accepted.read().filter(col("released_at").isNotNull())
        held = self.held.read().join(released, "item_id", "left_anti")
        lines = released.unionByName(held, allowMissingColumns=True)
        outcome = when(col("released_at").isNull(), "held").otherwise("released")
        return lines.select(
            "item_id", "order_id", outcome.alias("outcome"), "released_at"
        )
