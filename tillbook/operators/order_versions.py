"""Order updates and version history. Versions are ordered by ``updated_at``; the larger ``update_id`` wins ties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from tillbook.operators import windows
from tillbook.operators.cleaning import normalize_timestamps
from tillbook.operators.sales import deduplicate_with_counts
from tillbook.session import materialize

VERSION_ORDER = ("updated_at", "update_id")


def build_initial_versions(orders: DataFrame) -> DataFrame:
    """Deduplicate the extract's orders and add null version columns, so that any update supersedes them."""
    null_version_columns = {
        "update_id": lit(None).cast("long"),
        "updated_at": lit(None).cast("timestamp_ntz"),
    }
    return (
        deduplicate_with_counts(orders, "order_id")
        .drop("copies")
        .withColumns(null_version_columns)
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest full update record for each order, with ``order_date`` parsed."""
    latest_updates = updates.groupBy("order_id").agg(
        max_by(struct("*"), struct(*VERSION_ORDER)).alias("update")
    )
    return normalize_timestamps(latest_updates.select("update.*"), "order_date")


def filter_newer_updates(
    latest_updates: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Keep updates newer than the stored version, attaching that row as the ``stored`` struct (null for new orders)."""
    stored_lookup = stored_orders.select("order_id", struct("*").alias("stored"))
    stored_version = struct(
        *(col(f"stored.{name}").alias(name) for name in VERSION_ORDER)
    )
    return latest_updates.join(stored_lookup, "order_id", "left").filter(
        col("stored.update_id").isNull() | (struct(*VERSION_ORDER) > stored_version)
    )


def build_order_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each order's status history with validity intervals, as a type 2 slowly changing dimension (SCD2).

    Versions that do not change the status add no row. ``valid_from`` is null for the initial version from the extract,
    and ``valid_to`` is null for the current version. Orders without updates skip the sort.
    """
    columns = ["order_id", "status", *VERSION_ORDER]
    updated_ids = updates.groupBy("order_id").agg(lit(True).alias("has_updates"))
    initial_versions = materialize(
        build_initial_versions(orders)
        .select(*columns)
        .join(updated_ids, "order_id", "left")
    )

    # Duplicate updates sort next to each other and have the same status, so the change filter also removes them.
    status = struct("status")
    versions = (
        initial_versions.filter("has_updates")
        .select(*columns)
        .union(updates.select(*columns))
    )
    with_previous_status = windows.sliced_window(
        versions, ["order_id"], VERSION_ORDER, before=windows.lag(status)
    )
    status_changes = windows.sliced_window(
        with_previous_status.filter(~col("before").eqNullSafe(status)).select(*columns),
        ["order_id"],
        VERSION_ORDER,
        version_number=windows.row_number(),
        valid_to=windows.lead(col("updated_at")),
    )
    never_updated = initial_versions.filter(col("has_updates").isNull()).select(
        *columns, lit(1).alias("version_number")
    )
    return status_changes.unionByName(never_updated, allowMissingColumns=True).select(
        "order_id",
        col("version_number").cast("int"),
        "status",
        col("updated_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
