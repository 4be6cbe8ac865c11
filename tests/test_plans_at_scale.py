"""Query plan tests for partition pruning, shuffles and skewed join keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number, when

from tests import shops
from tests.comparing import assert_scalable, get_physical_plan, rows
from tests.shops import AS_OF
from tillbook.model import REQUESTS
from tillbook.operators import audits, sales
from tillbook.operators.joins import filter_by_keys
from tillbook.operators.reports import build_period_report
from tillbook.plans.fact_table import write_sales_facts
from tillbook.plans.reporting import run_report_requests
from tillbook.queries.delivery import SourceTables
from tillbook.queries.stored_tables import query_stored_tables
from tillbook.session import materialize, session_settings
from tillbook.sources.parquet import store_tables

pytestmark = pytest.mark.usefixtures("as_if_large")

# Size thresholds at which adaptive query execution splits a skewed partition, scaled down for test data.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def shop(spark, small_dir):
    return SourceTables(spark, small_dir).shop


def test_assert_scalable_rejects_global_window_and_cross_join(shop):
    global_window_df = shop.items.withColumn(
        "place", row_number().over(Window.orderBy("item_id"))
    )
    for df in (global_window_df, shop.items.crossJoin(shop.products)):
        with pytest.raises(AssertionError):
            assert_scalable(df)


def test_cleaning_needs_no_shuffle(shop):
    assert "Exchange" not in get_physical_plan(shop.orders) + get_physical_plan(
        shop.products
    )


def test_orders_and_items_are_each_shuffled_once(shop):
    assert (
        get_physical_plan(sales.compute_order_totals(shop.orders, shop.items)).count(
            "Exchange"
        )
        == 2
    )


def test_month_filter_prunes_sales_fact_partitions(shop, tmp_path):
    march_df = write_sales_facts(shop, str(tmp_path)).filter("order_month = '2026-03'")
    assert "PartitionFilters: [isnotnull(order_month" in get_physical_plan(march_df)


def test_filter_by_keys_with_and_without_broadcast(spark, shop):
    keys_df = materialize(shop.items.select("order_id").dropna().limit(1))
    for threshold in ("-1", "10m"):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            filtered_df = filter_by_keys(shop.items, keys_df, "order_id")
            assert ("Broadcast" in get_physical_plan(filtered_df)) == (
                threshold != "-1"
            ) and filtered_df.columns == shop.items.columns
            assert set(rows(filtered_df, "order_id")) == set(rows(keys_df))


def test_short_period_reports_prune_order_item_partitions(spark, shop, tmp_path):
    store_tables(shop, str(tmp_path))
    requests = [
        (1, "monthly", "2026-04-01", "2026-04-30"),
        (2, "daily", "2024-07-20", "2024-07-20"),
    ]
    reports = run_report_requests(
        spark, str(tmp_path), shops.table(spark, REQUESTS, requests)
    ).reports
    expected = rows(reports)
    # The other months' files are corrupted on purpose, so that reading one of them would fail.
    for file in tmp_path.glob("order_items/*/*.parquet"):
        if not file.parent.name.endswith(("2026-03-01", "2026-04-01", "2024-07-01")):
            file.write_bytes(b"unreadable")
    assert (
        rows(
            run_report_requests(
                spark, str(tmp_path), shops.table(spark, REQUESTS, requests)
            ).reports
        )
        == expected
    )
    assert (
        rows(
            build_period_report(
                shops.table(spark, REQUESTS, requests),
                shop.orders,
                shop.items,
                shop.products,
            )
        )
        == expected
    )


def first_operator_above_items_scan(df) -> str:
    """Return the first join or aggregation above the order items scan in the optimized plan."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    nodes = [(len(line) - len(node := line.lstrip(" :+-")), node) for line in lines]
    scan_index = next(
        scan_index
        for scan_index, (_, node) in enumerate(nodes)
        if node.startswith("Relation [item_id")
    )
    depth = nodes[scan_index][0]
    for node_depth, node in reversed(nodes[:scan_index]):
        if node_depth < depth and node.startswith(("Join", "Aggregate")):
            return node
        depth = min(depth, node_depth)


def reconciled(shop):
    return audits.reconcile_revenue(shop.orders, shop.items, shop.products)


@pytest.mark.parametrize(
    ("key", "joined"),
    [
        ("order_id", reconciled),
        ("product_id", reconciled),
        ("product_id", audits.broken_references),
    ],
)
def test_hot_key_triggers_skew_join_optimization(spark, medium_dir, key, joined):
    shop = SourceTables(spark, medium_dir).shop
    hot_key = when(col("item_id") % 3 == 0, 1).otherwise(col(key))
    result = joined(
        shop._replace(
            items=materialize(shop.items.withColumn(key, hot_key).repartition(8))
        )
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        result.collect()
    assert f"SortMergeJoin(skew=true) [{key}" in get_physical_plan(result)
