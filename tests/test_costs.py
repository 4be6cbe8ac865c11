"""Tests for the shuffle volume, output size and per-task memory use of the more expensive jobs."""

from __future__ import annotations

import gzip
import random
from contextlib import contextmanager
from datetime import date, timedelta
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, floor, lit

from tests import shops
from tests.comparing import rows
from tests.shops import AS_OF
from tillbook.learning.recommendations import recommend_products
from tillbook.model import REQUESTS
from tillbook.operators import audits, reports
from tillbook.queries.delivery import SourceTables
from tillbook.session import session_settings, create_literal_df
from tillbook.sources.parquet import store, store_tables
from tillbook.streaming.quality import OrphanAlerts


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    assert stages


def count_shuffled_rows(stages) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def make_two_cliques(spark):
    """Return membership rows for two baskets of 300 nodes each, equivalent to about 180,000 directed edges."""
    return create_literal_df(
        spark,
        [(node // 300, node, 300) for node in range(600)],
        "basket long, node long, size long",
    )


@pytest.fixture
def shop(spark, medium_dir):
    return SourceTables(spark, medium_dir).shop


def total_part_file_bytes(directory) -> int:
    return sum(file.stat().st_size for file in directory.rglob("part-*"))


def test_store_compresses_better_than_default_codec(shop, tmp_path):
    shop.items.write.parquet(f"{tmp_path}/default")
    store(shop.items, f"{tmp_path}/stored")
    assert total_part_file_bytes(tmp_path / "stored") < 0.8 * total_part_file_bytes(
        tmp_path / "default"
    )


def test_orphan_alerts_shuffle_matched_items_once(spark, as_if_large, tmp_path):
    arrived_at = lit("2026-07-08").cast("timestamp_ntz").alias("arrived_at")
    source_df = spark.range(20_000).select(
        floor(col("id") / 20).alias("order_id"), col("id").alias("item_id"), arrived_at
    )
    source_df.write.parquet(f"{tmp_path}/lines")
    orders, items = (
        spark.readStream.schema(source_df.schema).parquet(f"{tmp_path}/lines")
        for _ in range(2)
    )
    shuffled_row_counts = []

    class InstrumentedOrphanAlerts(OrphanAlerts):
        def _advance(self, *args):
            with stages_run(spark) as stages:
                super()._advance(*args)
            shuffled_row_counts.append(count_shuffled_rows(stages))

    job = InstrumentedOrphanAlerts(spark, f"{tmp_path}/job")
    job.catch_up(orders, items)
    assert rows(job.read()) == [] and 0 < sum(shuffled_row_counts) < 1.5 * 20_000


def test_daily_sales_are_not_reshuffled_per_grain(spark, as_if_large, shop):
    def measure_shuffle(*grains):
        with stages_run(spark) as stages:
            reports.build_periodic_reports(
                shop.orders, shop.items, shop.products, grains
            ).collect()
        return count_shuffled_rows(stages)

    assert (
        measure_shuffle("daily", "weekly", "monthly") - measure_shuffle("daily")
        < shop.items.count() / 5
    )


def test_referential_integrity_audit_scales_task_count_with_input_size(
    spark, shop, monkeypatch
):
    expected = rows(audits.broken_references(shop))
    monkeypatch.setattr("tillbook.session._TASK_BYTES", 20_000)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
    }
    with session_settings(spark, small_partition_conf), stages_run(spark) as stages:
        assert rows(audits.broken_references(shop)) == expected
    assert max(stage.numCompleteTasks() for stage in stages) > 24


def test_reading_materialized_recommendations_does_not_shuffle(spark, as_if_large):
    shop = shops.make_shop_from_baskets(spark, [[1, 2]] * 3 + [[1], [3]])
    orders = shop.orders.withColumn("customer_id", col("order_id"))
    recommendations = recommend_products(orders, shop.items, date(2027, 1, 1), count=1)
    with stages_run(spark) as stages:
        for df in recommendations:
            assert rows(df, "product_id") == [(1,), (2,), (3,), (3,), (3,)]
    assert count_shuffled_rows(stages) == 0


def test_writing_monthly_partitions_shuffles_items_once(
    spark, as_if_large, shop, tmp_path
):
    with stages_run(spark) as stages:
        stored = store_tables(shop, str(tmp_path))
    assert stored.items.count() == shop.items.count()
    assert count_shuffled_rows(stages) <= shop.items.count() + 3 * shop.orders.count()


def dense_baskets() -> list:
    """Return baskets drawn from 300 products so that nearly every product pair co-occurs."""
    rng = random.Random(4)
    return [rng.sample(range(300), 40) for _ in range(300)]


def test_product_sales_are_not_reshuffled_per_date_range(spark, shop):
    end_dates = (date(2026, 3, 1) + timedelta(days) for days in range(100))
    requests = shops.table(
        spark,
        REQUESTS,
        [(i, "daily", "2024-01-01", str(end)) for i, end in enumerate(end_dates)],
    )
    with stages_run(spark) as stages:
        assert (
            len(
                rows(
                    reports.get_period_top_products(
                        requests, shop.orders, shop.items, shop.products
                    )
                )
            )
            == 300
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= shop.items.count()


def test_map_side_deduplication_does_not_buffer_entire_input_split(spark):
    source_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "least(id, 400000) AS key", "7 AS value"
    )
    with stages_run(spark) as stages:
        assert rows(audits.deduplicate_rows(source_df).filter("copies > 1")) == [
            (400_000, 7, 200_000)
        ]
    (map_stage,) = (stage for stage in stages if stage.shuffleWriteRecords())
    assert (
        map_stage.shuffleWriteRecords() < 401_000
        and map_stage.peakExecutionMemory() < 1 << 20
    )
