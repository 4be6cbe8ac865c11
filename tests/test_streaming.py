"""Streaming job output must stay correct with late data, duplicates, restarts and replayed batches."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import shops
from tests.comparing import rows
from tests.shops import AS_OF, line, order, make_product, update
from tillbook.model import ITEMS, ORDERS, UPDATES
from tillbook.streaming.job import read_raw_stream, with_arrival_time
from tillbook.streaming.orders import (
    CleanOrders,
    CustomerRisk,
    OrderUpserts,
    TrailingOrderCounts,
)
from tillbook.streaming.quality import ItemQuarantine, OrphanAlerts
from tillbook.streaming.revenue import CategoryRevenue, RegionalRevenue


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes one file to a table's input directory and returns that directory's stream."""

    def write_batch(table, *records, hour=None):
        input_dir = tmp_path / table
        input_dir.mkdir(exist_ok=True)
        file = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(shops.make_arrow_table(table, records), file)
        if hour is not None:
            os.utime(file, (0, AS_OF.replace(hour=hour, tzinfo=UTC).timestamp()))
        return read_raw_stream(spark, str(input_dir), table, files_per_batch=1)

    return write_batch


def run_with_injected_failure(failure_context, job, *inputs):
    with failure_context, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        job.catch_up(*inputs)


def test_orders_are_deduplicated_regardless_of_lateness(spark, root, arrive):
    CleanOrders(spark, root).catch_up(
        arrive(ORDERS, order(1, None, "8-6-2020"), order(2, time="01-01-2030"))
    )
    job = CleanOrders(spark, root)
    job.catch_up(
        arrive(
            ORDERS,
            order(1, None, "8-6-2020"),
            order(3, time="soon"),
            order(3, time="soon"),
        )
    )
    expected = [
        (1, datetime(2020, 6, 8), True),
        (2, datetime(2030, 1, 1), False),
        (3, None, False),
    ]
    assert rows(job.read(), "order_id", "order_date", "customer_missing") == expected


def test_running_job_picks_up_new_files(spark, root, arrive):
    job = CleanOrders(spark, root)
    query = job.start(arrive(ORDERS, order(1)), every="100 milliseconds", partitions=2)
    try:
        arrive(ORDERS, *[order(2)] * 25_000, order(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read(), "order_id") == [(1,), (2,)]


def test_late_order_corrects_published_counts(spark, root, arrive):
    job = TrailingOrderCounts(spark, root, AS_OF, days=2)
    job.catch_up(
        arrive(
            ORDERS,
            order(1, time="10-01-2024"),
            order(2, time="01-01-2030"),
            order(3, time=None),
        )
    )
    assert rows(job.read(), "period_start", "order_count") == [
        (date(2024, 1, 9), 1),
        (date(2024, 1, 10), 1),
    ]
    job.catch_up(
        arrive(ORDERS, order(1, time="10-01-2024"), order(4, None, "09-01-2024"))
    )
    expected = [
        (date(2024, 1, 8), 1, 1),
        (date(2024, 1, 9), 2, 1),
        (date(2024, 1, 10), 1, 0),
    ]
    assert rows(job.read().drop("region_code")) == expected


def test_late_order_between_existing_orders_clears_risk_flag(
    spark, root, arrive, failing_write
):
    job = CustomerRisk(spark, root)
    job.catch_up(
        arrive(
            ORDERS,
            order(1, time="01-01-2026"),
            order(2, time="20-02-2026"),
            order(3, 2, None),
        )
    )
    assert rows(job.read(), "customer_id", "mean_gap_days", "risk_flag") == [
        (1, 50, "At Risk"),
        (2, None, "Normal"),
    ]
    late_orders = arrive(ORDERS, order(4, time="15-01-2026"), order(5, None))
    run_with_injected_failure(
        failing_write("customers", after_finishing=True), job, late_orders
    )
    job.catch_up(late_orders)
    assert rows(job.read(), "customer_id", "mean_gap_days", "risk_flag") == [
        (1, 25, "Normal"),
        (2, None, "Normal"),
    ]


def test_status_summary_reflects_latest_versions_after_failure(
    spark, root, arrive, failing_write
):
    job = OrderUpserts(spark, root)
    job.load(
        shops.shop(spark, orders=[order(1, status="PLACED"), order(2), order(2)]).orders
    )
    run_with_injected_failure(
        failing_write("board"),
        job,
        arrive(UPDATES, update(1, 5, 1), update(2, 1, 3, status=None, region=None)),
    )
    job.catch_up(arrive(UPDATES, update(3, 4, 1, status="SHIPPED"), update(1, 5, 1)))
    assert rows(job.read()) == [(None, None, 1, 1), ("NORTH", "DELIVERED", 2, 1)]


@pytest.mark.parametrize("after_finishing", [False, True])
def test_category_revenue_counts_replayed_batch_once(
    spark, root, arrive, failing_write, after_finishing
):
    products = shops.shop(
        spark, products=[make_product(1), make_product(2, category=None)]
    ).products
    job = CategoryRevenue(spark, root)
    items_stream = arrive(
        ITEMS, line(1, quantity=3), line(2, 1, 2, quantity=None), line(3, 1, 99)
    )
    run_with_injected_failure(
        failing_write("totals", after_finishing), job, items_stream, products
    )
    job.catch_up(arrive(ITEMS, line(4, quantity=-1)), products)
    assert rows(job.read()) == [(None, 1, None, None), ("Toys", 2, 200.0, 0.25)]


def test_item_is_counted_only_after_its_order_arrives(
    spark, root, arrive, failing_write
):
    job = RegionalRevenue(spark, root)
    job.catch_up(
        arrive(ORDERS, order(1), order(3)),
        arrive(ITEMS, line(1, 1), line(2, 2, price=7), line(3, 9)),
    )
    assert rows(job.read()) == [("NORTH", date(2026, 3, 1), 1, 100.0)]
    late_streams = arrive(ORDERS, order(1), order(2, time=None, region=None)), arrive(
        ITEMS, line(1, 1), line(4, 1, price=None)
    )
    run_with_injected_failure(failing_write("summary"), job, *late_streams)
    job.catch_up(*late_streams)
    assert rows(job.read()) == [
        (None, None, 1, 7.0),
        ("NORTH", date(2026, 3, 1), 2, 100.0),
    ]


@pytest.mark.parametrize("table", ["seen", "ledger"])
def test_regional_revenue_counts_replayed_batch_once_without_state_store(
    spark, root, arrive, failing_write, table
):
    job = RegionalRevenue(spark, root)
    streams = arrive(ORDERS, order(1), order(1)), arrive(
        ITEMS, line(1), line(1), line(2, price=7)
    )
    run_with_injected_failure(failing_write(table, after_finishing=True), job, *streams)
    job.catch_up(*streams)
    assert rows(job.read()) == [("NORTH", date(2026, 3, 1), 2, 107.0)]
    assert not os.path.exists(f"{root}/checkpoint/state")


def test_items_are_routed_unchanged_with_first_rejection_reason(spark, root, arrive):
    orders = shops.table(spark, ORDERS, [order(1), order(1)])
    job = ItemQuarantine(spark, root)
    assert rows(job.read()) == []
    job.catch_up(arrive(ITEMS, line(1, quantity=-1), line(2, None, quantity=0)), orders)
    job.catch_up(
        arrive(ITEMS, line(1, quantity=-1), line(3, quantity=0, discount=-5)), orders
    )
    assert rows(job.lines("accepted")) == [(*line(1, quantity=-1), None)] * 2
    assert rows(job.lines("quarantine")) == [
        (*line(2, None, quantity=0), "orphan_item"),
        (*line(3, quantity=0, discount=-5), "invalid_discount"),
    ]


def test_orphan_alert_is_raised_when_overdue_and_withdrawn_when_order_arrives(
    spark, root, arrive, failing_write
):
    job = OrphanAlerts(spark, root, patience=timedelta(hours=2))

    def write_batches_at(hour, orders, items):
        streams = arrive(ORDERS, *orders, hour=hour), arrive(ITEMS, *items, hour=hour)
        return [with_arrival_time(stream) for stream in streams]

    job.catch_up(
        *write_batches_at(
            0, [order(1)], [line(1, 1), line(2, 2), line(3, 3), line(4, None)]
        )
    )
    job.catch_up(*write_batches_at(2, [order(2)], [line(3, 3)]))
    assert rows(job.read()) == []
    job.catch_up(*write_batches_at(3, [], [line(5, 1), line(6, 6)]))
    assert rows(job.read(), "item_id", "state") == [(3, "open"), (4, "open")]

    late_streams = write_batches_at(4, [order(3)], [line(1, 1)])
    run_with_injected_failure(failing_write("waiting"), job, *late_streams)
    job.catch_up(*late_streams)
    assert rows(job.read(), "item_id", "state", "overdue_at", "withdrawn_at") == [
        (3, "withdrawn", AS_OF.replace(hour=2), AS_OF.replace(hour=4)),
        (4, "open", AS_OF.replace(hour=2), None),
    ]


@pytest.mark.parametrize(
    "runs", [[(2, 4, 10)], [(10,), (4,), (2,)], [(4, 10), (2,)]], ids=str
)
def test_alerts_depend_on_arrival_timestamps_not_processing_order(
    spark, root, tmp_path, arrive, runs
):
    batches_by_hour = {
        2: ([order(4)], [line(1, 1), line(2, 2), line(5, 5)]),
        4: ([order(2)], [line(3, 3), line(4, 4), line(5, 5)]),
        10: ([order(3), order(4)], [line(6, 6)]),
    }
    for hours in runs:
        for hour in hours:
            arrive(ORDERS, *batches_by_hour[hour][0], hour=hour)
            arrive(ITEMS, *batches_by_hour[hour][1], hour=hour)
        streams = (
            with_arrival_time(read_raw_stream(spark, f"{tmp_path}/{table}", table))
            for table in (ORDERS, ITEMS)
        )
        OrphanAlerts(spark, root).catch_up(*streams)
    timestamps = {hour: AS_OF.replace(hour=hour) for hour in batches_by_hour}
    assert rows(
        OrphanAlerts(spark, root).read(),
        "item_id",
        "state",
        "arrived_at",
        "withdrawn_at",
    ) == [
        (1, "open", timestamps[2], None),
        (2, "withdrawn", timestamps[2], timestamps[4]),
        (3, "withdrawn", timestamps[4], timestamps[10]),
        (5, "open", timestamps[2], None),
    ]


def test_heartbeat_raises_alerts_while_sources_are_idle(spark, root, arrive):
    job = OrphanAlerts(spark, root)
    streams = (
        arrive(ORDERS, hour=0),
        arrive(ITEMS, line(1), hour=0),
        arrive(UPDATES, update(1, 0, 9), hour=2),
    )
    job.catch_up(*map(with_arrival_time, streams))
    assert rows(job.read(), "item_id", "state") == [(1, "open")]
