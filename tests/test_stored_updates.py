"""Tables updated in place must stay correct after replays, out-of-order updates and failed writes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests import shops
from tests.comparing import rows
from tests.shops import AS_OF, line, order, update
from tillbook.model import ITEM_ARRIVALS, ITEMS, ORDER_ARRIVALS, ORDERS, UPDATES
from tillbook.plans.fact_table import reload_sales_month, write_sales_facts
from tillbook.plans.order_updates import DailyRevenue, CurrentOrdersTable
from tillbook.plans.quarantine import OrphanQuarantine
from tillbook.queries.order_updates import daily_close_job


def updates(spark, *records):
    return shops.table(spark, UPDATES, records)


def test_older_version_never_overwrites_newer_version(spark, tmp_path):
    current_orders = CurrentOrdersTable(spark, str(tmp_path))
    current_orders.load(shops.shop(spark, orders=[order(1), order(1), order(2)]).orders)
    newer = updates(
        spark, update(5, 2, 1, status=None), update(6, 2, 3, status="SHIPPED")
    )
    older = updates(
        spark, update(9, 1, 1, status="PLACED"), update(4, 2, 3, status="PLACED")
    )
    for batch in (newer, older, newer):
        current_orders.merge(batch)
        actual = rows(
            current_orders.read(), "order_id", "status", "update_id", "action"
        )
        assert actual == [
            (1, None, 5, "updated"),
            (2, "DELIVERED", None, "kept"),
            (3, "SHIPPED", 6, "inserted"),
        ]
    assert rows(current_orders.table.changed_rows(since=1), "order_id") == [(1,), (3,)]


def test_refresh_writes_only_affected_groups_and_recovers_from_failure(
    spark, tmp_path, failing_write
):
    shop = shops.shop(
        spark,
        orders=[order(1), order(2, region="WEST"), order(3, region="WEST")],
        items=[line(1, 1), line(1, 1), line(2, 2, price=5), line(3, 4, price=None)],
    )
    revenue = DailyRevenue(spark, str(tmp_path))
    revenue.build(shop.orders, shop.items)
    before = rows(revenue.read())
    with failing_write("summary"), pytest.raises(OSError):
        revenue.refresh(updates(spark, update(1, 1, 1, region=None)), shop.items)
    assert rows(revenue.read()) == before

    day = date(2026, 3, 1)
    for _ in range(2):
        revenue.refresh(updates(spark, update(2, 1, 4, region=None)), shop.items)
        assert rows(revenue.read()) == [(None, day, 2, 100.0), ("WEST", day, 1, 5.0)]
    assert rows(revenue.summary.changed_rows(since=1), *revenue.summary.key) == [
        (None, day),
        ("NORTH", day),
    ]


def test_quarantined_item_is_released_exactly_once_after_failure(
    spark, tmp_path, failing_write
):
    shop = shops.shop(
        spark,
        orders=[order(1)],
        items=[line(1, 1), line(2, 8), line(2, 8), line(3, 9), line(4, None)],
    )
    quarantine = OrphanQuarantine(spark, str(tmp_path))
    quarantine.load(shop.items, shop.orders)
    late_updates = updates(spark, update(1, 5, 8), update(2, 3, 8))
    with failing_write("held"), pytest.raises(OSError):
        quarantine.release(late_updates)
    expected = [
        (2, 8, "released", AS_OF + timedelta(days=3)),
        (3, 9, "held", None),
        (4, None, "held", None),
    ]
    for _ in range(2):
        assert rows(quarantine.outcomes()) == expected
        quarantine.release(late_updates)
        assert rows(quarantine.accepted.read().drop("released_at")) == [
            line(1, 1),
            line(2, 8),
        ]
        assert rows(quarantine.held.read()) == [line(3, 9), line(4, None)]


def test_reload_sales_month_overwrites_only_target_partition(spark, tmp_path):
    def make_shop(order_dates, price):
        orders = [
            order(key, time=order_date) for key, order_date in enumerate(order_dates)
        ]
        return shops.shop(
            spark,
            orders=orders,
            items=[line(key, key, price=price) for key in range(4)],
        )

    path = str(tmp_path)
    schema = write_sales_facts(
        make_shop(["01-01-2026", "01-02-2026", "01-03-2026", None], price=1), path
    ).schema
    january_files = sorted(tmp_path.glob("order_month=2026-01/*"))
    corrected = make_shop(["01-01-2026", "01-02-2026", "02-02-2026", None], price=2)
    for month in ("2026-02", "2026-03", None):
        reload_sales_month(corrected, path, month)
    stored = rows(
        spark.read.schema(schema).parquet(path), "item_id", "order_month", "net"
    )
    assert stored == [
        (0, "2026-01", 1.0),
        (1, "2026-02", 2.0),
        (2, "2026-02", 2.0),
        (3, None, 2.0),
    ]
    assert sorted(tmp_path.glob("order_month=2026-01/*")) == january_files
    with pytest.raises(ValueError):
        reload_sales_month(corrected, path, "../elsewhere")


def test_late_rows_restate_closed_day_and_preserve_earlier_versions(spark, tmp_path):
    def make_arrival_log(*arrivals):
        return [
            (index, key, datetime(2026, 3, day, 23, 59, 59))
            for index, (key, day) in enumerate(arrivals)
        ]

    tables = {
        ORDERS: [
            order(1),
            order(1),
            order(2),
            order(3, None),
            order(4, 4),
            order(5, 5, "09-03-2026"),
            order(6, 6),
        ],
        ITEMS: [
            line(1),
            line(1),
            line(2, 2, price=20),
            line(3, 3, price=None),
            *(line(n, n) for n in (4, 5, 6)),
        ],
        ORDER_ARRIVALS: make_arrival_log(
            (1, 1), (1, 8), (2, 3), (3, 1), (5, 1), (6, 1)
        ),
        ITEM_ARRIVALS: make_arrival_log(
            (1, 1), (1, 6), (2, 1), (3, 4), (4, 1), (5, 1), (6, 1), (7, 4)
        ),
    }
    tables[ITEMS].append(line(7, 6, quantity=-1, price=5))
    data_dir = shops.write_dataset(tmp_path, tables)
    march = [None, *(date(2026, 3, day) for day in range(1, 10))]
    expected = [
        (march[1], march[1], 1, 2, 2, 200.0),
        (march[1], march[3], 2, 3, 2, 220.0),
        (march[1], march[4], 3, 4, 2, 215.0),
        (march[9], march[9], 1, 1, 1, 100.0),
    ]
    for last_day, version_count in [(2, 1), (4, 3), (4, 3), (1, 3), (9, 4)]:
        assert (
            rows(daily_close_job(spark, data_dir, f"{tmp_path}/books", march[last_day]))
            == expected[:version_count]
        )
    assert rows(daily_close_job(spark, data_dir)) == expected
