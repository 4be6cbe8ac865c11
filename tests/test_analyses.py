"""Boundary tests for analyses and reports, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tests import shops
from tests.comparing import rows
from tests.shops import AS_OF, customer, line, order, make_product
from tillbook.model import REQUESTS
from tillbook.operators import reports


def buyers(spark, *totals):
    """Return orders and line items in which customer n spends `totals[n]`."""
    shop = shops.shop(
        spark,
        orders=[order(key, key) for key in range(len(totals))],
        items=[line(key, key, price=total) for key, total in enumerate(totals)],
    )
    return shop.orders, shop.items


def values_sorted_by_key(df, key_column, value_column):
    return [value for _, value in rows(df, key_column, value_column)]


def test_previous_period_has_same_number_of_days(spark):
    requests = shops.table(
        spark, REQUESTS, [(1, "monthly", "2026-03-01", "2026-03-31")]
    )
    parsed_requests = reports.parse_report_requests(requests)
    assert rows(parsed_requests, "prev_start", "prev_end") == [
        (date(2026, 1, 29), date(2026, 2, 28))
    ]


@pytest.mark.parametrize(
    ("end_inclusive", "expected"),
    [(True, (1, 50.0, [("Mug", 100.0)], 25.0)), (False, (0, 0.0, [], None))],
)
def test_single_day_report_is_empty_unless_end_inclusive(
    spark, end_inclusive, expected
):
    shop = shops.shop(
        spark,
        products=[make_product(1, "mug")],
        orders=[
            order(1, time="2026-03-01 23:59:59"),
            order(2, time="28-02-2026"),
            order(3, time="02-03-2026"),
        ],
        items=[line(1, 1, discount=50), line(2, 2, price=40), line(3, 3)],
    )
    requests = shops.table(spark, REQUESTS, [(1, "daily", "2026-03-01", "2026-03-01")])
    report = reports.build_period_report(
        requests, shop.orders, shop.items, shop.products, end_inclusive
    )
    assert rows(
        report, "total_orders", "revenue", "top_products", "revenue_change_percent"
    ) == [expected]


def test_rejects_unknown_grain(spark):
    shop = shops.shop(spark)
    with pytest.raises(ValueError, match="yearly"):
        reports.build_periodic_reports(
            shop.orders, shop.items, shop.products, ("yearly",)
        )
