"""Tests for cleaning, data quality rules and policies, and defect injection. All email addresses are synthetic."""

from __future__ import annotations

import pytest

from tests import shops
from tests.comparing import rows
from tests.shops import AS_OF, customer, line, order, make_product
from tillbook.operators import cleaning, defects
from tillbook.queries.delivery import SourceTables
from tillbook.session import create_literal_df


def test_cleaning_is_idempotent(spark, odd_dir):
    once = SourceTables(spark, odd_dir).shop
    twice = cleaning.clean_tables(once)
    assert (rows(twice.orders), rows(twice.products)) == (
        rows(once.orders),
        rows(once.products),
    )


def test_empty_string_key_is_flagged_as_missing(spark):
    keys_df = create_literal_df(spark, [("7",), ("",), (None,)], "customer_id string")
    flagged = cleaning.flag_missing_keys(keys_df, "customer_id", "missing")
    assert rows(flagged) == [(None, True), (None, True), ("7", False)]


def test_inject_defects_changes_only_targeted_rows_and_columns(spark):
    raw = shops.raw_shop(
        spark,
        customers=[customer(50, email="a@b.com"), customer(51)],
        products=[make_product(10, "Big Mug"), make_product(11)],
        orders=[order(-13), order(3), order(4), order(23, time="soon")],
        items=[line(4), line(101, quantity=2), line(700)],
    )
    dirty = defects.inject_defects(raw)
    assert [table.dtypes for table in dirty] == [table.dtypes for table in raw]
    assert rows(dirty.customers) == [customer(50, email="ab"), customer(51)]
    assert rows(dirty.products) == [make_product(10, "  big mug   "), make_product(11)]
    assert rows(dirty.orders) == [
        order(-13, None),
        order(3, time="01-03-2026"),
        order(4),
        order(23, time="soon"),
    ]
    assert rows(dirty.items) == [
        line(4),
        line(101, quantity=-2),
        line(700, -700, discount=110),
    ]
