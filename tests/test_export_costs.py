"""Tests for shuffle volume and output size when exporting the standard analyses."""

from __future__ import annotations

import gzip

import pytest

from tests.comparing import rows
from tests.shops import AS_OF
from tests.test_costs import total_part_file_bytes, count_shuffled_rows, stages_run
from tillbook.plans import exports
from tillbook.queries.delivery import SourceTables
from tillbook.sources.parquet import store_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def shop(spark, small_dir):
    return SourceTables(spark, small_dir).shop


def test_compressed_exports_preserve_records_and_ordering(spark, shop, tmp_path):
    store_tables(shop, f"{tmp_path}/tables")
    analyses = exports.select_analyses(["order_gap_risk"])
    records = {}
    for name, compressed, decompress in (
        ("plain", False, bytes),
        ("gzip", True, gzip.decompress),
    ):
        summary = exports.export_analyses(
            spark,
            f"{tmp_path}/tables",
            f"{tmp_path}/{name}",
            AS_OF,
            analyses,
            compressed,
        )
        part_files = sorted(tmp_path.glob(f"{name}/*/part-*"))
        records[name] = [
            line
            for part in part_files
            for line in decompress(part.read_bytes()).splitlines()[1:]
        ]
        assert rows(summary, "row_count", "error") == [(len(records[name]), None)]
    assert records["gzip"] == records["plain"]
    assert (
        total_part_file_bytes(tmp_path / "gzip")
        < total_part_file_bytes(tmp_path / "plain") / 2
    )


def test_orders_are_stored_without_full_shuffle(spark, shop, tmp_path):
    with stages_run(spark) as stages:
        stored = store_tables(shop, str(tmp_path))
    assert rows(stored.orders) == rows(shop.orders)
    assert count_shuffled_rows(stages) <= shop.items.count() + 2 * shop.orders.count()
