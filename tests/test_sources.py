"""Tests for CSV round trips, stored tables and versioned table upserts. All test strings are synthetic."""

from __future__ import annotations

import csv
import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests import shops
from tests.comparing import rows
from tests.shops import order
from tillbook.queries.cleaning import read_orders_csv
from tillbook.session import create_literal_df
from tillbook.sources import files
from tillbook.sources.csv_text import parse_item_lines, parse_order_lines
from tillbook.sources.parquet import query_tables, store_tables
from tillbook.sources.versioned import VersionedTable


@pytest.mark.parametrize("parse", [parse_order_lines, parse_item_lines])
def test_parser_tolerates_malformed_csv_lines(spark, parse):
    raw_lines = [
        '1,"open',
        '1,2,a"b,c,d',
        '"',
        "1,2\n3,4,5,6",
        "," * 50_000,
        '"' + '""' * 50_000,
    ]
    lines_df = create_literal_df(
        spark, enumerate(raw_lines), "line_id long, line_text string"
    )
    assert [row[:2] for row in rows(parse(lines_df))] == list(enumerate(raw_lines))


def test_rejected_csv_lines_are_saved_with_raw_text(spark, tmp_path):
    lines = [(1, "orders", "1,2,,,"), (2, "orders", "x,2,,,"), (3, "orders", "1,2")]
    read_orders_csv(
        spark,
        shops.write_dataset(tmp_path, {"csv_lines": lines}),
        f"{tmp_path}/rejected",
    )
    assert rows(spark.read.parquet(f"{tmp_path}/rejected")) == [
        (2, "x,2,,,", "bad_id"),
        (3, "1,2", "field_count"),
    ]


def test_query_parameters_prevent_sql_injection(spark, as_if_large, tmp_path):
    payload = "x' OR '1'='1"
    orders = [
        order(1, time="2025-03-09 02:30:00", status=payload),
        order(2),
        order(3, status=payload),
    ]
    store_tables(shops.shop(spark, orders=orders), str(tmp_path))
    query = (
        "SELECT order_id FROM shop_orders WHERE order_date = :time AND status = :status"
    )
    result = query_tables(
        spark,
        str(tmp_path),
        query,
        {"time": datetime(2025, 3, 9, 2, 30), "status": payload},
    )
    assert rows(result) == [(1,)]


@pytest.fixture
def stock(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "stock"), "name string, units long", key=["name"]
    )


def make_entries_df(table, *records):
    return create_literal_df(table.spark, records, table.schema)


def test_upsert_keeps_latest_row_per_key_including_null_key(stock):
    assert (stock.version(), rows(stock.read())) == (0, [])
    stock.replace(make_entries_df(stock, ("a", 1), ("b", 1), (None, 1)))
    stock.upsert(make_entries_df(stock, ("a", 2), (None, 2)))
    stock.upsert(make_entries_df(stock, ("a", None), ("c", 3)))
    assert rows(stock.read()) == [(None, 2), ("a", None), ("b", 1), ("c", 3)]
    assert rows(
        stock.read(version=2, keys=make_entries_df(stock, ("a", 0), ("c", 0)))
    ) == [("a", 2)]
    assert rows(stock.changed_rows(since=1)) == [(None, 2), ("a", None), ("c", 3)]
    assert stock.changed_rows(since=0) is None


def test_uncommitted_write_is_ignored(spark, stock):
    stock.replace(make_entries_df(stock, ("a", 1)))
    with pytest.raises(PySparkException):
        stock.upsert(
            spark.range(9).select(
                lit("a").alias("name"), raise_error("lost").cast("long").alias("units")
            )
        )
    make_entries_df(stock, ("a", 99)).write.parquet(
        f"{stock.root}/0000000002-changes", mode="overwrite"
    )
    assert rows(stock.read()) == [("a", 1)]
    stock.upsert(make_entries_df(stock, ("b", 2)))
    assert rows(stock.read()) == [("a", 1), ("b", 2)]


def folders_read(table):
    return {Path(file).parent.name.lstrip("0") for file in table.read().inputFiles()}


def test_table_of_mostly_changes_is_compacted_into_full_snapshot(stock):
    stock = replace(stock, max_change_folders=2)
    for units in range(4):
        stock.upsert(make_entries_df(stock, ("a", units), (str(units), units)))
    assert rows(stock.read()) == [("0", 0), ("1", 1), ("2", 2), ("3", 3), ("a", 3)]
    assert folders_read(stock) == {"3-full", "4-changes"}
    obsolete = {Path(path).name.lstrip("0") for path in stock.obsolete_folders(4)}
    assert obsolete == {"1-changes", "2-changes", "3-changes"}
    assert rows(stock.changed_rows(since=2)) == [("2", 2), ("3", 3), ("a", 3)]


def test_small_changes_are_compacted_without_rewriting_large_table(spark, stock):
    stock = replace(stock, max_change_folders=3)
    stock.replace(spark.range(50_000).selectExpr("string(id) AS name", "0 AS units"))
    for units in range(1, 7):
        stock.upsert(make_entries_df(stock, ("0", units), (str(units), units)))
    assert folders_read(stock) == {"1-full", "6-folded", "7-changes"}
    assert rows(stock.read().filter("units > 0")) == [
        ("0", 6),
        *((str(units), units) for units in range(1, 7)),
    ]
    keys_df = make_entries_df(stock, ("0", 0), ("1", 0), ("5", 0))
    assert rows(stock.read(version=5, keys=keys_df)) == [("0", 4), ("1", 1), ("5", 0)]
    assert stock.read().count() == 50_000
    assert rows(stock.changed_rows(since=5)) == [("0", 6), ("5", 5), ("6", 6)]


def test_key_lookup_reads_only_matching_buckets(spark, as_if_large, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long, units long", key=["id"])
    table.replace(spark.range(10_000).selectExpr("nullif(id, 0) AS id", "1 AS units"))
    assert len(table.read().inputFiles()) == 5
    result = table.read(
        keys=make_entries_df(table, (None, 0), (3, 0), (9_999, 0), (20_000, 0))
    )
    assert (
        rows(result) == [(None, 1), (3, 1), (9_999, 1)]
        and len(result.inputFiles()) == 2
    )
    assert table.read(keys=spark.range(1, 10_000, 7)).count() == 1429
    assert rows(table.read(keys=make_entries_df(table))) == []


def test_metadata_reads_do_not_grow_with_version_history(stock, monkeypatch):
    for units in range(8):
        stock.replace(make_entries_df(stock, ("a", units)))
    stock.upsert(make_entries_df(stock, ("b", 1)))
    opened_paths, read_text = [], files.read_text
    with monkeypatch.context() as patch:
        patch.setattr(files, "list_names", None)
        patch.setattr(
            files,
            "read_text",
            lambda spark, path: opened_paths.append(path) or read_text(spark, path),
        )
        assert rows(stock.read()) == [("a", 7), ("b", 1)] and len(opened_paths) == 3
    files.write_text(stock.spark, f"{stock.root}/_LATEST", "")
    assert rows(stock.read()) == [("a", 7), ("b", 1)]
