"""End-to-end tests for the batch jobs and CLI, from CSV input to CSV output. All customer data is synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests.comparing import rows
from tests.shops import AS_OF
from tillbook import cli
from tillbook.plans import exports, reporting
from tillbook.queries.delivery import SourceTables
from tillbook.sources.parquet import open_tables, store_tables

EXTRACTS = {
    "customers.csv": "customer_id,customer_name,email,registration_date,customer_type\n"
    '1,"Test, Ann",ann@example.test,2026-02-01,VIP\n2,Bo Test,nobody,2026-02-02,REGULAR\n',
    "products.csv": "product_id,product_name,category,subcategory,cost_price\n1,  big mug ,Home,,1.5\n2,Pot,Home,,2\n",
    "orders.csv": "order_id,customer_id,order_date,status,region_code\n"
    "1,1.0,2026-03-01 09:30:00,DELIVERED,NORTH\n2,,28-02-2026,PLACED,EAST\n",
    "order_items.csv": "item_id,order_id,product_id,quantity,unit_price,discount_percent\n"
    "1,1,1,2,100.00,10\n2,1,2,1,20,0\n3,2,1,1,100,0\n4,9,2,1,50,110\n",
}


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name, text in EXTRACTS.items():
        (raw_dir / name).write_text(text)
    return str(raw_dir)


@pytest.fixture(scope="module")
def tables(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    store_tables(SourceTables(spark, small_dir).shop, root)
    return root


def read_csv_records(directory):
    part_files = sorted(Path(directory).glob("*.csv"))
    return [
        record
        for part in part_files
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def test_pipeline_stages_run_individually(spark, raw, tmp_path, capsys):
    dirty_dir, cleaned_dir, tables_dir, out_dir = (
        f"{tmp_path}/{name}" for name in ("dirty", "cleaned", "tables", "out")
    )
    assert cli.main(["dirty", raw, dirty_dir]) == 0
    assert (
        cli.main(
            [
                "clean",
                dirty_dir,
                cleaned_dir,
                "--as-of",
                "2026-07-08",
                "--policy",
                "strict",
            ]
        )
        == 0
    )
    assert (
        cli.main(["load", cleaned_dir, tables_dir])
        == cli.main(["load", cleaned_dir, tables_dir])
        == 0
    )
    assert rows(
        open_tables(spark.newSession(), tables_dir).items, "item_id", "quantity"
    ) == [(1, -2), (2, -1), (3, -1)]
    assert (
        cli.main(
            [
                "export",
                tables_dir,
                out_dir,
                "--as-of",
                "2026-07-08",
                "--only",
                "net_returned_products",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "net_returned_products: 2 rows\n"
    assert (
        cli.main(["quarantine", raw, f"{tmp_path}/sorted", "--as-of", "2026-07-08"])
        == 0
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/sorted/order_items/kept=false"), "item_id"
    ) == [(4,)]


MALFORMED_PRODUCTS_CSV = (
    "product_id,product_name,category,subcategory,cost_price\n"
    '1,Mug,Home,Cups, 5.00\n2,Disk 5",Tech,"a\nb",7"\n   \n3e0,Pot,Home,,1e3\n'
    '4,Lid,Home\n5,Jar,Home,Cups,12,50\n6,"Pan\n'
)


def test_invalid_input_exits_with_error_message(spark, raw, tables, tmp_path, capsys):
    error_cases = {
        "the start lies after the end": [
            "report",
            tables,
            "weekly",
            "2026-03-02",
            "2026-03-01",
        ],
        "No extract of shop_customers": ["load", str(tmp_path), f"{tmp_path}/tables"],
        "is the input folder": ["clean", raw, f"file:{raw}/", "--as-of", "2026-07-08"],
        "Unknown analyses: typo": [
            "export",
            tables,
            f"{tmp_path}/out",
            "--as-of",
            "2026-07-08",
            "--only",
            "typo",
        ],
        "`typo` cannot be resolved": ["sql", tables, "SELECT typo FROM shop_orders"],
    }
    for expected_message, command in error_cases.items():
        assert cli.main(command) == 2
        assert expected_message in capsys.readouterr().err


def test_export_continues_after_failed_analysis(spark, tables, tmp_path):
    def failing_analysis(items):
        return items.select("no_such_column")

    analyses = [
        exports.Analysis(0, failing_analysis, ["items"]),
        *exports.select_analyses(["top_customers"]),
    ]
    failed, succeeded = exports.export_analyses(
        spark, tables, str(tmp_path), AS_OF, analyses
    ).collect()
    assert failed.row_count is None and "no_such_column" in failed.error
    assert tuple(succeeded) == (2, "top_customers", 10, None)


def test_exports_are_sorted_across_part_files(spark, as_if_large, tables, tmp_path):
    exports.export_analyses(
        spark,
        tables,
        str(tmp_path),
        AS_OF,
        exports.select_analyses(["revenue_concentration"]),
    )
    revenues = [
        float(record["revenue"] or "-inf")
        for record in read_csv_records(tmp_path / "14_revenue_concentration")
    ]
    assert len(list(tmp_path.glob("*/*.csv"))) > 1 and revenues == sorted(
        revenues, reverse=True
    )


def test_each_request_is_either_processed_or_rejected(spark, small_dir, tables):
    requests = SourceTables(spark, small_dir).requests
    results = reporting.run_report_requests(spark, tables, requests)
    processed_ids, rejected_ids = (rows(df, "request_id") for df in results)
    assert sorted(processed_ids + rejected_ids) == rows(requests, "request_id")
    assert set(rows(results.rejected, "outcome")) <= {
        ("bad_type",),
        ("bad_date",),
        ("reversed",),
    }
