"""Jobs that run report requests against the stored tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tillbook.model import RAW_SCHEMAS, REQUESTS
from tillbook.operators.reports import (
    build_period_report,
    parse_report_requests,
    get_report_day_spans,
)
from tillbook.session import create_literal_df
from tillbook.sources.parquet import open_tables

_REJECTION_MESSAGES = {
    "bad_type": "the report type must be daily, weekly or monthly",
    "bad_date": "both dates must be real days written as yyyy-MM-dd",
    "reversed": "the start lies after the end",
}


class ReportResults(NamedTuple):
    """Reports for valid requests, and the raw invalid requests with their rejection reason in ``outcome``."""

    reports: DataFrame
    rejected: DataFrame


def run_report_requests(
    spark: SparkSession,
    tables_root: str,
    requests: DataFrame,
    end_inclusive: bool = True,
) -> ReportResults:
    """Run a batch of requests, reading only the months they need. Invalid requests do not block the others."""
    shop = open_tables(spark, tables_root, get_report_day_spans(requests))
    validation_errors = (
        parse_report_requests(requests)
        .filter(col("outcome") != "ok")
        .select("request_id", "outcome")
    )
    return ReportResults(
        reports=build_period_report(
            requests, shop.orders, shop.items, shop.products, end_inclusive
        ),
        rejected=requests.join(validation_errors, "request_id"),
    )


def create_report_request(
    spark: SparkSession, report_type: str, start_date: str, end_date: str
) -> DataFrame:
    """Create a single-row request DataFrame. Raises ``ValueError`` with the reason if the request is invalid."""
    request = create_literal_df(
        spark, [(1, report_type, start_date, end_date)], RAW_SCHEMAS[REQUESTS].toDDL()
    )
    outcome = parse_report_requests(request).first().outcome
    if outcome != "ok":
        raise ValueError(f"{outcome}: {_REJECTION_MESSAGES[outcome]}")
    return request


def run_report_request(
    spark: SparkSession,
    tables_root: str,
    report_type: str,
    start_date: str,
    end_date: str,
    end_inclusive: bool = True,
) -> DataFrame:
    """Return the single-row report for a type and date range. Raises ``ValueError`` with the reason if invalid."""
    request = create_report_request(spark, report_type, start_date, end_date)
    return run_report_requests(spark, tables_root, request, end_inclusive).reports


def format_report(report: Row) -> str:
    """Format a report as plain text for a terminal or email."""
    change_percent = report.revenue_change_percent
    best_sellers = [
        f"  {rank}. {product.product_name or '(no name)'}: {product.gross_revenue or 0:,.2f}"
        for rank, product in enumerate(report.top_products, start=1)
    ]
    return "\n".join(
        [
            f"{report.report_type.capitalize()} report, {report.start_date} to {report.end_date}",
            f"{report.total_orders:,} orders by {report.unique_customers:,} customers, revenue {report.revenue:,.2f}",
            f"Against {report.prev_start} to {report.prev_end} (revenue {report.prev_revenue:,.2f}): "
            + (
                "nothing to compare with"
                if change_percent is None
                else f"{change_percent:+.2f}%"
            ),
            "Best sellers before discounts:",
            *(best_sellers or ["  none"]),
        ]
    )
