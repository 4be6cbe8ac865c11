"""Business report queries for requested date ranges and calendar periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import reports
from tillbook.plans.reporting import run_report_requests
from tillbook.queries import sql_terms as sql
from tillbook.queries.delivery import SourceTables
from tillbook.session import new_scratch_path
from tillbook.sources.parquet import store, store_tables


def _parse_date_sql(column: str) -> str:
    date_text = (
        rf"regexp_extract({sql.strip_whitespace(column)}, '^\d{{4}}-\d\d?-\d\d?$')"
    )
    return f"CASE WHEN {date_text} NOT LIKE '0000%' THEN try_strptime({date_text}, '%Y-%m-%d')::DATE END"


PREVIOUS_PERIODS_SQL = f"""
    WITH judged AS (
        SELECT request_id, lower({sql.strip_whitespace("report_type")}) AS kind,
               {_parse_date_sql("start_date")} AS first_day, {_parse_date_sql("end_date")} AS last_day,
               CASE WHEN kind IS NULL OR kind NOT IN ('daily', 'weekly', 'monthly') THEN 'bad_type'
                    WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
                    WHEN first_day > last_day THEN 'reversed' ELSE 'ok' END AS outcome
        FROM report_requests
    )
    SELECT request_id, outcome, kind AS report_type, first_day AS start_date, last_day AS end_date,
           first_day - (last_day - first_day + 1)::INTEGER AS prev_start, first_day - 1 AS prev_end
    FROM judged WHERE outcome = 'ok'
    UNION ALL BY NAME
    SELECT request_id, outcome FROM judged WHERE outcome <> 'ok'
"""


def previous_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report request's validation outcome and, if valid, the preceding period of equal length."""
    return reports.parse_report_requests(SourceTables(spark, data_dir).requests)


_VALID_REQUESTS = f"(SELECT * FROM ({PREVIOUS_PERIODS_SQL}) WHERE outcome = 'ok')"
_METRIC_AGGREGATES = """count(DISTINCT order_id) AS total_orders, coalesce(sum(net), 0) AS total,
              count(DISTINCT customer_id) AS unique_customers"""
_GROSS_REVENUE = "sum(quantity * unit_price::DECIMAL(20, 2))"
_ORDER_BY_GROSS_DESC = (
    f"ORDER BY {_GROSS_REVENUE} DESC NULLS LAST, product_name NULLS FIRST"
)
_TOP_PRODUCT_COLUMNS = ", ".join(
    f"max(product_name) FILTER (place = {rank}) AS top_product_{rank}"
    for rank in (1, 2, 3)
)
_REPORT_COLUMNS = f"total_orders, {sql.double('total')} revenue, unique_customers, top_product_1, top_product_2, top_product_3"
_COMPARISON_COLUMNS = f"""{sql.double("coalesce(base, 0)")} AS prev_revenue,
                  {sql.rounded_ratio("100 * (total - base)", "base", 2)} AS revenue_change_percent"""

PERIOD_SUMMARY_SQL = f"""
    SELECT request_id, end_inclusive, total_orders, {sql.double("total")} AS revenue, unique_customers
    FROM (
        SELECT request_id, end_inclusive, {_METRIC_AGGREGATES}
        FROM (SELECT *, unnest([true, false]) AS end_inclusive FROM {_VALID_REQUESTS})
        LEFT JOIN {sql.SALES} ON order_date >= start_date AND order_date < end_date + end_inclusive::INTEGER
        GROUP BY ALL
    )
"""


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and unique customers per requested range, both end-inclusive and end-exclusive."""
    tables = SourceTables(spark, data_dir)
    return reports.summarize_periods(tables.requests, tables.orders, tables.items)


def _top_products_sql(days_left_out: int) -> str:
    return f"""
        SELECT request_id, (row_number() OVER (PARTITION BY request_id {_ORDER_BY_GROSS_DESC}))::INTEGER AS place, product_name,
               {sql.double(_GROSS_REVENUE)} AS gross_revenue
        FROM {sql.SALES} JOIN {sql.CLEAN_PRODUCTS} USING (product_id)
        JOIN {_VALID_REQUESTS} ON order_date::DATE BETWEEN start_date AND end_date - {days_left_out}
        GROUP BY request_id, product_name QUALIFY place <= 3
    """


PERIOD_TOP_PRODUCTS_SQL = _top_products_sql(days_left_out=0)


def period_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by gross revenue for each requested range."""
    tables = SourceTables(spark, data_dir)
    return reports.get_period_top_products(
        tables.requests, tables.orders, tables.items, tables.products
    )


def _report_sql(days_left_out: int) -> str:
    return f"""
        WITH asked AS (
            SELECT request_id, report_type, prev_start, prev_end, {_METRIC_AGGREGATES}
            FROM {_VALID_REQUESTS}
            LEFT JOIN {sql.SALES} ON order_date::DATE BETWEEN start_date AND end_date - {days_left_out} GROUP BY ALL
        ), earlier AS (
            SELECT request_id, sum(net) AS base
            FROM {_VALID_REQUESTS}
            JOIN {sql.SALES} ON order_date::DATE BETWEEN prev_start AND prev_end - {days_left_out} GROUP BY ALL
        ), best AS (
            SELECT request_id, {_TOP_PRODUCT_COLUMNS} FROM ({_top_products_sql(days_left_out)}) GROUP BY ALL
        )
        SELECT request_id, report_type, {_REPORT_COLUMNS}, prev_start, prev_end, {_COMPARISON_COLUMNS}
        FROM asked LEFT JOIN earlier USING (request_id) LEFT JOIN best USING (request_id)
    """


PERIOD_REPORT_JOB_SQL = _report_sql(days_left_out=0)


def period_report_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the cleaned tables and build a report from them for each valid request. Rejected requests are written
    with their rejection reasons."""
    tables = SourceTables(spark, data_dir)
    out = out or new_scratch_path(spark, "reports")
    store_tables(tables.shop, f"{out}/tables")
    results = run_report_requests(spark, f"{out}/tables", tables.requests)
    store(results.rejected, f"{out}/rejected_requests")
    return reports.flatten_report(results.reports).drop("start_date", "end_date")


PERIOD_REPORT_WITHOUT_END_DAY_SQL = _report_sql(days_left_out=1)


def period_report_without_end_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report for each valid request using an exclusive end date, to match figures computed by
    comparing order timestamps with date-only values."""
    tables = SourceTables(spark, data_dir)
    report = reports.build_period_report(
        tables.requests,
        tables.orders,
        tables.items,
        tables.products,
        end_inclusive=False,
    )
    return reports.flatten_report(report).drop("start_date", "end_date")


PERIODIC_REPORTS_SQL = f"""
    WITH sales AS (
        SELECT *, unnest(['daily', 'weekly', 'monthly']) AS grain,
               unnest([INTERVAL 1 DAY, INTERVAL 1 WEEK, INTERVAL 1 MONTH]) AS span,
               unnest([order_date, date_trunc('week', order_date), date_trunc('month', order_date)])::DATE period_start
        FROM {sql.SALES} WHERE order_date IS NOT NULL
    ), totals AS (
        SELECT grain, period_start, span, {_METRIC_AGGREGATES} FROM sales GROUP BY ALL
    ), earlier AS (
        SELECT grain, (period_start + span)::DATE AS period_start, total AS base FROM totals
    ), placed AS (
        SELECT grain, period_start, product_name,
               row_number() OVER (PARTITION BY grain, period_start {_ORDER_BY_GROSS_DESC}) AS place
        FROM sales JOIN {sql.CLEAN_PRODUCTS} USING (product_id) GROUP BY grain, period_start, product_name
    )
    SELECT grain, period_start, {_REPORT_COLUMNS}, {_COMPARISON_COLUMNS}
    FROM totals
    LEFT JOIN earlier USING (grain, period_start)
    LEFT JOIN (SELECT grain, period_start, {_TOP_PRODUCT_COLUMNS} FROM placed GROUP BY ALL) USING (grain, period_start)
"""


def periodic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business report for each day, week and month with sales, compared with the previous period."""
    tables = SourceTables(spark, data_dir)
    return reports.flatten_report(
        reports.build_periodic_reports(tables.orders, tables.items, tables.products)
    )
