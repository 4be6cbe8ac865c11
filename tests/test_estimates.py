"""Tests comparing approximate queries with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from math import ceil

import pytest
from pyspark.sql.functions import lit

from tests.comparing import rows, sql_rows
from tillbook.operators.estimates import assign_quartile
from tillbook.queries import estimates
from tillbook.queries import sql_terms as sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_are_within_three_percent(spark, folder):
    exact = sql_rows(
        folder,
        f"""SELECT grain, first_day, count(DISTINCT customer_id)
            FROM (
                SELECT customer_id, unnest(['daily', 'weekly', 'monthly', 'all']) AS grain,
                       unnest([order_date, date_trunc('week', order_date), date_trunc('month', order_date), NULL])::DATE
                           AS first_day
                FROM {sql.PARSED_ORDERS} WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
            ) GROUP BY ALL""",
    )
    estimated = {
        (grain, day): count
        for grain, day, count in rows(estimates.approx_unique_customers(spark, folder))
    }
    assert estimated == pytest.approx(
        {(grain, day): count for grain, day, count in exact}, rel=0.03
    )


def test_approx_percentiles_are_order_values_within_rank_tolerance(spark, folder):
    values_by_region = dict(
        sql_rows(
            folder,
            f"""SELECT region_code, list({sql.double("total")} ORDER BY total)
                FROM (
                    SELECT order_id, region_code, sum(net) AS total
                    FROM {sql.DISTINCT_ORDERS} JOIN {sql.DISTINCT_LINES} USING (order_id) GROUP BY ALL
                ) WHERE total IS NOT NULL GROUP BY ALL""",
        )
    )
    actual = rows(estimates.approx_order_value_percentiles(spark, folder))
    assert len(actual) == 5 * len(values_by_region)
    for region, percentile, count, value in actual:
        values = values_by_region[region]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 1 + count / 1000
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_approx_quartiles_are_consistent_with_exact_ranks(spark, folder, tmp_path):
    total_expr = sql.double("coalesce(sum(net), 0)")
    totals = dict(
        sql_rows(
            folder,
            f"SELECT customer_id, {total_expr} FROM {sql.CUSTOMER_SALES} GROUP BY ALL",
        )
    )
    negated_totals = sorted(-value for value in totals.values())
    actual = rows(estimates.approx_customer_quartiles(spark, folder, str(tmp_path)))
    assert {customer: value for customer, value, _ in actual} == totals
    for _, value, quartile in actual:
        min_rank = bisect_left(negated_totals, -value)
        max_rank = bisect_right(negated_totals, -value) + 1
        assert (
            ceil(4 * min_rank / len(actual))
            <= quartile
            <= ceil(4 * max_rank / len(actual))
        )


def test_stored_cutoffs_classify_new_customers(spark, small_dir, tmp_path):
    estimates.approx_customer_quartiles(spark, small_dir, str(tmp_path))
    cutoffs = spark.read.parquet(str(tmp_path))
    quartiles = [assign_quartile(lit(value), cutoffs) for value in (1e9, -1e9)]
    assert cutoffs.count() == 3 and tuple(
        spark.range(1).select(*quartiles).first()
    ) == (1, 4)
