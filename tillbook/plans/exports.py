"""The sixteen standard analyses, and the job that exports each as CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.model import Shop
from tillbook.operators import (
    affinity,
    customer_habits,
    customer_value,
    products,
    retention,
    revenue,
)
from tillbook.operators.sales import (
    compute_customer_totals,
    compute_order_totals,
    compute_product_totals,
)
from tillbook.session import persisted, run_concurrently, create_literal_df
from tillbook.sources.csv_files import write_csv_table
from tillbook.sources.csv_records import read_records
from tillbook.sources.parquet import open_tables

logger = logging.getLogger(__name__)


class Analysis(NamedTuple):
    """An operator, its inputs (fields of ``Shop``, or ``as_of``), and the sort order of its export."""

    number: int
    operator: Callable[..., DataFrame]
    inputs: Sequence[str]
    ascending: Sequence[str] = ()
    descending: Sequence[str] = ()
    """Primary sort columns. ``ascending`` breaks ties, which also spreads a skewed value over many tasks."""

    @property
    def name(self) -> str:
        """The name of the operator."""
        return self.operator.__name__

    @property
    def folder(self) -> str:
        """The name of the export directory, such as ``01_category_revenue``."""
        return f"{self.number:02d}_{self.name}"

    def run(self, shop: Shop, as_of: datetime) -> DataFrame:
        """Run the operator and apply the configured sort order, if any."""
        available_inputs = shop._asdict() | {"as_of": as_of}
        result = self.operator(*(available_inputs[name] for name in self.inputs))
        order_by = [*map(desc, self.descending), *self.ascending]
        return result.orderBy(*order_by) if order_by else result


_SALES_INPUTS = ("orders", "items")
_CATALOGUE_SALES_INPUTS = ("items", "products")

ANALYSES = (
    Analysis(1, revenue.category_revenue, _CATALOGUE_SALES_INPUTS),
    Analysis(
        2,
        customer_value.top_customers,
        _SALES_INPUTS,
        ["customer_id"],
        descending=["total_value"],
    ),
    Analysis(3, revenue.monthly_order_counts, ("orders", "as_of"), ["month"]),
    Analysis(4, customer_habits.never_delivered_customers, ("orders",)),
    Analysis(5, products.net_returned_products, ("items",)),
    Analysis(6, products.category_return_rate, _CATALOGUE_SALES_INPUTS),
    Analysis(7, revenue.regional_running_revenue, _SALES_INPUTS),
    Analysis(8, products.product_rank_in_category, _CATALOGUE_SALES_INPUTS),
    Analysis(
        9,
        customer_habits.order_gap_risk,
        ("orders",),
        ["customer_id", "order_date", "previous_order_date"],
    ),
    Analysis(
        10,
        customer_value.monthly_spend_tiers,
        _SALES_INPUTS,
        ["month", "spend_category"],
    ),
    Analysis(11, customer_value.customer_value_quartiles, _SALES_INPUTS),
    Analysis(12, revenue.year_over_year_revenue, _SALES_INPUTS, ["year", "month"]),
    Analysis(13, customer_habits.category_shift, (*_SALES_INPUTS, "products")),
    Analysis(
        14,
        customer_value.revenue_concentration,
        _SALES_INPUTS,
        ["customer_id"],
        descending=["revenue"],
    ),
    Analysis(
        15,
        retention.cohort_retention,
        ("customers", "orders"),
        ["cohort_month", "month_number"],
    ),
    Analysis(
        16,
        affinity.product_pairs,
        _SALES_INPUTS,
        ["product_a", "product_b"],
        descending=["times_bought_together"],
    ),
)

OUTCOME_SCHEMA = "analysis_number int, name string, row_count long, error string"


def select_analyses(names: Sequence[str]) -> list[Analysis]:
    """Return the standard analyses with the given names."""
    by_name = {analysis.name: analysis for analysis in ANALYSES}
    if unknown := [name for name in names if name not in by_name]:
        raise ValueError(f"Unknown analyses: {', '.join(unknown)}")
    return [by_name[name] for name in dict.fromkeys(names)]


def export_analyses(
    spark: SparkSession,
    tables_root: str,
    output_dir: str,
    as_of: datetime,
    analyses: Sequence[Analysis] = ANALYSES,
    compressed: bool = False,
) -> DataFrame:
    """Run analyses on the stored tables and overwrite one CSV directory for each, using gzip if ``compressed``.

    Returns ``analysis_number, name, row_count, error``, where ``row_count`` comes from reading the output back. A failed
    analysis reports its error message instead and does not stop the others.
    """
    shop = open_tables(spark, tables_root)

    def export(analysis: Analysis) -> tuple:
        path = f"{output_dir}/{analysis.folder}"
        try:
            result = analysis.run(shop, as_of)
            write_csv_table(result, path, compressed)
            return (
                analysis.number,
                analysis.name,
                read_records(spark, path, result.columns).count(),
                None,
            )
        except Exception as error:
            logger.exception("The analysis %s failed", analysis.name)
            return (
                analysis.number,
                analysis.name,
                None,
                f"{type(error).__name__}: {error}",
            )

    # Ten of the sixteen analyses reuse these aggregates. Persisting is lazy, so each is computed once, only if needed.
    with (
        persisted(compute_order_totals(shop.orders, shop.items)),
        persisted(compute_customer_totals(shop.orders, shop.items)),
        persisted(compute_product_totals(shop.items)),
    ):
        outcomes = run_concurrently(
            spark, [partial(export, analysis) for analysis in analyses], at_once=8
        )
    return create_literal_df(spark, outcomes, OUTCOME_SCHEMA)
