"""Low-cost approximate aggregations with known error, using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from tillbook.functions.dates import GRAINS, truncate_to_day, period_start
from tillbook.operators.sales import (
    deduplicate_with_counts,
    sum_distinct_lines_by_order,
    filter_orders_with_customer,
)

# The relative rank error of the quantile sketches is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def build_daily_customer_sketches(
    orders: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Return ``day, sketch`` with a HyperLogLog sketch of each day's customers.

    At 14 bits of precision, a sketch takes 16 KiB and has a relative error of about 0.8%.
    """
    orders_by_day = filter_orders_with_customer(orders).groupBy(
        truncate_to_day("order_date").alias("day")
    )
    return orders_by_day.agg(
        hll_sketch_agg("customer_id", precision_bits).alias("sketch")
    ).filter(col("day").isNotNull())


def estimate_unique_customers(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into ``grain, period_start, unique_customers`` per day, week, month and overall."""
    per_grain = daily_sketches.withColumn("grain", explode(lit([*GRAINS, "all"])))
    sketches_by_period = per_grain.groupBy(
        "grain", period_start(col("grain"), col("day")).alias("period_start")
    )
    return sketches_by_period.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_customers")
    )


def estimate_order_value_percentiles(
    orders: DataFrame,
    items: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate order value percentiles per region. Duplicate rows are counted once."""
    order_totals = deduplicate_with_counts(orders, "order_id").join(
        sum_distinct_lines_by_order(items).dropna(), "order_id"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    region_stats = order_totals.groupBy("region_code").agg(
        count("*").alias("order_count"),
        percentile_approx(
            col("revenue").cast("double"), fractions, PERCENTILE_ACCURACY
        ).alias("values"),
    )
    exploded = region_stats.select(
        "*", posexplode("values").alias("index", "order_value")
    )
    percentile = get(lit(list(percentiles)), "index").alias("percentile")
    return exploded.select("region_code", percentile, "order_count", "order_value")


def quartile_cutoffs(totals: DataFrame) -> DataFrame:
    """Return ``quartile, above``: the approximate ``total_value`` a customer must exceed for quartile 1, 2 or 3."""
    cutoffs = totals.agg(
        percentile_approx("total_value", [0.75, 0.5, 0.25], PERCENTILE_ACCURACY).alias(
            "cutoffs"
        )
    )
    exploded = cutoffs.select(posexplode("cutoffs").alias("index", "above"))
    return exploded.select((col("index") + 1).alias("quartile"), "above")


def assign_quartile(value: Column, cutoffs: DataFrame) -> Column:
    """Assign a quartile (1 is highest) using the three cutoffs. The expression needs no shuffle or sort."""
    return sum(
        ((value <= cutoff.above).cast("int") for cutoff in cutoffs.collect()), lit(1)
    )
