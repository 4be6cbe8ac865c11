"""Business reports (orders, revenue, customers, top products) for requested date ranges and calendar periods.

Sales are pre-aggregated by day and then joined to the ranges, so the number of scans of the large tables does not
depend on the number of reports requested.
"""

from __future__ import annotations

from heapq import nlargest
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    desc,
    exists,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from tillbook.functions.dates import (
    GRAINS,
    DATE_ONLY,
    DayRange,
    truncate_to_day,
    in_day_ranges,
    period_start,
)
from tillbook.functions.money import (
    gross_amount,
    zero_if_null,
    percent_change,
    amounts_as_doubles,
)
from tillbook.functions.text import strip_whitespace
from tillbook.operators.joins import build_lookup
from tillbook.operators.sales import compute_order_totals, filter_orders_with_date
from tillbook.session import (
    materialize_in_small_partitions,
    materialize,
    estimate_partition_count,
)

TOP_PRODUCT_COUNT = 3

_RANGE_KEYS = ["first_day", "last_day"]
_PERIOD_KEYS = ["grain", "period_start"]
_METRIC_COLUMNS = ("total_orders", "revenue", "unique_customers")

# Ranges are split into bins: full blocks of this many days, plus single-day bins at the boundaries.
_BLOCK_DAYS = 32
_BIN_KEYS = ["cell_start", "cell_days"]

# Maximum number of merged date spans in the order timestamp filter.
_MAX_SPANS = 16


def parse_report_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``outcome`` and, if ``ok``, its parsed date range and the preceding range of equal length.

    A request is rejected as ``bad_type`` (not daily, weekly or monthly), ``bad_date`` (not a valid ``yyyy-M-d``
    date) or ``reversed`` (start after end). Case and surrounding whitespace are ignored. The report type is only a
    label and does not affect the range.
    """
    parsed = requests.select(
        "request_id",
        lower(strip_whitespace(col("report_type"))).alias("report_type"),
        *(
            truncate_to_day(DATE_ONLY.parse(strip_whitespace(col(name)))).alias(name)
            for name in ("start_date", "end_date")
        ),
    )
    start = col("start_date")
    end = col("end_date")
    outcome = (
        when(
            col("report_type").isNull() | ~col("report_type").isin(*GRAINS), "bad_type"
        )
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(start > end, "reversed")
        .otherwise("ok")
    )
    output_exprs = {
        "report_type": col("report_type"),
        "start_date": start,
        "end_date": end,
        "prev_start": date_sub(start, datediff(end, start) + 1),
        "prev_end": date_sub(start, 1),
    }
    output_columns = [
        when(col("outcome") == "ok", expr).alias(name)
        for name, expr in output_exprs.items()
    ]
    return parsed.withColumn("outcome", outcome).select(
        "request_id", "outcome", *output_columns
    )


def summarize_periods(
    requests: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute order count, revenue and unique customers per valid request, both including and excluding the end date.

    Only orders with lines are counted.
    """
    valid_requests = _get_valid_requests(requests).withColumn(
        "end_inclusive", explode(lit([True, False]))
    )
    valid_requests = _with_date_range(valid_requests, col("end_inclusive"))
    totals = _aggregate_range_totals(
        _split_ranges_into_bins(valid_requests), orders, items
    )
    summary = valid_requests.join(totals, _RANGE_KEYS, "left").withColumns(
        {name: zero_if_null(name) for name in _METRIC_COLUMNS}
    )
    return summary.select(
        "request_id",
        "end_inclusive",
        "total_orders",
        *amounts_as_doubles("revenue"),
        "unique_customers",
    )


def get_period_top_products(
    requests: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    count: int = TOP_PRODUCT_COUNT,
    end_inclusive: bool = True,
) -> DataFrame:
    """Return the top ``count`` product names by gross revenue (before discounts) for each valid request."""
    valid_requests = _with_date_range(_get_valid_requests(requests), lit(end_inclusive))
    top_products = _get_range_top_products(
        _split_ranges_into_bins(valid_requests), orders, items, products, count
    )
    return valid_requests.join(top_products, _RANGE_KEYS).select(
        "request_id", "place", "product_name", *amounts_as_doubles("gross_revenue")
    )


def build_period_report(
    requests: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    end_inclusive: bool = True,
) -> DataFrame:
    """Build the full report for each valid request, with the revenue change from the preceding range of equal length.

    ``top_products`` is an array of ``product_name, gross_revenue`` structs in rank order; see ``flatten_report``.
    """
    valid_requests = materialize(
        _with_date_range(_get_valid_requests(requests), lit(end_inclusive))
    )
    previous_ranges = _with_date_range(
        valid_requests, lit(end_inclusive), "prev_start", "prev_end"
    ).select("request_id", *_RANGE_KEYS)
    totals = materialize(
        _aggregate_range_totals(
            _split_ranges_into_bins(
                valid_requests.select(*previous_ranges.columns).union(previous_ranges)
            ),
            orders,
            items,
        )
    )
    previous_revenue = previous_ranges.join(totals, _RANGE_KEYS).select(
        "request_id", col("revenue").alias("prev_revenue")
    )
    top_products = _get_range_top_products(
        _split_ranges_into_bins(valid_requests),
        orders,
        items,
        products,
        TOP_PRODUCT_COUNT,
    )
    report = valid_requests.join(totals, _RANGE_KEYS, "left").join(
        _collect_top_products(top_products, _RANGE_KEYS), _RANGE_KEYS, "left"
    )
    with_previous_revenue = report.join(previous_revenue, "request_id", "left")
    return _publish(
        with_previous_revenue,
        ["request_id", "report_type", "start_date", "end_date"],
        ["prev_start", "prev_end"],
    )


def get_report_day_spans(requests: DataFrame) -> list[DayRange]:
    """Return a bounded list of date spans covering every day ``build_period_report`` reads for these requests."""
    return _merge_spans(
        _get_valid_requests(requests).select(
            unix_date("prev_start"), unix_date("end_date")
        )
    )


def build_periodic_reports(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    grains: tuple[str, ...] = GRAINS,
) -> DataFrame:
    """Build a report for each day, Monday-based week and month with sales, compared to the previous calendar period."""
    if not grains or set(grains) - set(GRAINS):
        raise ValueError(f"Grains must be among {', '.join(GRAINS)}, not {grains!r}")

    def explode_to_periods(daily_df: DataFrame) -> DataFrame:
        per_grain = daily_df.withColumn("grain", explode(lit(sorted(set(grains)))))
        return per_grain.withColumn(
            "period_start", period_start(col("grain"), col("day"))
        )

    dated_orders = filter_orders_with_date(orders)
    totals = (
        explode_to_periods(_aggregate_daily_activity(dated_orders, items))
        .groupBy(*_PERIOD_KEYS)
        .agg(*_metric_aggregates(col("period_start")))
    )
    daily_sales = _aggregate_product_sales(
        _build_order_day_lookup(dated_orders), items, products, ["day"]
    )
    top_products = _rank_top_products(
        explode_to_periods(daily_sales), _PERIOD_KEYS, TOP_PRODUCT_COUNT
    )
    period_window = Window.partitionBy("grain").orderBy("period_start")
    previous_period_start = period_start(col("grain"), date_sub("period_start", 1))
    is_consecutive = lag("period_start").over(period_window) == previous_period_start
    with_previous_revenue = totals.withColumn(
        "prev_revenue", when(is_consecutive, lag("revenue").over(period_window))
    )
    return materialize_in_small_partitions(
        _publish(
            with_previous_revenue.join(
                _collect_top_products(top_products, _PERIOD_KEYS), _PERIOD_KEYS, "left"
            ),
            _PERIOD_KEYS,
            [],
        )
    )


def flatten_report(report: DataFrame) -> DataFrame:
    """Replace the ``top_products`` array with the product name columns ``top_product_1`` to ``top_product_3``."""
    product_names = col("top_products.product_name")
    product_columns = [
        get(product_names, index).alias(f"top_product_{index + 1}")
        for index in range(TOP_PRODUCT_COUNT)
    ]
    position = report.columns.index("top_products")
    return report.select(
        *report.columns[:position], *product_columns, *report.columns[position + 1 :]
    )


def _get_valid_requests(requests: DataFrame) -> DataFrame:
    return parse_report_requests(requests).filter(col("outcome") == "ok")


def _with_date_range(
    requests: DataFrame,
    end_inclusive: Column,
    start_column: str = "start_date",
    end_column: str = "end_date",
) -> DataFrame:
    """Add the inclusive bounds ``first_day`` and ``last_day``. A one-day range is empty if its end date is excluded."""
    return requests.withColumns(
        {
            "first_day": col(start_column),
            "last_day": date_sub(end_column, (~end_inclusive).cast("int")),
        }
    )


def _split_ranges_into_bins(ranges: DataFrame) -> DataFrame:
    """Split each distinct range into bins. The result is materialized so that its size is known for join planning."""
    first_day = unix_date("first_day")
    last_day = unix_date("last_day")
    block_start = col("block")
    block_starts = sequence(
        first_day - pmod(first_day, lit(_BLOCK_DAYS)), last_day, lit(_BLOCK_DAYS)
    )
    blocks = (
        ranges.filter(first_day <= last_day)
        .select(*_RANGE_KEYS)
        .distinct()
        .withColumn("block", explode(block_starts))
    )
    days = sequence(
        greatest(block_start, first_day), least(block_start + _BLOCK_DAYS - 1, last_day)
    )
    is_full_block = size(days) == _BLOCK_DAYS
    bin_columns = explode(
        when(is_full_block, array(block_start)).otherwise(days)
    ), when(is_full_block, _BLOCK_DAYS).otherwise(1)
    return materialize(
        blocks.select(*_RANGE_KEYS, *bin_columns).toDF(*_RANGE_KEYS, *_BIN_KEYS)
    )


def _merge_spans(ranges: DataFrame) -> list[DayRange]:
    """Merge (first, last) epoch day ranges into at most ``_MAX_SPANS`` covering spans, splitting at the largest gaps.

    Collects one row per distinct start day, so driver memory use is bounded by the number of calendar days.
    """
    sorted_ranges = sorted(
        ranges.toDF("first", "last").groupBy("first").agg(F.max("last")).collect()
    )
    starts = [first for first, _ in sorted_ranges]
    running_max_ends = list(accumulate((last for _, last in sorted_ranges), max))
    largest_gaps = nlargest(
        _MAX_SPANS - 1,
        ((starts[i] - running_max_ends[i - 1], i) for i in range(1, len(starts))),
    )
    split_indices = sorted({0, len(starts), *(i for gap, i in largest_gaps if gap > 1)})
    return [
        DayRange(starts[start], running_max_ends[stop - 1])
        for start, stop in pairwise(split_indices)
    ]


def _prune_orders_by_bins(orders: DataFrame, bins: DataFrame) -> DataFrame:
    """Prefilter orders to the spans covering the bins, which may also include days between bins.

    Timestamps that still need parsing are parsed once rather than once per span.
    """
    spans = _merge_spans(
        bins.select("cell_start", col("cell_start") + col("cell_days") - 1)
    )
    return orders.filter(
        exists(array("order_date"), lambda timestamp: in_day_ranges(timestamp, spans))
    )


def _explode_to_bins(daily_df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its single-day bin and once for its block bin."""
    epoch_day = unix_date("day")
    exploded = daily_df.withColumn("cell_days", explode(lit([1, _BLOCK_DAYS])))
    return exploded.withColumn("cell_start", epoch_day - pmod(epoch_day, "cell_days"))


def _aggregate_range_totals(
    bins: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    activity = _explode_to_bins(
        _aggregate_daily_activity(_prune_orders_by_bins(orders, bins), items)
    )
    return (
        activity.join(bins, _BIN_KEYS)
        .groupBy(*_RANGE_KEYS)
        .agg(*_metric_aggregates(col("first_day")))
    )


def _get_range_top_products(
    bins: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    count: int,
) -> DataFrame:
    """Return the top ``count`` products for each range.

    Days in the same set of ranges are aggregated together before the range join fans out, so each line is summed once.
    """
    dated_orders = filter_orders_with_date(orders).select(
        "order_id", truncate_to_day("order_date").alias("day")
    )
    orders_in_range = dated_orders.join(
        _group_equivalent_days(dated_orders.select("day").distinct(), bins), "day"
    )
    order_days = build_lookup(
        orders_in_range,
        "order_id",
        col("first_alike").alias("day"),
        copies=F.count("*"),
    )
    sales = _explode_to_bins(
        _aggregate_product_sales(order_days, items, products, ["day"])
    )
    return _rank_top_products(sales.join(bins, _BIN_KEYS), _RANGE_KEYS, count)


def _group_equivalent_days(days: DataFrame, bins: DataFrame) -> DataFrame:
    """Map each ``day`` covered by a range to ``first_alike``, the earliest day in exactly the same set of ranges.

    Two days belong to the same set of ranges if the intersections of their respective ranges are equal.
    """
    intersection_bounds = F.max("first_day").alias("first_day"), F.min(
        "last_day"
    ).alias("last_day")
    intersections = (
        _explode_to_bins(days)
        .join(bins, _BIN_KEYS)
        .groupBy("day")
        .agg(*intersection_bounds)
    )
    return materialize(
        intersections.select(
            "day",
            F.min("day").over(Window.partitionBy(*_RANGE_KEYS)).alias("first_alike"),
        )
    )


def _aggregate_daily_activity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and customers by ``day`` and ``last_seen`` (the customer's previous purchase date).

    Within a range, only a customer's first purchase day has a ``last_seen`` that is null or before the range. Unique
    customers can therefore be summed from this table, whose size is bounded by the number of date pairs.
    """
    customer_days = (
        compute_order_totals(orders, items)
        .groupBy("customer_id", truncate_to_day("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "last_seen",
            lag("day").over(Window.partitionBy("customer_id").orderBy("day")),
        )
    )
    return customer_days.groupBy("day", "last_seen").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.count("customer_id").alias("customers"),
    )


def _metric_aggregates(first_day: Column) -> list[Column]:
    is_first_in_range = col("last_seen").isNull() | (col("last_seen") < first_day)
    aggregates = (
        F.sum("orders"),
        F.sum("revenue"),
        F.sum(when(is_first_in_range, col("customers"))),
    )
    return [expr.alias(name) for expr, name in zip(aggregates, _METRIC_COLUMNS)]


def _build_order_day_lookup(orders: DataFrame) -> DataFrame:
    return build_lookup(
        orders,
        "order_id",
        truncate_to_day("order_date").alias("day"),
        copies=F.count("*"),
    )


def _aggregate_product_sales(
    order_days: DataFrame, items: DataFrame, products: DataFrame, period_keys: list[str]
) -> DataFrame:
    """Aggregate sales by period and product. The result is partitioned by ``product_name``, so any number of rollups
    to longer periods need no further shuffle."""
    grouped = items.join(order_days, "order_id").groupBy(*period_keys, "product_id")
    product_sales = grouped.agg(
        F.sum(gross_amount() * col("copies")).alias("gross_revenue")
    ).join(products, "product_id")
    return product_sales.select(
        *period_keys, "product_name", "gross_revenue"
    ).repartition(estimate_partition_count(items), "product_name")


def _rank_top_products(
    sales: DataFrame, period_keys: list[str], count: int
) -> DataFrame:
    """Return the top ``count`` product names by gross revenue for each period.

    Spark applies the limit before the shuffle, so no task receives all of a period's rows.
    """
    # Casting wide decimals to doubles preserves order and makes comparisons much faster; exact amounts only break ties.
    approx_revenue = col("gross_revenue").cast("double")
    rank_window = Window.partitionBy(*period_keys).orderBy(
        approx_revenue.desc(), desc("gross_revenue"), "product_name"
    )
    return (
        sales.groupBy(*period_keys, "product_name")
        .agg(F.sum("gross_revenue").alias("gross_revenue"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
    )


def _collect_top_products(top_products: DataFrame, period_keys: list[str]) -> DataFrame:
    sorted_products = sort_array(
        collect_list(
            struct("place", "product_name", *amounts_as_doubles("gross_revenue"))
        )
    )
    return top_products.groupBy(*period_keys).agg(
        transform(sorted_products, lambda product: product.dropFields("place")).alias(
            "top_products"
        )
    )


def _publish(
    report: DataFrame, leading_columns: list[str], previous_range_columns: list[str]
) -> DataFrame:
    return report.withColumns(
        {name: zero_if_null(name) for name in (*_METRIC_COLUMNS, "prev_revenue")}
    ).select(
        *leading_columns,
        "total_orders",
        *amounts_as_doubles("revenue"),
        "unique_customers",
        coalesce("top_products", array()).alias("top_products"),
        *previous_range_columns,
        *amounts_as_doubles("prev_revenue"),
        percent_change(col("revenue"), col("prev_revenue")).alias(
            "revenue_change_percent"
        ),
    )
