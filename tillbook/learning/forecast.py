"""Daily revenue forecasting by region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    greatest,
    lit,
    month,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from tillbook.operators.revenue import regional_revenue_series

# Separating trend from yearly seasonality requires more than this many days of history.
_LONG_HISTORY_DAYS = 400

# Half-life of the exponential decay weights used to estimate the current level.
_LEVEL_HALF_LIFE_DAYS = 42


def forecast_regional_revenue(
    orders: DataFrame, items: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """``region_code, forecast_day, actual_revenue, forecast_revenue, last_week_revenue`` from ``first_day`` on.

    The forecast is a product of four parts, each fitted to what the ones before leave over: a straight trend, a
    factor per weekday, a factor per month of the year, and the recent level. Only days before ``first_day`` are
    used. ``last_week_revenue`` is the naive rival: the same weekday's revenue in the last known week.

    Lines are first summed per region and day, so every window below is bounded by the calendar.
    """
    offset, observed = col("offset"), col("known")
    region_window = Window.partitionBy("region_code")
    daily_revenue = (
        regional_revenue_series(
            orders, items, start_date + timedelta(days=horizon_days - 1)
        )
        .withColumns(
            {
                "offset": datediff("day", lit(start_date)),
                "revenue": col("revenue").cast("double"),
            }
        )
        .withColumn("known", when(offset < 0, greatest("revenue", lit(0.0))))
        .withColumn("history_days", count(observed).over(region_window))
        .filter(col("history_days") > 0)
    )
    has_long_history = col("history_days") > _LONG_HISTORY_DAYS
    mean = avg(observed).over(region_window)
    trend = (
        regr_intercept(observed, offset).over(region_window)
        + regr_slope(observed, offset).over(region_window) * offset
    )
    weekday_window = Window.partitionBy("region_code", dayofweek("day"))
    month_window = Window.partitionBy(
        "region_code", when(has_long_history, month("day"))
    )
    fitted_df = (
        daily_revenue.withColumn(
            "fit", when(has_long_history, greatest(trend, mean / 10)).otherwise(mean)
        )
        .withColumn("fit", _rescale_fit(weekday_window))
        .withColumn("fit", _rescale_fit(month_window))
        .withColumn(
            "fit", _rescale_fit(region_window, F.pow(2, offset / _LEVEL_HALF_LIFE_DAYS))
        )
        .withColumn(
            "last_week",
            F.max(when(offset.between(-7, -1), col("revenue"))).over(weekday_window),
        )
    )
    return fitted_df.filter(offset >= 0).select(
        "region_code",
        col("day").alias("forecast_day"),
        col("revenue").alias("actual_revenue"),
        col("fit").alias("forecast_revenue"),
        coalesce("last_week", lit(0.0)).alias("last_week_revenue"),
    )


def _rescale_fit(window: WindowSpec, weight: Column | int = 1) -> Column:
    """Rescale the fit so its weighted sum matches that of revenue over the observed days in ``window``."""
    fit, observed = col("fit"), col("known")
    factor = try_divide(
        F.sum(observed * weight).over(window),
        F.sum(when(observed.isNotNull(), fit * weight)).over(window),
    )
    return fit * coalesce(factor, lit(1.0))


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and the seasonal naive baseline for each region."""
    actual = col("actual_revenue")
    return forecast.groupBy("region_code").agg(
        avg(actual).alias("mean_revenue"),
        avg(F.abs(actual - col("forecast_revenue"))).alias("forecast_error"),
        avg(F.abs(actual - col("last_week_revenue"))).alias("last_week_error"),
    )
