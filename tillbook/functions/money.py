"""Order line metrics.

Amounts remain exact decimals until output, so sums, ranks and tiers are deterministic regardless of
partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, try_mod

AMOUNT_TYPE = "decimal(38,6)"


def gross_amount() -> Column:
    """Return the line amount before discount; negative for returned items."""
    return col("quantity") * col("unit_price")


def net(discount: Column | None = None) -> Column:
    """Return the line amount after its discount, or after ``discount`` percent if given; null if any input is null."""
    discount_percent = col("discount_percent") if discount is None else discount
    return gross_amount() * ((100 - discount_percent) * lit(Decimal("0.01")))


def units_bought() -> Column:
    """Return the line quantity if it is positive, otherwise 0."""
    return greatest(col("quantity").cast("long"), lit(0))


def units_returned() -> Column:
    """Return the absolute value of the line quantity if it is negative, otherwise 0."""
    return greatest(-col("quantity").cast("long"), lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def amounts_as_doubles(*column_names: str) -> list[Column]:
    """Cast decimal amount columns to double for output, preserving their names."""
    return [col(name).cast("double").alias(name) for name in column_names]


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide and round once (half away from zero) to at most 5 decimal places; null if the denominator is 0.

    High-precision decimal division already rounds to 6 places, and double rounding can give the wrong result
    (0.0049996 would become 0.01). To avoid this, the quotient is first truncated to ``places + 1`` decimal places.
    """
    if not 0 <= places <= 5:
        raise ValueError("places must lie between 0 and 5")
    scale = 10 ** (places + 1)
    dividend = numerator.cast(AMOUNT_TYPE) * scale
    divisor = denominator.cast(AMOUNT_TYPE)
    integer_quotient = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return F.round(integer_quotient / scale, places).cast("double")


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to 2 decimal places."""
    return rounded_ratio(part * 100, total, 2)


def percent_change(current: Column, base: Column) -> Column:
    """Return the percent change relative to the signed base, to 2 decimal places; null if the base is 0 or null."""
    return percent_of(current - base, base)


def return_rate(bought: Column, returned: Column) -> Column:
    """Compute returned units over bought plus returned units, to 4 decimal places; null if the total is 0."""
    return rounded_ratio(returned, bought + returned, 4)
