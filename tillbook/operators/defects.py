"""Deterministic defect injection for testing cleaning and data quality rules on full-size tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    lit,
    lower,
    pmod,
    replace,
    when,
)

from tillbook.functions.dates import YEAR_FIRST, truncate_to_day
from tillbook.model import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, Shop


class Defect(NamedTuple):
    """A rule that corrupts one column in rows whose ID (the first column) modulo ``modulus`` is in ``remainders``."""

    name: str
    table: str
    column: str
    spoil: Callable[[Column], Column]
    modulus: int
    remainders: tuple[int, ...] = (0,)

    def strikes(self, df: DataFrame) -> Column:
        """Return a predicate that selects the affected rows of this defect's table."""
        return pmod(col(df.columns[0]), lit(self.modulus)).isin(*self.remainders)


def _corrupt_email(email: Column) -> Column:
    return replace(replace(email, lit("@")), lit(".com"))


def _corrupt_name(name: Column) -> Column:
    return concat(lit("  "), lower(name), lit("   "))


def _format_day_first(text: Column) -> Column:
    return coalesce(
        date_format(truncate_to_day(YEAR_FIRST.parse(text)), "dd-MM-yyyy"), text
    )


# Defects known to occur in real extracts, at approximately their typical rates.
KNOWN_DEFECTS = (
    Defect("broken_email", CUSTOMERS, "email", _corrupt_email, 50),
    Defect("messy_name", PRODUCTS, "product_name", _corrupt_name, 10),
    Defect("missing_customer", ORDERS, "customer_id", lambda _: lit(None), 20, (7,)),
    Defect("day_first_date", ORDERS, "order_date", _format_day_first, 20, (3,)),
    Defect("orphan_item", ITEMS, "order_id", lambda _: -col("item_id"), 100),
    Defect(
        "negated_quantity",
        ITEMS,
        "quantity",
        lambda quantity: -quantity.cast("long"),
        100,
        (1, 2, 3),
    ),
    Defect("invalid_discount", ITEMS, "discount_percent", lambda _: lit("110.00"), 7),
)


def inject_defects(raw: Shop, defects: Sequence[Defect] = KNOWN_DEFECTS) -> Shop:
    """Inject defects into the raw tables, preserving schemas, row counts and all other values."""
    tables = raw.by_name()

    def corrupt_table(table_name: str) -> DataFrame:
        df = tables[table_name]
        columns = {name: col(name) for name in df.columns}
        for defect in defects:
            if defect.table == table_name:
                corrupted = defect.spoil(col(defect.column)).try_cast(
                    df.schema[defect.column].dataType
                )
                columns[defect.column] = when(defect.strikes(df), corrupted).otherwise(
                    columns[defect.column]
                )
        return df.withColumns(columns)

    return Shop.build(corrupt_table)


def build_defect_log(raw: Shop, defects: Sequence[Defect] = KNOWN_DEFECTS) -> DataFrame:
    """Return ``defect, row_id, new_value`` for each change made by ``inject_defects``, as ground truth for testing."""
    logs = []
    for defect in defects:
        df = raw.by_name()[defect.table]
        logs.append(
            df.filter(defect.strikes(df)).select(
                lit(defect.name).alias("defect"),
                col(df.columns[0]).alias("row_id"),
                defect.spoil(col(defect.column)).cast("string").alias("new_value"),
            )
        )
    return reduce(DataFrame.unionByName, logs)
