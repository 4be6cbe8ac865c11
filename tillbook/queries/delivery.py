"""Source table access for the query entry points."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, REQUESTS, UPDATES, Shop
from tillbook.operators.cleaning import clean_products, normalize_timestamps
from tillbook.sources.parquet import read_raw_table

# Extraction time of the source data, used as the default as-of time. No job reads the system clock.
EXTRACT_TIME = datetime(2026, 7, 8)


@dataclass(frozen=True)
class SourceTables:
    """Reads tables from ``folder`` on demand, cleaning orders and products on read."""

    spark: SparkSession
    folder: str

    def raw(self, table: str) -> DataFrame:
        """Read a source table without cleaning it."""
        return read_raw_table(self.spark, self.folder, table)

    @property
    def customers(self) -> DataFrame:
        """Registered customer accounts."""
        return self.raw(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        """Products with normalized names."""
        return clean_products(self.raw(PRODUCTS))

    @property
    def orders(self) -> DataFrame:
        """Orders with parsed timestamps."""
        return normalize_timestamps(self.raw(ORDERS), "order_date")

    @property
    def items(self) -> DataFrame:
        """Order lines."""
        return self.raw(ITEMS)

    @property
    def updates(self) -> DataFrame:
        """Order update records."""
        return self.raw(UPDATES)

    @property
    def requests(self) -> DataFrame:
        """Report requests as raw user input."""
        return self.raw(REQUESTS)

    @property
    def shop(self) -> Shop:
        """The four main tables after cleaning."""
        return Shop(self.customers, self.products, self.orders, self.items)

    @property
    def raw_shop(self) -> Shop:
        """The four main tables before cleaning."""
        return Shop.build(self.raw)
