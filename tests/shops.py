"""Builders for small shop test datasets. All names, addresses and malformed strings are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.model import (
    CSV_LINES,
    CUSTOMERS,
    ITEM_ARRIVALS,
    ITEMS,
    ORDER_ARRIVALS,
    ORDERS,
    PRODUCTS,
    RAW_SCHEMAS,
    REQUESTS,
    STATUSES,
    UPDATES,
    Shop,
)
from tillbook.operators.cleaning import clean_tables

AS_OF = datetime(2026, 7, 8)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def customer(
    customer_id,
    name="Ann Example",
    email="ann@example.test",
    registered=date(2025, 1, 1),
    customer_type="REGULAR",
):
    return customer_id, name, email, registered, customer_type


def make_product(product_id, name=None, category="Toys", cost=1):
    return (
        product_id,
        f"Product {product_id}" if name is None else name,
        category,
        None,
        _to_decimal(cost),
    )


def order(
    order_id,
    customer_id=1,
    time="2026-03-01 12:00:00",
    status="DELIVERED",
    region="NORTH",
):
    return order_id, customer_id, time, status, region


def line(item_id, order_id=1, product_id=1, quantity=1, price=100, discount=0):
    return (
        item_id,
        order_id,
        product_id,
        quantity,
        _to_decimal(price),
        _to_decimal(discount),
    )


def update(update_id, day_offset, *order_args, **order_kwargs):
    return (
        update_id,
        *order(*order_args, **order_kwargs),
        AS_OF + timedelta(days=day_offset),
    )


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(RAW_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), RAW_SCHEMAS[name])


def raw_shop(
    spark: SparkSession, customers=(), products=(), orders=(), items=()
) -> Shop:
    rows_by_table = {
        CUSTOMERS: customers,
        PRODUCTS: products,
        ORDERS: orders,
        ITEMS: items,
    }
    return Shop.build(lambda name: table(spark, name, rows_by_table[name]))


def shop(spark: SparkSession, **tables: Iterable[tuple]) -> Shop:
    return clean_tables(raw_shop(spark, **tables))


def make_shop_from_baskets(
    spark: SparkSession, baskets: Iterable[Iterable[int]]
) -> Shop:
    """Build a shop with one order per basket of product IDs, each placed by a different customer."""
    order_products = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return shop(
        spark,
        orders=[
            order(order_id, order_id)
            for order_id in {order_id for order_id, _ in order_products}
        ],
        items=[line(item_id, *pair) for item_id, pair in enumerate(order_products)],
    )


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every source table as Parquet. Tables missing from `tables` are written empty."""
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "pending",
        "2026-05-19",
        "2026-05-19T17:31:31",
        "31-02-2026",
        "2025-13-01 00:00:00",
        "01/02/2025",
    ),
    *(
        "2025-01-01 24:00:00",
        " 2025-01-01 10:00:00",
        "2025-01-01 10:00:00\n",
        "25-01-01 10:00:00",
        "01-01-0000",
    ),
    *(
        "8-6-2026",
        "08-06-2026",
        "29-02-2024",
        "2025-3-9 2:30:0",
        "2026-07-08 00:00:00",
        "2026-07-08 00:00:01",
    ),
    *(
        "2025-07-08 00:00:00",
        "2025-07-07 23:59:59",
        "2026-03-31 23:59:59",
        "2026-04-01 00:00:00",
        "01-03-2027",
    ),
]
EDGE_CASE_EMAILS = [
    None,
    "",
    "a@b",
    "a@@b.c",
    "a@b.",
    "@b.c",
    "a@.c",
    "a@..c",
    "a b@c.d",
    "a@b.\n",
    " X@Y.test ",
    "x@y.test",
]
EDGE_CASE_NAMES = [
    *(None, "", "  ", "null", " ÉVA  Test ", "éva  test"),
    *('a "b", c\\', "two\nlines\r\n", "#1", "Тест", "x" * 3000),
]
EDGE_CASE_PRODUCT_NAMES = [
    "",
    " \t",
    " mug　",
    "MUG",
    "d'ara 3d type_b",
    "élan  ЗОРВИК",
    "茶abc",
    "𐐨𐐨 z",
    "～",
]
EDGE_CASE_CATEGORIES = ["Toys", "Toys", "Toys", "toys", "Audio", "", None, "𝒜", "～"]
EDGE_CASE_STATUSES = [*STATUSES, "DELIVERED", "delivered", " PLACED", "", None]
EDGE_CASE_REGIONS = ["NORTH", "NORTH", "SOUTH", "north", None]
EDGE_CASE_NUMBERS = [
    *(
        "1",
        "41",
        "007",
        "41.0",
        "41.00",
        "3.5",
        "-4",
        "-0",
        "+1",
        "1e3",
        "",
        '""',
        '"12"',
        " 1",
        "1.",
        ".5",
        "two",
    ),
    *(
        "2.675",
        "-2.675",
        "999.995",
        "9999999999.994",
        "2147483648",
        str(LONG_MAX),
        str(LONG_MAX + 1),
        '"1,5"',
        "٣",
    ),
]
EDGE_CASE_REQUESTS = [
    ("daily", "2026-06-08", "2026-06-08"),
    (" Weekly\t", " 2026-3-1", "2026-3-31 "),
    ("MONTHLY", "2026-03-01", "2026-03-31"),
    ("monthly", "2000-01-01", "2099-12-31"),
    ("monthly", "1960-01-01", "1969-12-31"),
    ("daily", "2025-07-08", "2026-07-08"),
    ("weekly", "2026-02-02", "2026-02-01"),
    ("yearly", "2026-01-01", "nonsense"),
    (None, None, None),
    ("daily", "2026-02-30", "2026-03-01"),
    ("daily", "2026-03-01 00:00:00", "2026-03-01"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate skewed shop tables with nulls, ties, duplicates and extreme values. One customer, one product, one
    order and one group of duplicates each account for about a third of the rows in the affected table.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_edge_case(default, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.15 else default

    def sample_skewed_id(ids: list[int]):
        return (
            ids[0]
            if rng.random() < 1 / 3
            else maybe_edge_case(choice(ids), None, 999_999)
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 20) + [rows[1]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def generate_order(order_id: int) -> tuple:
        timestamp = AS_OF - timedelta(
            days=rng.randrange(0, 800, 5), hours=choice([0, 7])
        )
        raw_timestamp = (
            choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.3 else str(timestamp)
        )
        return order(
            order_id,
            sample_skewed_id(customer_ids),
            raw_timestamp,
            choice(EDGE_CASE_STATUSES),
            choice(EDGE_CASE_REGIONS),
        )

    def generate_item(item_id: int) -> tuple:
        quantity = maybe_edge_case(choice([1, 1, 2, -1]), 0, None, -3, 60)
        price = maybe_edge_case(
            choice([100, 2500, 5000]), None, 0, "0.01", "33.33", 30000
        )
        discount = maybe_edge_case(
            choice([0, 0, 50]), None, -5, 100, "100.01", 110, "12.5", "999.99"
        )
        order_id = sample_skewed_id(order_ids)
        candidate_product_ids = (
            product_ids if order_id == order_ids[0] else product_ids[:12]
        )
        return line(
            item_id,
            order_id,
            sample_skewed_id(candidate_product_ids),
            quantity,
            price,
            discount,
        )

    def generate_csv_line(line_id: int) -> tuple:
        text_values = ['"a, ""b"""', " EAST ", "", '""', "PLACED", '""""']
        fields_by_feed = {
            "orders": [
                choice(EDGE_CASE_NUMBERS[:8]),
                choice(EDGE_CASE_NUMBERS),
                choice(EDGE_CASE_TIMESTAMPS[13:]),
                choice(text_values),
                choice(text_values),
            ],
            "order_items": rng.choices(EDGE_CASE_NUMBERS, k=6),
        }
        feed = choice(list(fields_by_feed))
        header = ",".join(RAW_SCHEMAS[ORDERS if feed == "orders" else ITEMS].names)
        text = ",".join(fields_by_feed[feed])
        return (
            line_id,
            maybe_edge_case(feed, "other"),
            maybe_edge_case(text, None, "", " ", header, text + ",", "1,2", "9" * 5000),
        )

    def generate_arrival_log(ids: list[int]) -> list[tuple]:
        logged_ids = [
            *rng.sample(ids, len(ids) * 9 // 10),
            *rng.choices(ids, k=len(ids) // 4),
            *[ids[1]] * 100,
            888_888,
        ]
        offsets = (
            timedelta(days=rng.randrange(0, 800, 100), minutes=choice([0, 1, 30, 31]))
            for _ in logged_ids
        )
        return [
            (arrival_id, key, AS_OF - offset)
            for arrival_id, (key, offset) in enumerate(zip(logged_ids, offsets))
        ]

    customer_ids = [*range(1, 60), 0, -50, LONG_MIN, LONG_MAX]
    product_ids = [1, 0, -10, LONG_MIN, LONG_MAX, *range(2, 100)]
    order_ids = [*range(1, 300), 0, -13, -17, LONG_MIN, LONG_MAX]
    registration_dates = [
        None,
        date(2025, 1, 31),
        date(2025, 1, 31),
        date(2026, 3, 15),
        date(2024, 2, 29),
        date(2026, 9, 1),
    ]
    extreme_items = [
        line(-100, 5, 2, -(2**31), 1),
        line(-99, 6, 3, 2**31 - 1, 1),
        line(LONG_MIN, 7, 4, 9, "9999999999.99"),
    ]
    return {
        CUSTOMERS: [
            customer(
                key,
                choice(EDGE_CASE_NAMES),
                choice(EDGE_CASE_EMAILS),
                choice(registration_dates),
                choice(["VIP", "REGULAR", "", None]),
            )
            for key in customer_ids
        ],
        PRODUCTS: [
            (
                key,
                maybe_edge_case(choice(EDGE_CASE_PRODUCT_NAMES), None),
                choice(EDGE_CASE_CATEGORIES),
                None,
                _to_decimal(maybe_edge_case(40, None, 0)),
            )
            for key in product_ids
        ],
        ORDERS: add_duplicates(
            [
                order(1, 3, "2025-05-05 10:00:00"),
                order(2, 2),
                *map(generate_order, order_ids[2:]),
            ]
        ),
        ITEMS: add_duplicates(
            [line(0), line(1, 3), *map(generate_item, range(2, 1200)), *extreme_items]
        ),
        UPDATES: add_duplicates(
            [
                update(
                    key,
                    rng.randrange(3),
                    *generate_order(sample_skewed_id(order_ids[:40]) or 5000 + key % 7),
                )
                for key in range(150)
            ]
        ),
        CSV_LINES: [generate_csv_line(line_id) for line_id in range(600)],
        REQUESTS: [
            (request_id, *request)
            for request_id, request in enumerate(EDGE_CASE_REQUESTS)
        ],
        ORDER_ARRIVALS: generate_arrival_log(order_ids),
        ITEM_ARRIVALS: generate_arrival_log(list(range(1200))),
    }
