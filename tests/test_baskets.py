"""Tests comparing pair counts and the co-purchase graph with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests import shops
from tests.comparing import rows
from tillbook.learning.recommendations import recommend_products
from tillbook.model import ITEMS, ORDERS
from tillbook.operators import twins
from tillbook.queries.estimates import approx_frequent_pairs


def pair_counts(baskets):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )


@pytest.fixture(scope="module")
def mixed_baskets():
    rng = random.Random(5)
    return [
        rng.choices(range(-3, 40), k=rng.choice([1, 2, 2, 3, 5, 9, 30]))
        for _ in range(70)
    ]


def reference_recommendations(baskets, top_k, min_confidence):
    pair_support = pair_counts(baskets)
    support = Counter(product for basket in baskets for product in basket)

    def sort_key(purchased, candidate):
        rule_counts = [
            (
                pair_support[min(product, candidate), max(product, candidate)],
                support[product],
            )
            for product in purchased
        ]
        confidence = sum(
            n / total
            for n, total in rule_counts
            if n >= 3 and n / total >= min_confidence
        )
        return (
            -np.float32(
                confidence / len(purchased) + support[candidate] / support.total()
            ),
            -support[candidate],
            candidate,
        )

    return [
        (customer, rank, product)
        for customer, purchased in enumerate(baskets)
        for rank, (*_, product) in enumerate(
            sorted(
                sort_key(purchased, candidate)
                for candidate in support.keys() - purchased
            )[:top_k],
            1,
        )
    ]


@pytest.mark.parametrize("min_confidence", [0.02, 0.6])
def test_recommendations_use_all_strong_association_rules(
    spark, as_if_large, min_confidence
):
    rng = random.Random(3)
    large_baskets = [
        range(start, start + rng.choice([70, 105]))
        for start in rng.choices(range(0, 175, 35), k=12)
    ]
    baskets = [
        *large_baskets,
        *(rng.sample(range(0, 300, 9), rng.choice([1, 2, 3, 8])) for _ in range(80)),
    ]
    # The last customer has already bought the top 34 co-purchased products for each product in their basket.
    baskets += [*[range(1000, 1040)] * 3, range(1000, 1035)]
    shop = shops.make_shop_from_baskets(spark, baskets)
    actual = rows(
        recommend_products(
            shop.orders, shop.items, date(2027, 1, 1), min_confidence=min_confidence
        ).model
    )
    assert [product for *_, product in actual[-10:-5]] == list(range(1035, 1040))
    assert actual == reference_recommendations(baskets, 10, min_confidence)


@pytest.fixture
def bulk_dir(tmp_path):
    """Write a dataset of large orders with partially overlapping products and return its directory."""
    baskets = [
        range(0, 90),
        range(60, 150),
        range(80, 200),
        range(0, 200, 3),
        [0, 199],
        [1, 2],
    ]
    order_products = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    items = [shops.line(item_id, *pair) for item_id, pair in enumerate(order_products)]
    return shops.write_dataset(
        tmp_path, {ORDERS: map(shops.order, range(len(baskets))), ITEMS: items}
    )
