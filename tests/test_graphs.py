"""Tests comparing connected components with a brute-force reference. All names and addresses are synthetic."""

from __future__ import annotations

import random
from datetime import date

from tests import shops
from tests.comparing import rows
from tests.shops import customer
from tillbook.operators.accounts import link_customer_accounts
from tillbook.operators.graphs import connected_components
from tillbook.session import create_literal_df


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    rng = random.Random(8)
    edges = [
        *((node, node + 1) for node in range(1000, 1600)),
        *((5000, leaf) for leaf in range(4900, 5100)),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(120)),
        (shops.LONG_MAX, shops.LONG_MIN),
        (-7, -7),
    ]
    component_by_node = {}
    for edge in edges:
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )
    assert (
        rows(connected_components(create_literal_df(spark, edges, "a long, b long")))
        == expected
    )


def test_links_accounts_transitively_by_email_and_name(spark):
    accounts = [
        customer(4, "Bo", " BO@x.test"),
        customer(3, "Éva ", "bo@x.test"),
        customer(2, "éva", "broken"),
        customer(1, "éva", "broken", registered=date(2020, 1, 1)),
        customer(5, " ", None),
        customer(6, " ", None),
    ]
    linked = link_customer_accounts(shops.shop(spark, customers=accounts).customers)
    assert rows(linked) == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
        (6, 6, 1),
    ]
