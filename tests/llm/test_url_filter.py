"""Tests for URL rules, host link extraction, and reputation propagation checked against a direct linear solve."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.comparing import get_physical_plan, rows
from tests.llm.corpora import with_conflicting_columns
from tillbook.llm import queries, url_filter
from tillbook.llm.url_filter import ALLOW, BLOCK, UrlRule
from tillbook.session import create_literal_df


def pages(spark, input_rows):
    return with_conflicting_columns(
        create_literal_df(spark, input_rows, "page_id long, url string, html string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Shop.EXAMPLE.com/en/1?x=/y#z": (
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://other.com?q=/en/": ("other.com", "", None, ALLOW),
        "x://net/fr/\nhttp://com/": ("net", "/fr/\nhttp://com/", "net/fr/", BLOCK),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "a.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    duplicated_df = pages(spark, [(None, url, None) for url in expected] * 2)
    verdicts_df = url_filter.filter_urls(duplicated_df, queries.URL_RULES, damping=0)
    actual = rows(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert {row[0]: row[1:] for row in actual} == expected and len(actual) == 2 * len(
        expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(verdicts_df))


def test_host_links_exclude_duplicates_and_self_loops(spark):
    html = (
        """<A class=x HREF='HTTP://B.org/x'><a href="//c.org"><a href=https://b.org?y><a href="/own">
        <a rel="nofollow" href="http://d.org"><a href="http://www.a.org/"><img src="http://e.org">"""
        + "<a " * 50_000
    )
    input_rows = [
        (1, "http://www.a.org/", html),
        (2, None, html),
        (3, "x://1.2.3.4", ""),
    ]
    links_df = url_filter.extract_host_links(pages(spark, input_rows))
    assert rows(links_df) == [
        ("a.org", "www.a.org"),
        *(("www.a.org", f"{name}.org") for name in "abc"),
    ]
    chain_df = url_filter.extract_host_links(
        pages(spark, [(1, "http://c.b.a.org", None)])
    ).filter("source < target")
    assert rows(chain_df) == [("a.org", "b.a.org"), ("b.a.org", "c.b.a.org")]


def test_scores_match_pagerank_solution_when_hub_is_split_across_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(url_filter, "_TARGETS_PER_ROW", 4)
    rng = random.Random(1)
    num_hosts = 30
    damping = 0.3
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(50)} | {
        (0, dst) for dst in range(1, num_hosts)
    }
    seeds_df = create_literal_df(
        spark,
        [("0", ALLOW), ("0", ALLOW), ("1", ALLOW), ("2", BLOCK)],
        "host string, verdict string",
    )
    links_df = create_literal_df(
        spark,
        [(str(src), str(dst)) for src, dst in links],
        "source string, target string",
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in url_filter.compute_host_reputation(
        links_df, seeds_df, damping, tolerance=1e-4
    ).collect():
        actual[int(host)] = scores
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for column, (edges, seed_ids) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            np.isin(np.arange(num_hosts), seed_ids),
        )
        assert actual[:, column] == pytest.approx(expected, abs=2e-4)


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    outlinks = {
        "bad": ["victim"],
        "feeder": ["bad"],
        "far": ["feeder"],
        "good": ["vouched"],
        "vouched": ["poker"],
    }
    outlinks |= {"victim": [], "poker": [], "also": ["poker"], "lonely": []}
    input_rows = [
        (1, f"http://{host}/", "".join(f'<a href="//{dst}">' for dst in targets))
        for host, targets in outlinks.items()
    ]
    df = pages(spark, input_rows)
    seeds_df = url_filter.find_hosts_by_keywords(df, ["poker"])
    verdicts_df = url_filter.filter_urls(
        df, [UrlRule(BLOCK, "bad"), UrlRule(ALLOW, "good")], seeds_df, min_distrust=0.4
    )
    blocked_hosts = {
        host
        for host, verdict in rows(verdicts_df, "host", "verdict")
        if verdict == BLOCK
    }
    assert blocked_hosts == {"bad", "feeder", "far", "poker", "also"}
    assert url_filter.filter_urls(df.limit(0), []).isEmpty()


def test_unrelated_trusted_hosts_do_not_stop_distrust_propagation_early(spark):
    input_rows = [
        (1, "http://far.org/", '<a href="//feeder.org">'),
        (2, "http://feeder.org/", '<a href="//casino.org">'),
    ]
    df = pages(
        spark,
        [
            *input_rows,
            (3, "http://casino.org/", ""),
            *((4, f"http://h{n}.com/", "") for n in range(90)),
        ],
    )
    verdicts_df = url_filter.filter_urls(
        df, queries.URL_RULES, url_filter.find_hosts_by_keywords(df, ["casino"])
    )
    assert rows(verdicts_df.filter("host = 'far.org'"), "verdict", "distrust") == [
        (BLOCK, pytest.approx(0.85**2))
    ]


def test_per_host_tolerance_is_independent_of_seed_count(spark):
    links = (
        [("0", f"bad{n}") for n in range(1000)]
        + [(str(n + 1), str(n)) for n in range(8)]
        + [("7", "8")]
    )
    seeds_df = create_literal_df(
        spark, [(f"bad{n}", BLOCK) for n in range(1000)], "host string, verdict string"
    )
    scores_df = url_filter.compute_host_reputation(
        create_literal_df(spark, links, "source string, target string"),
        seeds_df,
        damping=0.5,
    )
    # Random walks reach the last host in nine steps, and a quarter of them return to it every two steps after that.
    assert rows(scores_df.filter("host = '8'"), "distrust") == [
        (pytest.approx(1000 * 0.5**9 / 0.75, abs=0.01),)
    ]
