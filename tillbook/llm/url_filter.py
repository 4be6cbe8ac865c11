"""Allowing or blocking pages by URL rules and, where no rule fits, by their host's place in the link graph.

Trust flows from trusted hosts along their links (TrustRank; Gyöngyi, Garcia-Molina and Pedersen 2004). Distrust flows
from blocked hosts against the links, to those who link to them (Krishnan and Raj 2006). Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.columns import ascii_lower, empty_if_null
from tillbook.llm.lookups import salted_lookup_join
from tillbook.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ANCHOR = r"(?i)<a\s[^<>]*+"
_LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]+)"""
_NO_ENDORSEMENT = (
    r"""(?i)\srel\s*+=\s*+["']?[\w ]{0,80}\b(?:nofollow|ugc|sponsored)\b"""
)
# A valid domain name, not a numeric address, that lies below a second-level domain.
_SUBDOMAIN = r"\A(?=.{1,253}\z)(?:[^.]++\.){2,}[a-z][^.]*\z"
_TARGETS_PER_ROW = 10_000


class UrlRule(NamedTuple):
    """Fits a host and all its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case. Empty if null or without ``://``."""
    return ascii_lower(regexp_extract(empty_if_null(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(empty_if_null(url), _HOST_AND_PATH, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 0.01,
    url_column: str = "url",
    html_column: str = "html",
    id_column: str = "page_id",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to every row, repeated ones too.

    The longest rule that fits decides; of equally long ones, the first. Any other page is blocked if its host's
    distrust is at least ``min_distrust`` and above its trust. Both are measured in seeds: each seed starts with one.
    A host is a seed if the rules allow, or block, most of its pages. ``seeds`` can name more, in any number, as rows
    of ``host, verdict``. A page without a host has neither score and is allowed; null HTML has no links.
    """
    host = url_host(url_column)
    path = url_path(url_column)
    ruled = pages.select(host.alias("host"), path.alias("path")).select(
        "host", _longest_matching_rule(rules).alias("rule")
    )
    counts = (
        count_if(col("rule.verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    hosts = materialize(
        ruled.groupBy("host").agg(count("*").alias("key_rows"), *counts)
    )
    half = col("key_rows") / 2
    majority = when(col(ALLOW) > half, ALLOW).when(col(BLOCK) > half, BLOCK)
    all_seeds = hosts.select("host", majority.alias("verdict"))
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(ascii_lower(col("host")), "verdict"))

    scores = compute_host_reputation(
        extract_host_links(pages, url_column, html_column),
        all_seeds,
        damping,
        tolerance,
    )
    by_host = hosts.join(scores, "host", "left").select(
        col("host").alias("key"), "key_rows", "trust", "distrust"
    )
    scored = salted_lookup_join(
        pages, host, by_host.fillna(0.0), struct(id_column, url_column)
    )
    distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce(col("rule.verdict"), when(distrusted, BLOCK).otherwise(ALLOW))
    return (
        scored.withColumns({"host": host, "path": path})
        .withColumn("rule", _longest_matching_rule(rules))
        .withColumn("verdict", verdict)
        .withColumn("rule", col("rule.name"))
    )


def find_hosts_by_keywords(
    pages: DataFrame, words: Sequence[str], url_column: str = "url"
) -> DataFrame:
    """Blocked seeds: the hosts that have one of ``words`` between the dots, hyphens and digits of their name."""
    hosts = pages.select(url_host(url_column).alias("host")).distinct()
    named = hosts.filter(arrays_overlap(split("host", "[^a-z]+"), lit(list(words))))
    return named.withColumn("verdict", lit(BLOCK))


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The distinct ``source, target`` pairs of different hosts, so that a site-wide link counts once.

    They are the pages' hyperlinks, except those marked as no endorsement, and links each way from a page's host
    up through its parent domains, short of the top-level one, since whoever runs a domain answers for those below it.
    """
    anchors = regexp_extract_all(empty_if_null(html_column), lit(_ANCHOR), 0)
    endorsing = F.filter(anchors, lambda a: ~a.rlike(_NO_ENDORSEMENT))
    targets = array_distinct(
        transform(endorsing, lambda a: ascii_lower(regexp_extract(a, _LINKED_HOST, 1)))
    )
    linked = pages.select(
        url_host(url_column).alias("source"), explode(targets).alias("target")
    )
    hosts = (
        pages.select(url_host(url_column).alias("host"))
        .distinct()
        .filter(col("host").rlike(_SUBDOMAIN))
    )
    levels = hosts.withColumn(
        "labels", explode(sequence(lit(3), size(split("host", r"\."))))
    )
    child = expr("substring_index(host, '.', -labels)")
    parent = expr("substring_index(host, '.', 1 - labels)")
    links = linked.union(levels.select(stack(lit(2), child, parent, parent, child)))
    return links.filter("source != target AND source != '' AND target != ''").distinct()


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """``host, trust, distrust`` from distinct ``source, target`` links and from seeds with a ``host`` and ``verdict``.

    Both scores come from one run on a graph with two layers, one for each verdict, the second with reversed links.
    """

    def node(host: str, verdict: Column | str) -> Column:
        return struct(col(host).alias("host"), lit(verdict).alias("verdict"))

    ends = (
        node("source", ALLOW),
        node("target", ALLOW),
        node("target", BLOCK),
        node("source", BLOCK),
    )
    usable = seeds.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    starts = usable.select(node("host", col("verdict"))).distinct()
    ranks = personalised_pagerank(
        links.select(stack(lit(2), *ends)), starts, damping, tolerance
    )
    trust, distrust = (
        when(col("node.verdict") == kind, col("score")).otherwise(0.0)
        for kind in (ALLOW, BLOCK)
    )
    return ranks.groupBy(col("node.host")).agg(
        F.sum(trust).alias("trust"), F.sum(distrust).alias("distrust")
    )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """``node, score``: the expected visits of random walks, one from each seed, that go on with chance ``damping``.

    Each step passes the walks that are still under way along the edges, and is checkpointed. A node's targets are
    kept in rows of bounded length, so a hub is spread over many tasks, and what arrives at a hub is summed before it
    is shuffled.

    The errors of all scores add up to at most ``tolerance`` visits, however many seeds there are. Once two steps only
    scale each node's walks by ``damping ** 2``, the visits still to come are a geometric series, which is added
    (power extrapolation; Haveliwala et al. 2003). How far the walks drift from that scaling bounds the error.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be from 0 to below 1, and the tolerance positive"
        )
    edges = materialize(edges.toDF("node", "target"))
    degrees = materialize(edges.groupBy("node").agg(count("*").alias("degree")))
    parts = ceil(col("degree") / _TARGETS_PER_ROW)
    by_node = degrees.select(
        col("node").alias("key"), col("degree").alias("key_rows"), "degree"
    )
    adjacency = materialize(
        salted_lookup_join(edges, col("node"), by_node, col("target"))
        .groupBy("node", pmod(xxhash64("target"), parts).alias("part"))
        .agg(collect_list("target").alias("targets"))
    )

    def gathered(nodes: DataFrame, arrivals: DataFrame) -> DataFrame:
        both = nodes.unionByName(
            arrivals.withColumn("score", col("walks")), allowMissingColumns=True
        )
        sums = (F.sum(name).alias(name) for name in both.columns if name != "node")
        return materialize(both.groupBy("node").agg(*sums))

    def step(state: DataFrame) -> DataFrame:
        walking = state.select("node", "degree", "walks").dropna()
        walking = walking.withColumn("part", explode(sequence(lit(0), parts - 1)))
        share = (damping * col("walks") / col("degree")).alias("walks")
        arrivals = walking.join(adjacency, ["node", "part"]).select(
            explode("targets").alias("node"), share
        )
        return gathered(state.drop("walks"), arrivals)

    state, decay = (
        gathered(degrees, seeds.toDF("node").withColumn("walks", lit(1.0))),
        damping**2,
    )
    while True:
        state = step(
            step(
                state.withColumns(
                    {"earlier_score": col("score"), "earlier_walks": col("walks")}
                )
            )
        )
        reached = state.dropna(subset="score").fillna(0.0)
        drift = (
            reached.agg(
                F.sum(F.abs(col("walks") - decay * col("earlier_walks")))
            ).first()[0]
            or 0.0
        )
        if damping * drift / ((1 - decay) * (1 - damping)) <= tolerance:
            to_come = (col("score") - col("earlier_score")) * decay / (1 - decay)
            return reached.select("node", (col("score") + to_come).alias("score"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """The ``name`` and ``verdict`` of the rule for the columns ``host`` and ``path``; null if none fits."""
    host, found = concat(lit("."), "host"), []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}: {rule}")
        outcome = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        found.append(
            when(
                host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
                outcome,
            )
        )
    return coalesce(*found, lit(None).cast("struct<name string, verdict string>"))
