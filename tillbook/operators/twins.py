"""Product co-occurrence analyses that avoid enumerating every strong pair in overlapping bulk orders.

Products that appear in exactly the same wide baskets form an equivalence class, called a twin class. All pairs
between two classes share the same number of wide baskets, so that count is computed once per class pair. Three
identical orders of 100,000 products thus produce one class instead of five billion pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    row_number,
    stack,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.baskets import (
    PAIR,
    Baskets,
    count_strong_pairs,
    in_both_directions,
    similarity_margin,
    tiled_pairs,
)
from tillbook.operators.graphs import symmetrize_edges
from tillbook.operators.joins import select_distinct_keys, build_lookup
from tillbook.session import materialize_in_small_partitions, materialize


class _TwinPairs(NamedTuple):
    """Compressed strong pairs: each is in ``listed``, or shares only wide baskets and is implied by ``between``."""

    listed: DataFrame
    twins: DataFrame
    between: DataFrame
    """``twin, other_twin, together, least_support`` in both directions, plus self-pairs for multi-product classes."""


class AssociationRules(NamedTuple):
    """Association rules, each with a confidence equal to the sum of its ``by_class`` and ``by_product`` values."""

    twins: DataFrame
    """``product_id, twin, support``."""
    by_class: DataFrame
    """``twin, support, other_twin, confidence``: rules from each member with that support to all of the other class."""
    by_product: DataFrame
    """``product_id, other_id, confidence``: the additional confidence from narrow baskets."""


def find_twin_classes(baskets: Baskets, min_wide: int = 1) -> DataFrame:
    """Return ``product_id, support, wide, twin, class_size`` for products in at least ``min_wide`` wide baskets.

    ``twin`` is the class representative: the member with the lowest support. Basket sets are compared by 128-bit hash.
    """
    hash_parts = [
        bit_xor(when(col("is_wide"), xxhash64("basket", lit(salt))))
        for salt in range(2)
    ]
    aggs = (
        count("*").alias("support"),
        count_if("is_wide").alias("wide"),
        struct(*hash_parts).alias("signature"),
    )
    products = materialize(
        baskets.members()
        .groupBy("product_id")
        .agg(*aggs)
        .filter(col("wide") >= min_wide)
    )
    representative = F.min(struct("support", "product_id"))["product_id"]
    classes = build_lookup(
        products, "signature", twin=representative, class_size=count("*")
    )
    return materialize(products.join(classes, "signature").drop("signature"))


def find_top_partners(
    baskets: Baskets, n: int, rank_by: Sequence[Column], min_together: int
) -> DataFrame:
    """Return each product's top ``n`` partners as ``in_both_directions`` rules, with their rank in ``place``.

    ``rank_by`` orders by ``together`` and ``other_support``, best first, and must not rank a partner lower for sharing
    more baskets. Ties are broken by the smaller id. The result is exact.
    """
    explicit_pairs, twins, class_pairs = _build_twin_pairs(baskets, min_together)
    order_by = [*rank_by, col("other_id")]
    # Keep ``n + 1`` candidates per class, since one of them may be the product itself.
    renames = {
        "twin": "other_twin",
        "product_id": "other_id",
        "support": "other_support",
        "wide": "together",
    }
    partners = twins.select(*renames).withColumnsRenamed(renames)
    candidates = class_pairs.join(
        _top_n_per_group(partners, "other_twin", order_by, n + 1).drop("together"),
        "other_twin",
    )
    top_per_class = materialize(_top_n_per_group(candidates, "twin", order_by, n + 1))
    implied = twins.join(top_per_class, "twin").filter("product_id != other_id")
    rules = in_both_directions(explicit_pairs)
    grouped = rules.union(implied.select(*rules.columns)).groupBy(
        "product_id", "other_id", "support", "other_support"
    )
    return _top_n_per_group(
        grouped.agg(F.max("together").alias("together")), "product_id", order_by, n
    )


def mine_association_rules(
    baskets: Baskets, min_together: int, min_confidence: float
) -> AssociationRules:
    """Return all rules that hold in at least ``min_together`` baskets with confidence at least ``min_confidence``."""

    def compute_confidence(count_col: str) -> Column:
        confidence = col(count_col) / col("support")
        return when(
            (col(count_col) >= min_together) & (confidence >= min_confidence),
            confidence,
        ).otherwise(0.0)

    explicit_pairs, twins, class_pairs = _build_twin_pairs(baskets, min_together)
    by_class = select_distinct_keys(twins, "twin", "support").join(class_pairs, "twin")
    by_class = by_class.select(
        "twin",
        "support",
        "other_twin",
        compute_confidence("together").alias("confidence"),
    )
    stacked = stack(lit(2), *PAIR, "support_a", *reversed(PAIR), "support_b")
    directed_pairs = explicit_pairs.select(
        "together", "in_wide", stacked.alias("product_id", "other_id", "support")
    )
    confidence_delta = compute_confidence("together") - compute_confidence("in_wide")
    by_product = directed_pairs.select(
        "product_id", "other_id", confidence_delta.alias("confidence")
    )
    rule_dfs = (
        materialize(df.filter(col("confidence") > 0)) for df in (by_class, by_product)
    )
    return AssociationRules(twins.select("product_id", "twin", "support"), *rule_dfs)


def find_top_pairs(baskets: Baskets, n: int, min_together: int = 1) -> DataFrame:
    """Return ``product_a, product_b, together`` for the top ``n`` pairs by co-occurrence count."""
    explicit_pairs, twins, class_pairs = _build_twin_pairs(baskets, min_together)
    top_class_pairs = (
        class_pairs.filter("twin <= other_twin")
        .orderBy(desc("together"), "twin", "other_twin")
        .limit(n)
    )
    members = materialize(
        _top_n_per_group(twins, "twin", [col("product_id")], n + 1).select(
            "twin", "product_id"
        )
    )
    implied = top_class_pairs.join(members, "twin").join(
        members.toDF("other_twin", "other_id"), "other_twin"
    )
    sorted_ids = least("product_id", "other_id"), greatest("product_id", "other_id")
    pairs = explicit_pairs.select(*PAIR, "together").union(
        implied.filter("product_id != other_id").select(*sorted_ids, "together")
    )
    return (
        pairs.groupBy(*PAIR)
        .agg(F.max("together").alias("together"))
        .orderBy(desc("together"), *PAIR)
        .limit(n)
    )


def find_spanning_pairs(
    baskets: Baskets, min_together: int, min_similarity: float
) -> DataFrame:
    """Return a sparse subset of the strong pairs that has the same connected components as the full set.

    A product similar to any member of a class is also similar to its representative (the lowest-support member). It is
    therefore enough to link representatives, as the explicit pairs already do, and link each product to its nearest one.
    """
    explicit_pairs, twins, class_pairs = _build_twin_pairs(
        baskets, min_together, min_similarity
    )
    shared_count = col("together")
    other_only_count = col("least_support") - col("together")
    margin = similarity_margin(shared_count, other_only_count, min_similarity)
    nearest = materialize(
        _top_n_per_group(class_pairs, "twin", [margin.desc(), col("other_twin")], 1)
    )
    is_strong = (
        similarity_margin(
            shared_count, col("support") + other_only_count, min_similarity
        )
        >= 0
    )
    implied = twins.join(nearest, "twin").filter(
        is_strong & (col("product_id") != col("other_twin"))
    )
    return explicit_pairs.select(*PAIR).union(
        implied.select("product_id", "other_twin")
    )


def count_neighbours(baskets: Baskets, narrow_pairs: DataFrame) -> DataFrame:
    """Return ``node, neighbours``: each product's co-occurrence degree, given the distinct narrow-basket pairs."""
    twins = find_twin_classes(baskets)
    classes = twins.filter("product_id = twin")
    members = materialize(baskets.wide.join(classes, "product_id", "left_semi"))
    class_pairs = materialize_in_small_partitions(
        tiled_pairs(members, members).filter("product_a <= product_b").distinct()
    )
    # Count one neighbour per adjacent class, so only multi-product classes need a join for their remaining members.
    edges = symmetrize_edges(class_pairs.filter("product_a < product_b"))
    multi_product_classes = classes.filter("class_size > 1").select(
        col("twin").alias("other"), "class_size"
    )
    extra_counts = edges.join(materialize(multi_product_classes), "other").select(
        "node", col("class_size") - 1
    )
    class_counts = (
        edges.select("node", lit(1))
        .union(extra_counts)
        .union(classes.select("twin", col("class_size") - 1))
    )
    wide_degrees = build_lookup(
        class_counts.toDF("twin", "count"), "twin", count=F.sum("count")
    )

    class_lookup = twins.select("product_id", "twin")
    double_counted = (
        narrow_pairs.select(*PAIR)
        .toDF("node", "other")
        .join(class_lookup.toDF("node", "twin"), "node")
        .join(class_lookup.toDF("other", "other_twin"), "other")
        .withColumns(
            {
                "product_a": least("twin", "other_twin"),
                "product_b": greatest("twin", "other_twin"),
            }
        )
        .join(class_pairs, PAIR, "left_semi")
    )
    partial_degrees = (
        symmetrize_edges(
            narrow_pairs.select(*PAIR, lit(1).alias("count")).union(
                double_counted.select("node", "other", lit(-1))
            )
        )
        .drop("other")
        .union(class_lookup.join(wide_degrees, "twin").select("product_id", "count"))
    )
    return partial_degrees.groupBy("node").agg(F.sum("count").alias("neighbours"))


def _build_twin_pairs(
    baskets: Baskets, min_together: int, min_similarity: float = 0
) -> _TwinPairs:
    twins = find_twin_classes(baskets, min_together)
    classes = twins.filter("product_id = twin")
    explicit_pairs = count_strong_pairs(
        baskets,
        min_together=min_together,
        min_similarity=min_similarity,
        seeking=classes,
    )
    wide_pairs = explicit_pairs.withColumn("together", col("in_wide")).filter(
        col("together") >= min_together
    )
    for join_key in PAIR:
        wide_pairs = wide_pairs.join(
            classes.select(col("twin").alias(join_key)), join_key, "left_semi"
        )
    inter_class = in_both_directions(wide_pairs).drop("support")
    intra_class = classes.filter(col("class_size") > 1).select(
        "twin", "twin", "wide", "support"
    )
    return _TwinPairs(
        explicit_pairs,
        twins,
        inter_class.union(intra_class).toDF(
            "twin", "other_twin", "together", "least_support"
        ),
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``place``. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)
