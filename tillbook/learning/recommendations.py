"""Top-N product recommendations for each customer."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators import windows
from tillbook.operators.baskets import customer_purchases, order_baskets
from tillbook.operators.joins import build_lookup, repartition_for_fanout
from tillbook.operators.sales import filter_orders_with_customer
from tillbook.operators.twins import AssociationRules, mine_association_rules
from tillbook.session import materialize, run_concurrently, estimate_partition_count

_RECOMMENDATION_KEY = ["customer_id", "product_id"]

# Each customer's range of candidate best-seller ranks is split into buckets of this size.
_RANK_BUCKET_SIZE = 1024


class Recommendations(NamedTuple):
    """Model recommendations and the best-seller baseline, each with columns ``customer_id, place, product_id``."""

    model: DataFrame
    best_sellers: DataFrame


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    cutoff: date,
    count: int = 10,
    min_support: int = 3,
    min_confidence: float = 0.02,
) -> Recommendations:
    """Recommend ``count`` products that each customer has not purchased, based on orders before ``cutoff``.

    The model consists of pairwise association rules that occur in at least ``min_support`` orders and meet
    ``min_confidence``. A product's score is its mean confidence over the customer's purchased products plus its share
    of all purchases. Rules from bulk orders are scored once per product equivalence class. Candidate generation is
    limited to products that can rank in the top ``count``: consequents of product-level rules, and the customer's
    unpurchased best sellers, both overall and within each consequent class.
    """
    spark = orders.sparkSession
    train_orders = filter_orders_with_customer(orders).filter(
        col("order_date") < timestamp_ntz_literal(cutoff)
    )
    train_orders = materialize(train_orders.select("order_id", "customer_id"))
    purchases = materialize(customer_purchases(train_orders, items))

    rules, best_sellers, purchase_counts = run_concurrently(
        spark,
        [
            lambda: mine_association_rules(
                order_baskets(train_orders, items), min_support, min_confidence
            ),
            lambda: materialize(_rank_best_sellers(purchases)),
            lambda: materialize(
                purchases.groupBy("customer_id").agg(F.count("*").alias("owns"))
            ),
        ],
    )
    ranked_products = materialize(
        best_sellers.join(rules.twins.drop("support"), "product_id", "left")
    )
    class_scores = materialize(_score_product_classes(purchases, rules))
    product_rules = rules.by_product.toDF("bought", "product_id", "confidence").join(
        ranked_products, "product_id"
    )
    rule_candidates = purchases.toDF("customer_id", "bought").join(
        product_rules, "bought"
    )
    best_seller_candidates = _get_best_seller_candidates(
        purchase_counts, ranked_products, count
    )
    class_candidates = (
        _get_class_best_sellers(class_scores, ranked_products, count)
        .select(*_RECOMMENDATION_KEY)
        .join(ranked_products, "product_id")
    )
    candidate_columns = "customer_id", *ranked_products.columns
    scoring_inputs = [
        rule_candidates.select(*candidate_columns, "confidence"),
        *(
            df.select(*candidate_columns, lit(0.0).alias("confidence"))
            for df in (best_seller_candidates, class_candidates)
        ),
        purchases.withColumn("is_owned", lit(True)),
        class_scores.drop("owns"),
    ]
    ranked_candidates = _rank_candidates(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), scoring_inputs
        ),
        2 * estimate_partition_count(items),
    )
    top_candidates = materialize(
        ranked_candidates.filter(least("by_score", "by_chart") <= count)
    )

    def select_top_n(rank_col: str) -> DataFrame:
        return top_candidates.select(
            "customer_id", col(rank_col).alias("place"), "product_id"
        ).filter(col("place") <= count)

    return Recommendations(select_top_n("by_score"), select_top_n("by_chart"))


def _rank_candidates(scoring_inputs: DataFrame, num_partitions: int) -> DataFrame:
    """Rank unpurchased candidates by score and popularity, returning ``customer_id, product_id, by_score, by_chart``.

    The input is the union of candidates, purchases and class scores. All steps share a single shuffle by customer.
    """
    customer_window = Window.partitionBy("customer_id")
    class_window = Window.partitionBy("customer_id", "twin")
    aggregations = (
        F.max(name).alias(name)
        for name in ("chart_place", "share", "twin", "is_owned", "class_confidence")
    )
    confidence = col("confidence") + coalesce(
        F.max("class_confidence").over(class_window), lit(0.0)
    )
    score = confidence / F.count("is_owned").over(customer_window) + col("share")
    orderings = {
        "by_score": [col("score").cast("float").desc(), "chart_place"],
        "by_chart": ["chart_place"],
    }
    return (
        scoring_inputs.repartition(num_partitions, "customer_id")
        .groupBy(
            *_RECOMMENDATION_KEY,
            when(isnull("product_id"), col("twin")).alias("reached"),
        )
        .agg(F.sum("confidence").alias("confidence"), *aggregations)
        .withColumn("score", score)
        .filter(isnotnull("product_id") & isnull("is_owned"))
        .select(
            *_RECOMMENDATION_KEY,
            *(
                row_number().over(customer_window.orderBy(*sort_keys)).alias(name)
                for name, sort_keys in orderings.items()
            ),
        )
    )


def _get_best_seller_candidates(
    purchase_counts: DataFrame, best_sellers: DataFrame, count: int
) -> DataFrame:
    """Return best-seller candidates per customer. Broadcasts the first rank bucket, which covers most customers."""
    in_first_bucket = col("chart_place") <= _RANK_BUCKET_SIZE
    first_bucket_ranks = explode(
        sequence(lit(1), least(col("owns") + count, lit(_RANK_BUCKET_SIZE)))
    )
    first_bucket = purchase_counts.select(
        "customer_id", first_bucket_ranks.alias("chart_place")
    )
    remaining_buckets = _get_top_ranked_candidates(
        purchase_counts.filter(col("owns") + count > _RANK_BUCKET_SIZE), count
    ).filter(~in_first_bucket)
    return first_bucket.join(
        broadcast(best_sellers.filter(in_first_bucket)), "chart_place"
    ).union(remaining_buckets.join(best_sellers, "chart_place"))


def _rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Rank products by distinct buyer count, returning ``product_id, chart_place, share``."""
    ranked_products = windows.sliced_window(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers")),
        [],
        [-col("buyers"), "product_id"],
        chart_place=windows.row_number(),
        all_buyers=windows.partition_aggregate(F.sum, col("buyers")),
    )
    return ranked_products.select(
        "product_id", "chart_place", (col("buyers") / col("all_buyers")).alias("share")
    )


def _score_product_classes(purchases: DataFrame, rules: AssociationRules) -> DataFrame:
    """Sum rule confidence and purchases per customer and class as ``customer_id, twin, class_confidence, owns``."""
    purchased_members = purchases.join(rules.twins, "product_id")
    member_counts = build_lookup(
        purchased_members, "customer_id", "twin", "support", products=F.count("*")
    )
    return (
        member_counts.join(rules.by_class, ["twin", "support"])
        .groupBy("customer_id", col("other_twin").alias("twin"))
        .agg(F.sum(col("products") * col("confidence")).alias("class_confidence"))
        .join(
            build_lookup(member_counts, "customer_id", "twin", owns=F.sum("products")),
            ["customer_id", "twin"],
            "left",
        )
        .fillna(0, "owns")
    )


def _get_class_best_sellers(
    class_scores: DataFrame, best_sellers: DataFrame, count: int
) -> DataFrame:
    """Return the best sellers in each customer's scored classes. Other members need a product-level rule to qualify."""
    members = best_sellers.select(
        "product_id", "twin", col("chart_place").alias("overall")
    ).dropna()
    ranked_members = windows.sliced_window(
        members, ["twin"], ["overall"], chart_place=windows.row_number()
    )
    return _get_top_ranked_candidates(class_scores, count, "twin").join(
        ranked_members, ["twin", "chart_place"]
    )


def _get_top_ranked_candidates(
    purchase_counts: DataFrame, count: int, *group_keys: str
) -> DataFrame:
    """Generate ranks 1 to ``owns + count`` per customer, enough to leave ``count`` after excluding past purchases."""
    keys = "customer_id", *group_keys
    max_rank = col("owns") + count
    buckets = purchase_counts.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANK_BUCKET_SIZE)))
    )
    ranks = sequence("first", least(col("first") + _RANK_BUCKET_SIZE - 1, max_rank))
    return repartition_for_fanout(buckets, *keys, "first").select(
        *keys, explode(ranks).alias("chart_place")
    )


def evaluate_recommendations(
    recommendations: Recommendations,
    orders: DataFrame,
    items: DataFrame,
    cutoff: date,
    until: date,
) -> DataFrame:
    """Return ``recommender, offers, hits``, where a hit is a recommendation purchased in ``[cutoff, until)``."""
    holdout_orders = orders.filter(
        (col("order_date") >= timestamp_ntz_literal(cutoff))
        & (col("order_date") < timestamp_ntz_literal(until))
    )
    purchases = customer_purchases(holdout_orders, items).withColumn(
        "bought", lit(True)
    )
    model_df, baseline_df = (
        df.withColumn("recommender", lit(name))
        for name, df in recommendations._asdict().items()
    )
    labeled_df = model_df.union(baseline_df).join(
        purchases, _RECOMMENDATION_KEY, "left"
    )
    return labeled_df.groupBy("recommender").agg(
        F.count("*").alias("offers"), F.count("bought").alias("hits")
    )
