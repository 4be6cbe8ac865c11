"""Product category classification from name and cost, to impute missing categories and flag likely mislabels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from tillbook.session import materialize

# Smoothing pseudo-count per feature, distributed across categories in proportion to their priors.
_PRIOR_PRODUCTS = 2

# Feature shared by all products. Provides a majority-class fallback for products with no informative tokens.
_DEFAULT_FEATURE = ""


def predict_categories(products: DataFrame) -> DataFrame:
    """Return ``product_id, category, predicted_category`` using naive Bayes on name tokens and a cost bucket.

    Predictions are exact leave-one-out: the model is a table of counts, from which each product's own contribution
    is subtracted. A prediction that differs from the assigned category therefore indicates a possible mislabel.
    """
    features = materialize(
        products.select(
            "product_id", "category", explode(_product_features()).alias("clue")
        )
    )
    labeled_features = features.dropna(subset=["category"])
    feature_counts = materialize(
        labeled_features.groupBy("clue", col("category").alias("label")).count()
    )
    class_counts = feature_counts.filter(col("clue") == _DEFAULT_FEATURE)
    labeled_count = class_counts.agg(F.sum("count")).first()[0] or 0

    # With one product left out, the majority class is always one of the two most frequent classes.
    top_classes = class_counts.orderBy(desc("count"), "label").limit(2)
    feature_stats = (
        feature_counts.filter(col("clue") != _DEFAULT_FEATURE)
        .union(top_classes)
        .join(class_counts.select("label", col("count").alias("label_size")), "label")
    )
    self_count = col("category").eqNullSafe(col("label")).cast("int")
    prior = try_divide(
        col("label_size") - self_count,
        labeled_count - col("category").isNotNull().cast("int"),
    )
    feature_score = log1p(
        (col("count") - self_count) / (_PRIOR_PRODUCTS * col("prior"))
    )
    score = log("prior") + F.sum(
        when(col("clue") != _DEFAULT_FEATURE, feature_score).otherwise(0)
    )
    predictions = (
        features.join(materialize(feature_stats), "clue")
        .filter(col("count") > self_count)
        .withColumn("prior", prior)
        .groupBy("product_id", "label", "prior")
        .agg(F.round(score, 9).alias("score"))
        .groupBy("product_id")
        .agg(F.min(struct(-col("score"), "label"))["label"].alias("predicted_category"))
    )
    return products.select("product_id", "category").join(
        predictions, "product_id", "left"
    )


def _product_features() -> Column:
    tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    cost_bucket = concat(lit("cost "), floor(2 * log2("cost_price")).cast("string"))
    return array_union(
        tokens,
        array(coalesce(cost_bucket, lit(_DEFAULT_FEATURE)), lit(_DEFAULT_FEATURE)),
    )


def evaluate_category_predictions(predictions: DataFrame) -> DataFrame:
    """Compute leave-one-out accuracy on labeled products, along with the majority-class baseline."""
    correct_count = count_if(col("predicted_category") == col("category")).alias(
        "right"
    )
    labeled_predictions = predictions.dropna(subset=["category"])
    category_counts = labeled_predictions.groupBy("category").agg(
        count("*").alias("products"), correct_count
    )
    return category_counts.agg(
        F.sum("products").alias("labelled_products"),
        (F.sum("right") / F.sum("products")).alias("accuracy"),
        (F.max("products") / F.sum("products")).alias("commonest_accuracy"),
    )
