"""Training and evaluation of probabilistic binary classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    try_divide,
    when,
)

from tillbook.operators import windows
from tillbook.session import cached


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return it as a column expression over the same (non-null) features.

    Any query can then score rows with plain arithmetic. Returns a constant if the training data lacks either class.
    """
    feature_array = array(*(feature.cast("double") for feature in features))
    with cached(
        df.select(
            feature_array.alias("values"), col(label_col).cast("double").alias("label")
        )
    ) as train_df:
        row_count, positive_count = train_df.agg(
            count("*"), count_if(col("label") > 0)
        ).first()
        if positive_count in (0, row_count):
            return lit((positive_count + 1) / (row_count + 2))
        vectorized_df = train_df.select(
            array_to_vector("values").alias("features"), "label"
        )
        model = LogisticRegression(regParam=1 / row_count, tol=1e-5).fit(vectorized_df)
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def evaluate_probabilities(
    predictions: DataFrame,
    label_col: str,
    probability_col: str,
    baselines: Mapping[str, Column],
) -> DataFrame:
    """Return ``scorer, row_count, outcome_share, auc, mean_squared_error`` for the model and each baseline.

    ROC AUC is exact. Mean squared error (Brier score) is reported only for the model, since baseline scores need not
    be probabilities. The best constant predictor has an error of ``outcome_share * (1 - outcome_share)``.
    """
    scorers = {"model": col(probability_col), **baselines}
    label_counts = (
        predictions.select(
            label_col,
            *(score.cast("double").alias(name) for name, score in scorers.items()),
        )
        .unpivot(label_col, list(scorers), "scorer", "score")
        .groupBy("scorer", "score")
        .agg(count_if(label_col).alias("yes"), count_if(~col(label_col)).alias("no"))
    )
    positives = col("yes").cast("double")
    negatives = col("no").cast("double")
    score = col("score")
    cumulative_counts = windows.sliced_window(
        label_counts, ["scorer"], ["score"], no_so_far=windows.running_sum(col("no"))
    )
    mean_squared_error = F.sum(
        positives * (1 - score) ** 2 + negatives * score**2
    ) / F.sum(positives + negatives)
    return cumulative_counts.groupBy("scorer").agg(
        F.sum(col("yes") + col("no")).alias("row_count"),
        (F.sum(positives) / F.sum(positives + negatives)).alias("outcome_share"),
        try_divide(
            F.sum(positives * (col("no_so_far") - negatives / 2)),
            F.sum(positives) * F.sum(negatives),
        ).alias("auc"),
        when(col("scorer") == "model", mean_squared_error).alias("mean_squared_error"),
    )
