"""Logistic regression over named feature columns, shared by the cheat and return prediction models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Round for reproducibility: floating-point sums vary slightly with task completion order.
_DECIMALS = 6


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the features into an array column named ``features``, replacing nulls with 0."""
    return F.array(
        *[F.zeroifnull(value).cast("double") for value in features.values()]
    ).alias("features")


def fit(df: DataFrame, label: Column) -> LogisticRegressionModel | None:
    """Fit a model that predicts the boolean label from ``features``. Return None unless both classes are present."""
    examples = df.select(
        array_to_vector("features").alias("features"),
        label.cast("double").alias("label"),
    )
    if not examples.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    return LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)


def predict_probability(model: LogisticRegressionModel | None) -> Column:
    """Return the predicted probability as a column expression over ``features``, or 0.5 if there is no model."""
    if model is None:
        return F.lit(0.5)
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), _DECIMALS)


def area_under_roc(df: DataFrame, score_col: str, is_positive: Column) -> float | None:
    """Compute ROC AUC, the probability that a positive row scores higher than a negative one.

    Returns None unless both classes are present. Probabilities are rounded to six decimals, so the
    unpartitioned window processes at most about a million distinct values.
    """
    counts_by_score = df.groupBy(score_col).agg(
        F.count_if(is_positive).alias("hits"), F.count_if(~is_positive).alias("misses")
    )
    negatives_below = (
        F.sum("misses").over(Window.orderBy(score_col)) - F.col("misses") / 2
    )
    pair_count = F.sum("hits").cast("double") * F.sum("misses")
    return (
        counts_by_score.withColumn("wins", F.col("hits") * negatives_below)
        .agg(F.try_divide(F.sum("wins"), pair_count))
        .first()[0]
    )
