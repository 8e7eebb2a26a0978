"""Fit small models on large tables. Only the model coefficients are collected to the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.sql import aliased_columns, total


def _assemble_features(
    df: DataFrame, features: Sequence[str], *extra_exprs: str
) -> DataFrame:
    feature_array = F.expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    return df.select(
        array_to_vector(feature_array).alias("features"), *map(F.expr, extra_exprs)
    )


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    regularization: float = 1e-3,
    sample_weight: str = "1",
) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression for a boolean `label` and return the intercept and each SQL feature's weight.

    `sample_weight` is a SQL expression for each row's weight. If the training data is empty or has only
    one class, the feature weights are 0 and the intercept is the log-odds of the smoothed positive rate.
    """
    class_counts = aliased_columns(
        positive=total(sample_weight, label),
        negative=total(sample_weight, f"({label}) IS NOT TRUE"),
    )
    positive, negative = train_df.agg(*class_counts).first()
    if not (positive and negative):
        return math.log((positive + 1) / (negative + 1)), dict.fromkeys(features, 0.0)
    estimator = LogisticRegression(
        regParam=regularization, tol=1e-5, maxIter=50, weightCol="copies"
    )
    model = estimator.fit(
        _assemble_features(
            train_df,
            features,
            f"double({label}) AS label",
            f"double({sample_weight}) AS copies",
        )
    )
    return model.intercept, dict(
        zip(features, map(float, model.coefficients), strict=True)
    )


def weighted_sum(weights: dict[str, float]) -> str:
    return (
        " + ".join(
            f"{weight!r}D * double({feature})"
            for feature, weight in weights.items()
            if weight
        )
        or "0D"
    )


def logistic(intercept: float, weights: dict[str, float]) -> str:
    return f"1 / (1 + exp(-({intercept!r}D + {weighted_sum(weights)})))"


def fit_probability_expr(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    regularization: float = 1e-3,
) -> str:
    """Fit a model with `fit_logistic_regression` and return SQL for the probability of a boolean `label`."""
    return logistic(*fit_logistic_regression(train_df, features, label, regularization))


def fit_kmeans_expr(
    df: DataFrame, features: Sequence[str], num_clusters: int, seed: int = 1
) -> str:
    """Fit k-means on the standardized SQL `features` and return SQL for a row's zero-based segment.

    Segments are numbered by the first feature of their centroids, so that reruns are comparable.
    """
    moments = df.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in features)
    ).first()
    if moments[0][0] is None:
        return "0"
    scaled = [
        f"(({feature}) - {mean!r}D) / {stddev!r}D" if stddev > 1e-12 else "0D"
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
    model = KMeans(k=num_clusters, seed=seed, tol=5e-3, maxIter=100).fit(
        _assemble_features(df, scaled)
    )
    distances = (
        " + ".join(
            f"pow({value} - {float(coord)!r}D, 2)"
            for value, coord in zip(scaled, centroid, strict=True)
        )
        for centroid in sorted(map(tuple, model.clusterCenters()))
    )
    ranked = (
        f"struct({distance} AS distance, {segment} AS segment)"
        for segment, distance in enumerate(distances)
    )
    return f"array_min(array({', '.join(ranked)})).segment"
