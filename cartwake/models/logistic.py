"""Logistic regression fitted with MLlib and applied as a native column expression."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LogisticModel(NamedTuple):
    intercept: float
    coefficients: list[float]

    def probability(self, terms: Iterable[Column]) -> Column:
        """Return the predicted probability, where each of `terms` is a feature multiplied by its coefficient."""
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_logistic(
    examples: DataFrame, features: Column, label: Column, weight: Column, penalty: float
) -> LogisticModel:
    """Fit a weighted logistic regression of a boolean `label` on a `features` array, with an L2 `penalty`."""
    training_data = examples.select(
        array_to_vector(features).alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=30, tol=1e-4
    ).fit(training_data)
    return LogisticModel(model.intercept, model.coefficients.toArray().tolist())
