"""Fit a small linear or logistic model by aggregation, and apply it as a plain column expression."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, zeroifnull

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def fit_linear_score(
    training_data: DataFrame,
    label: Column,
    prior: Mapping[str, float],
    logistic: bool = False,
    shrinkage: float = 1.0,
) -> Column:
    """Fit the model and return its linear predictor: the expected label, or its log odds if ``logistic``.

    ``prior`` maps feature columns to prior weights. A ridge penalty shrinks the fit towards those weights
    and an intercept of 0. The penalty does not scale with the row count, so it stabilises small samples
    and has little effect on large ones. With no training rows, the result is the prior itself.
    """
    features = [lit(1.0), *map(col, prior)]
    weights = prior_weights = np.array([0.0, *prior.values()])

    def score() -> Column:
        return sum(
            feature * weight for feature, weight in zip(features, weights.tolist())
        )

    prediction = col("_expected")
    error = prediction - label.cast("double")
    curvature = prediction * (1 - prediction) if logistic else 1
    gradient_expr = array(*[zeroifnull(F.sum(error * x_i)) for x_i in features])
    hessian_expr = array(
        *[
            zeroifnull(F.sum(x_i * x_j * curvature))
            for x_i in features
            for x_j in features
        ]
    )
    for _ in range(_MAX_ITERATIONS):
        fitted = training_data.withColumn(
            "_expected", 1 / (1 + exp(-score())) if logistic else score()
        )
        gradient, hessian = map(
            np.array, fitted.agg(gradient_expr, hessian_expr).first()
        )
        hessian = hessian.reshape(len(features), -1) + shrinkage * np.eye(len(features))
        step = np.linalg.solve(
            hessian, gradient + shrinkage * (weights - prior_weights)
        )
        # Least squares converges in one Newton step. Logistic steps are damped to limit overshoot.
        weights = weights - step / (max(np.abs(step).max(), 1) if logistic else 1)
        if not logistic or np.abs(step).max() < _TOLERANCE:
            return score()
    raise ArithmeticError(f"the model did not converge in {_MAX_ITERATIONS} steps")
