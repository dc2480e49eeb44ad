"""Sparse logistic regression with a penalty on the logit differences between paired examples."""

from typing import NamedTuple

import numpy as np

from factorsieve.llm.arrays import lengths_to_offsets

# The fit has converged when no weight's gradient exceeds this, in units of one example's loss.
_TOLERANCE = 0.05
_MAX_ITERATIONS = 10_000
# If no logit moves by more than this, the curvature changes so little that a Newton step always lowers the loss.
_SAFE_LOGIT_STEP = 1.75


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with a sample weight for each row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    def by_column(self, num_features: int) -> list[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=num_features))
        return [
            (self.rows[order[entries]], self.values[order[entries]])
            for entries in map(slice, offsets, offsets[1:])
        ]

    def weighted_sums(self, row_factors: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            (row_factors * self.weights)[self.rows] * self.values,
            num_features,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pairs: SparseRows,
    num_features: int,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept by coordinate descent, updating features in column order.

    Minimises the examples' log loss, plus ``l1_penalty`` times the sum of the weights, plus the weighted
    squared logit differences. Each row of ``pairs`` is the difference between two examples' features.
    A featureless pseudo-example with label 0.5 keeps the intercept finite, and makes it 0 for empty input.
    """
    labels = np.append(labels, 0.5)
    examples = examples._replace(weights=np.append(examples.weights, 1.0))
    intercept_col = (np.arange(len(labels)), np.ones(len(labels)))
    empty_col = (np.zeros(0, np.int64), np.zeros(0))
    example_cols = [*examples.by_column(num_features), intercept_col]
    pair_cols = [*pairs.by_column(num_features), empty_col]
    penalties = np.append(np.full(num_features, l1_penalty), 0.0)
    lower_bounds = np.append(np.zeros(num_features), -np.inf)

    weights = np.zeros(num_features + 1)
    base_rate = np.average(labels, weights=examples.weights)
    weights[-1] = np.log(base_rate / (1 - base_rate))
    logits = np.full(len(labels), weights[-1])
    logit_diffs = np.zeros(len(pairs.weights))

    def update_weight(column: int) -> bool:
        """Take one Newton step, and return whether the increase was clipped and another step is needed."""
        (rows, values), (pair_rows, feature_diffs) = (
            example_cols[column],
            pair_cols[column],
        )
        probs = sigmoid(logits[rows])
        weighted_values = examples.weights[rows] * values
        weighted_diffs = 2 * pairs.weights[pair_rows] * feature_diffs
        gradient = (
            weighted_values @ (probs - labels[rows])
            + weighted_diffs @ logit_diffs[pair_rows]
            + penalties[column]
        )
        curvature = (
            weighted_values @ (values * probs * (1 - probs))
            + weighted_diffs @ feature_diffs
        )
        max_step = _SAFE_LOGIT_STEP / np.abs(values).max(initial=1)
        step = max(
            min(-gradient / max(curvature, 1e-12), max_step),
            -max_step,
            lower_bounds[column] - weights[column],
        )
        weights[column] += step
        logits[rows] += step * values
        logit_diffs[pair_rows] += step * feature_diffs
        return step == max_step and -gradient > _TOLERANCE

    for _ in range(_MAX_ITERATIONS):
        errors = sigmoid(logits) - labels
        gradients = examples.weighted_sums(
            errors, num_features
        ) + 2 * pairs.weighted_sums(logit_diffs, num_features)
        gradients = np.append(gradients, errors @ examples.weights) + penalties
        unconverged = np.flatnonzero(
            (gradients < -_TOLERANCE)
            | (gradients > _TOLERANCE) & (weights > lower_bounds)
        )
        if len(unconverged) == 0:
            return weights[:-1], float(weights[-1])
        for column in unconverged:
            while update_weight(column):
                pass
    raise ArithmeticError("the classifier did not converge")
