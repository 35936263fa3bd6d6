"""Gradient-boosted trees for a small table of integer features, fitted in memory and applied as a SQL expression.

A Spark ML model produces only one score per row. These trees compile to nested conditionals, so a document's candidates
are scored within its own row and its text is never shuffled.
"""

from typing import NamedTuple

import numpy as np

# Strength of the L2 penalty on leaf values.
_L2_REGULARIZATION = 1.0


class Split(NamedTuple):
    feature: int
    threshold: int
    at_most: "Tree"
    above: "Tree"


type Tree = Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_split = None
    best_score = grad_sum**2 / (hess_sum + _L2_REGULARIZATION) + 1
    for feature, values in enumerate(features.T if max_depth else []):
        grad_left = np.bincount(values, gradients).cumsum()
        hess_left = np.bincount(values, hessians).cumsum()
        scores = grad_left**2 / (hess_left + _L2_REGULARIZATION) + (
            grad_sum - grad_left
        ) ** 2 / (hess_sum - hess_left + _L2_REGULARIZATION)
        if scores.max() > best_score:
            best_split = (feature, int(scores.argmax()))
            best_score = scores.max()
    if best_split is None:
        return float(-learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION))
    left_mask = features[:, best_split[0]] <= best_split[1]
    child_masks = (left_mask, ~left_mask)
    return Split(
        *best_split,
        *(
            _grow_tree(
                features[mask],
                gradients[mask],
                hessians[mask],
                max_depth - 1,
                learning_rate,
            )
            for mask in child_masks
        ),
    )


def predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    child_predictions = predict_tree(tree.at_most, features), predict_tree(
        tree.above, features
    )
    return np.where(features[:, tree.feature] <= tree.threshold, *child_predictions)


def tree_to_sql(tree: Tree, features: str) -> str:
    """Compile the tree to a SQL expression over the array expression `features`."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = (
        f"{tree_to_sql(tree.at_most, features)}, {tree_to_sql(tree.above, features)}"
    )
    return f"IF({features}[{tree.feature}] <= {tree.threshold}, {branches})"


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees whose outputs sum to the log odds of a positive label, using Newton boosting on the logistic loss."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, probs - labels, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += predict_tree(trees[-1], features)
    return trees


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    step = np.ones(2)
    while np.abs(step).max() > 1e-9:
        probs = sigmoid(design @ coefs)
        hessian = design.T * (
            probs * (1 - probs)
        ) @ design + _L2_REGULARIZATION * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        coefs += step
    return float(coefs[0]), float(coefs[1])


def select_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold that minimizes held-out cost, where a false positive costs 1. Ties go to the threshold
    closest to the optimum for perfectly calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = np.array(
        sorted(
            [bayes_threshold, *np.linspace(0.05, 0.95, 19)],
            key=lambda value: abs(value - bayes_threshold),
        )
    )
    predicted = probs >= thresholds[:, None]
    return float(
        thresholds[
            (
                (predicted & ~labels).sum(axis=1)
                + false_negative_cost * (~predicted & labels).sum(axis=1)
            ).argmin()
        ]
    )
