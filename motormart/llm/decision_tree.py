"""A binary classification tree that is fitted on a small table and applied as a Spark expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """A decision node that routes rows with ``feature <= threshold`` to ``low`` and the rest to ``high``."""

    feature: str
    threshold: float
    low: Tree
    high: Tree


type Tree = Split | bool


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the weighted Gini impurity and threshold of the best split; impurity is infinite if no split is valid."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives_below = np.cumsum(labels[order])[:-1]
    n_below = np.arange(1, len(labels))
    n_above = len(labels) - n_below
    positives_above = labels.sum() - positives_below
    impurity = positives_below * (1 - positives_below / n_below) + positives_above * (
        1 - positives_above / n_above
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_below, n_above) < min_leaf)
    ] = np.inf
    best_idx = impurity.argmin()
    return impurity[best_idx], float(values[best_idx] + values[best_idx + 1]) / 2


def fit(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree greedily, breaking ties by feature order. Leaves predict the majority class; True if tied or empty."""
    majority_class = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    splits = {
        name: _find_best_split(values, labels, min_leaf)
        for name, values in features.items()
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority_class
    low, high = (
        fit(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (features[feature] <= threshold, features[feature] > threshold)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Build a column expression for the tree's prediction. Features must not be null."""
    if isinstance(tree, bool):
        return F.lit(tree)
    split_condition = features[tree.feature] <= tree.threshold
    return F.when(split_condition, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )
