"""A sparse ensemble of interpretable rules, based on RuleFit (Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules, one per root-to-node path. A lasso logistic
regression selects a small subset, which is compiled into a single Spark column expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablerecon.functions.columns import all_of, sum_columns

N_TREES = 50
TREE_DEPTH = 3
LEARNING_RATE = 0.2
MIN_LEAF_ROWS = 2

# Added to a node's Hessian sum so that nodes with few rows cannot produce a large split gain.
_L2_PENALTY = 1.0

_NEWTON_STEPS = 25
_COORDINATE_SWEEPS = 50


class Condition(NamedTuple):
    """A predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column of features or a mapping of feature arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    @classmethod
    def fit(
        cls, features: dict[str, np.ndarray], labels: np.ndarray, penalty: float = 1e-3
    ) -> RuleEnsemble:
        """Fit the ensemble to binary (0/1) labels. A larger lasso ``penalty`` selects fewer rules.

        If either class is missing, the model has no rules and predicts the smoothed positive rate.
        """
        positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
        prior_log_odds = math.log(positive_rate / (1 - positive_rate))
        if labels.all() or not labels.any():
            return cls(prior_log_odds)
        rules, masks = _deduplicate_rules(
            _generate_candidate_rules(features, labels, prior_log_odds), features
        )
        if not rules:
            return cls(prior_log_odds)
        intercept, weights = fit_lasso_logistic(np.array(masks).T, labels, penalty)
        selected = sorted(np.flatnonzero(weights), key=lambda i: -abs(weights[i]))
        return cls(intercept, tuple((rules[i], float(weights[i])) for i in selected))

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 given a struct column of features."""
        contributions = (
            F.when(
                all_of(condition.holds(features) for condition in rule), weight
            ).otherwise(0.0)
            for rule, weight in self.rules
        )
        return 1 / (1 + F.exp(-(sum_columns(contributions) + self.intercept)))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimizing ``mean log loss + penalty * sum(abs(weights))``.

    Each Newton step is solved by coordinate descent, then halved while it increases the objective
    (backtracking line search).
    """
    means = design.mean(axis=0)
    design = np.column_stack([np.ones(len(design)), design - means])
    penalties = np.array([0.0] + [penalty] * len(means))

    def objective(weights: np.ndarray) -> float:
        margins = design @ weights
        return np.mean(
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights)
        gradient = design.T @ (probabilities - labels) / len(labels)
        weighted_design = (
            design
            * np.sqrt((probabilities * (1 - probabilities) + 1e-5) / len(labels))[
                :, None
            ]
        )
        step = (
            _coordinate_descent(
                weighted_design.T @ weighted_design, gradient, weights, penalties
            )
            - weights
        )
        previous_loss = objective(weights)
        while (new_loss := objective(weights + step)) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - new_loss < 1e-7:
            break
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_COORDINATE_SWEEPS):
        for i in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            diagonal = hessian[i, i]
            rho = diagonal * weights[i] - gradient[i]
            new_weight = math.copysign(max(abs(rho) - penalties[i], 0), rho) / diagonal
            gradient += (new_weight - weights[i]) * hessian[i]
            weights[i] = new_weight
    return weights


def _generate_candidate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, prior_log_odds: float
) -> Iterator[Rule]:
    """Fit boosted trees, each on a random third of the features, and yield every node's path."""
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), prior_log_odds)
    for _ in range(N_TREES):
        probabilities = _sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        feature_names = rng.choice(
            list(features), math.ceil(len(features) / 3), replace=False
        ).tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = None
            if len(path) < TREE_DEPTH:
                node_features = {name: features[name][rows] for name in feature_names}
                split = _find_best_split(node_features, residuals[rows], hessians[rows])
            if split is None:
                leaf_value = residuals[rows].sum() / (
                    hessians[rows].sum() + _L2_PENALTY
                )
                margins[rows] += LEARNING_RATE * leaf_value
                continue
            for condition in (split, split._replace(above=False)):
                nodes.append(((*path, condition), rows[condition.holds(node_features)]))
                yield (*path, condition)


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the split that reduces the loss most, with its threshold midway between two values."""

    def node_gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    best_split = None
    best_gain = node_gain(total_residual, total_hessian) + 1e-6
    positions = np.arange(MIN_LEAF_ROWS - 1, len(residuals) - MIN_LEAF_ROWS)
    for name, values in features.items():
        order = np.argsort(values)
        values = values[order]
        split_indices = positions[values[positions] < values[positions + 1]]
        left_residual = np.cumsum(residuals[order])[split_indices]
        left_hessian = np.cumsum(hessians[order])[split_indices]
        gains = node_gain(left_residual, left_hessian) + node_gain(
            total_residual - left_residual, total_hessian - left_hessian
        )
        if len(split_indices) and gains.max() > best_gain:
            split_index = split_indices[gains.argmax()]
            best_gain = gains.max()
            best_split = Condition(
                name, True, float(values[split_index] + values[split_index + 1]) / 2
            )
    return best_split


def _deduplicate_rules(
    candidates: Iterator[Rule], features: dict[str, np.ndarray]
) -> tuple[Sequence[Rule], Sequence[np.ndarray]]:
    """Return the shortest rule for each distinct split of the rows, and each rule's row mask."""
    rules, masks, seen_splits = [], [], set()
    for rule in sorted(candidates, key=len):
        mask = np.logical_and.reduce([condition.holds(features) for condition in rule])
        if (split_key := np.packbits(mask ^ mask[0]).tobytes()) not in seen_splits:
            seen_splits.add(split_key)
            rules.append(rule)
            masks.append(mask)
    return rules, masks


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
