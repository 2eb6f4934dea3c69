"""Rule ensembles (Friedman and Popescu, 2008): tree paths as rules, weighted by a lasso.

Shallow boosted trees generate candidate rules. L1-regularized logistic regression then selects a
small subset, so the model is interpretable and runs as a single native Spark expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

_SPLITS_PER_FEATURE = 255
_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3
_LASSO_SWEEPS = 200
_LASSO_TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        """Evaluate the condition on feature arrays or on a struct column of features."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of label 1: an intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct column of features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit to 0/1 labels. If either class is missing, return just the smoothed prior log odds."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    candidates = _generate_candidate_rules(
        features, labels, prior, n_trees, max_depth, np.random.default_rng(seed)
    )
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(set(candidates), key=lambda rule: (len(rule), rule)):
        rules_by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())
    columns = [
        np.ones(len(labels), bool),
        *(_evaluate_rule(rule, features) for rule in rules),
    ]
    intercept, *weights = _fit_lasso_logistic(
        np.array(columns), labels, l1_penalty
    ).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def _evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _generate_candidate_rules(
    features: Features,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield the path to every node of gradient-boosted trees, each fit on half of the features."""
    thresholds = {
        name: _find_split_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residual = labels - probs
        hessian = probs * (1 - probs)
        sampled_features = rng.permutation(sorted(features))[
            : (len(features) + 1) // 2
        ].tolist()
        stack = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            node_residual, node_hessian = residual[rows], hessian[rows]
            split_features = sampled_features if len(path) < max_depth else []
            splits = (
                (*_find_best_split(bins[name][rows], node_residual, node_hessian), name)
                for name in split_features
            )
            gain, split_bin, name = max(splits, default=(0.0, 0, ""))
            if gain <= 0:
                log_odds[rows] += (
                    _LEARNING_RATE * node_residual.sum() / (node_hessian.sum() + 1)
                )
                continue
            for above in (False, True):
                inherited = (
                    cond for cond in path if (cond.feature, cond.above) != (name, above)
                )
                child_path = tuple(
                    sorted(
                        [
                            *inherited,
                            Condition(name, above, float(thresholds[name][split_bin])),
                        ]
                    )
                )
                stack.append(
                    (child_path, rows[(bins[name][rows] > split_bin) == above])
                )
                yield child_path


def _find_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, at evenly spaced ranks and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    by_rank = midpoints[:: len(midpoints) // _SPLITS_PER_FEATURE + 1]
    return np.union1d(
        by_rank, midpoints[np.argsort(np.diff(distinct))[-_SPLITS_PER_FEATURE:]]
    )


def _find_best_split(
    bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> tuple[float, int]:
    """Return the best split's second-order gain and bin index, taking the middle one of any ties."""
    cum_count, cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, weights)) for weights in (None, residual, hessian)
    )
    gain = (
        cum_residual**2 / (cum_hessian + 1)
        + (cum_residual[-1] - cum_residual) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
        - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
    )
    gain[np.minimum(cum_count, cum_count[-1] - cum_count) < _MIN_LEAF_ROWS] = 0
    best_bins = np.flatnonzero(gain == gain.max())
    return float(gain.max()), int(best_bins[len(best_bins) // 2])


def _fit_lasso_logistic(
    columns: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit weights for boolean ``columns`` by coordinate descent. The first is not penalized."""
    # Collapse rows with identical rule values and labels into one row weighted by its count.
    patterns = np.packbits(np.vstack([columns, labels == 1]), axis=0)
    _, unique_idx, counts = np.unique(
        patterns, axis=1, return_index=True, return_counts=True
    )
    sample_weight = counts / len(labels)
    labels = labels[unique_idx]
    covered_rows = [np.flatnonzero(column[unique_idx]) for column in columns]
    weights = np.zeros(len(columns))
    log_odds = np.zeros(len(labels))
    for _ in range(_LASSO_SWEEPS):
        prev_weights = weights.copy()
        for j, rows in enumerate(covered_rows):
            probs = _sigmoid(log_odds[rows])
            hessian = sample_weight[rows] @ (probs * (1 - probs)) + 1e-9
            unpenalized = (
                weights[j] + sample_weight[rows] @ (labels[rows] - probs) / hessian
            )
            penalized = np.sign(unpenalized) * max(
                abs(unpenalized) - (l1_penalty / hessian if j else 0), 0
            )
            # Clip the step: far from the optimum, a full Newton step on logistic loss overshoots.
            step = min(max(penalized - weights[j], -1), 1)
            weights[j] += step
            log_odds[rows] += step
        if np.abs(weights - prev_weights).max() < _LASSO_TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
