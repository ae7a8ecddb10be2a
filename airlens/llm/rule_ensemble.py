"""A sparse rule ensemble classifier (RuleFit; Friedman and Popescu, 2008).

Candidate rules come from shallow gradient-boosted trees: the path to each node is a conjunction of
threshold conditions. L1-regularised (lasso) logistic regression then selects a subset of them. The
resulting model is interpretable and runs as a native Spark expression.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 25
_COORDINATE_DESCENT_SWEEPS = 30


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of feature names to arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the positive class probability as an expression over a struct of features."""
        terms = [lit(self.intercept)] + [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    n_trees: int = 60,
    depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. ``penalty`` is the L1 strength relative to the mean loss.

    If either class is missing, return an intercept-only model that predicts the smoothed positive
    rate, which is 0.5 for empty input.
    """
    n_positive = int(labels.sum())
    prior = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return RuleEnsemble(prior, {})
    candidates = _generate_candidate_rules(
        features, labels, prior, n_trees, depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that match the same rows, keeping the shortest. The empty rule is the
    # intercept.
    rules_by_mask = {np.ones(len(labels), bool).tobytes(): ()}
    for rule in sorted(candidates, key=len):
        rules_by_mask.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    design_matrix = np.column_stack(
        [np.frombuffer(mask, bool) for mask in rules_by_mask]
    )
    weights = dict(
        zip(
            rules_by_mask.values(),
            _fit_lasso_logistic(design_matrix, labels, penalty).tolist(),
        )
    )
    intercept = weights.pop(())
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weights.items() if weight}
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield each node's path from gradient-boosted trees, sampling half the features per split."""
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        stack = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            names = (
                rng.permutation(list(features))[::2].tolist()
                if len(path) < max_depth
                else []
            )
            sampled_features = {name: features[name][rows] for name in names}
            split = _find_best_split(sampled_features, residuals[rows], hessians[rows])
            if split is None:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                log_odds[rows] += _LEARNING_RATE * leaf_value
                continue
            for condition in (split, split._replace(above=False)):
                yield (*path, condition)
                stack.append(
                    ((*path, condition), rows[condition.holds(sampled_features)])
                )


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the midpoint split with the highest gain, or None if no split reduces the loss."""
    grad_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_split = None
    best_gain = grad_sum**2 / (hess_sum + 1) + 1e-6
    n_left = np.arange(1, len(residuals))
    meets_min_leaf_size = np.minimum(n_left, len(residuals) - n_left) >= _MIN_LEAF_ROWS
    for name, values in features.items():
        order = np.argsort(values)
        values = values[order]
        grad_left = residuals[order].cumsum()[:-1]
        hess_left = hessians[order].cumsum()[:-1]
        gain = grad_left**2 / (hess_left + 1) + (grad_sum - grad_left) ** 2 / (
            hess_sum - hess_left + 1
        )
        gain *= meets_min_leaf_size & (values[1:] > values[:-1])
        if gain.max(initial=0) > best_gain:
            idx = gain.argmax()
            best_split = Condition(name, True, float(values[idx : idx + 2].mean()))
            best_gain = gain[idx]
    return best_split


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit lasso logistic regression on boolean columns, leaving the first (intercept) unpenalised.

    Uses proximal Newton steps, each solved by coordinate descent.
    """
    _, unique_idx, inverse_idx = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    unique_rows = design_matrix[unique_idx].astype(float)
    row_freq = np.bincount(inverse_idx) / len(labels)
    positive_freq = np.bincount(inverse_idx, labels) / len(labels)
    penalties = np.append(0.0, np.full(design_matrix.shape[1] - 1, penalty))

    def loss(weights: np.ndarray) -> float:
        log_odds = unique_rows @ weights
        return (
            row_freq @ np.logaddexp(0, log_odds)
            - positive_freq @ log_odds
            + penalties @ abs(weights)
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(unique_rows @ weights)
        neg_gradient = unique_rows.T @ (positive_freq - row_freq * probs)
        active = np.flatnonzero((weights != 0) | (abs(neg_gradient) >= penalties))
        active_cols = unique_rows[:, active]
        hessian = (
            active_cols.T * (row_freq * np.maximum(probs * (1 - probs), 1e-6))
        ) @ active_cols
        new_weights = weights.copy()
        new_weights[active] = _run_coordinate_descent(
            weights[active], neg_gradient[active], hessian, penalties[active]
        )
        while loss(new_weights) > loss(weights) + 1e-12:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
    return weights


def _run_coordinate_descent(
    weights: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by soft-thresholding one weight at a time."""
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for j, hessian_jj in enumerate(hessian.diagonal()):
            rho = neg_gradient[j] + hessian_jj * weights[j]
            new_weight = (
                max(rho - penalties[j], 0.0) + min(rho + penalties[j], 0.0)
            ) / hessian_jj
            if new_weight != weights[j]:
                neg_gradient -= (new_weight - weights[j]) * hessian[j]
                weights[j] = new_weight
    return weights
