"""Ordered threshold rules, learned by sequential covering and applied as one conditional expression.

Each rule is grown by FOIL's information gain on two thirds of the examples not covered by earlier rules, and
pruned on the other third (Fürnkranz and Widmer, "Incremental reduced error pruning", ICML 1994).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if no rule matches."""
        cases = when(lit(False), "")
        for rule in self.rules:
            cases = cases.when(rule.holds(features), str(rule))
        return cases


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn rules that cover the positive examples in ``labels``. The examples should be shuffled.

    Learning stops at the first pruned rule that covers fewer than ``min_support`` positives, or whose precision is
    below ``min_precision`` on either all remaining examples or the held-out set.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while (labels & remaining).any():
        held_out = np.zeros_like(remaining)
        for class_mask in (remaining & labels, remaining & ~labels):
            held_out[np.flatnonzero(class_mask)[2::3]] = True
        conditions = _grow(features, labels, remaining & ~held_out)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, held_out)
        covered = remaining & rule.holds(features)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & held_out)
        )
        if not meets_precision or labels[covered].sum() < min_support:
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _grow(
    features: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions: list[Condition] = []
    while not labels[covered].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_thresholds(
                name, values[covered], labels[covered]
            )
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_thresholds(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (gain, normalized gap around the threshold, condition)."""
    distinct, value_indices = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    cum_pos = np.cumsum(np.bincount(value_indices, labels))[:-1]
    cum_total = np.cumsum(np.bincount(value_indices))[:-1]
    candidates = []
    for above, (n_pos, n_total) in (
        (False, (cum_pos, cum_total)),
        (True, (labels.sum() - cum_pos, len(labels) - cum_total)),
    ):
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_total / labels.mean())
        low, high = distinct[gains.argmax() :][:2]
        candidates.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(name, above, float(low + high) / 2),
            )
        )
    return candidates


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Return a rule from the shortest prefix of ``conditions`` with the fewest errors on the ``held_out`` examples."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[held_out & rule.holds(features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    best = max(
        (Rule(tuple(conditions[: last + 1])) for last in range(len(conditions))),
        key=score_rule,
    )
    # Keep only the last condition per feature and direction, since it is always the strictest.
    return Rule(
        tuple(
            {
                (condition.feature, condition.above): condition
                for condition in best.conditions
            }.values()
        )
    )
