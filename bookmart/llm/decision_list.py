"""Decision lists by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples not covered by earlier rules, by greedily adding
the threshold condition with the highest FOIL gain. It is then pruned on the held-out third.

When scoring a condition, negative examples are shifted toward its positive side by a margin in
standard deviations. This favours features that separate the classes widely, which reduces false
positives on unseen data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

type Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold!r}"

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.is_above


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules as SQL predicates, which can be read, edited and stored as plain text."""

    rules: Sequence[str] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule, or null if none match."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(expr(rule), lit(rule))
        return case_expr


def learn_decision_list(
    features: Features,
    is_positive: np.ndarray,
    *,
    margin: float = 3.0,
    min_precision: float = 0.9,
    min_covered: int = 2,
    max_rules: int = 20,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that match the positive examples, with a `margin` in standard deviations.

    Training stops at the first rule that covers fewer than `min_covered` new positives or falls
    below `min_precision`. Single-class input produces no rules.
    """
    rules = []
    is_uncovered = np.ones(len(is_positive), bool)
    while len(rules) < max_rules:
        is_held_out = np.zeros(len(is_positive), bool)
        for class_mask in (is_positive, ~is_positive):
            is_held_out[np.flatnonzero(is_uncovered & class_mask)[2::3]] = True
        unpruned_rule = _grow_rule(
            features, is_positive, is_uncovered & ~is_held_out, margin, max_conditions
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, features, is_positive, is_held_out)
        is_covered = is_uncovered & _coverage_mask(rule, features)
        true_positives = np.count_nonzero(is_covered & is_positive)
        if true_positives < max(
            min_covered, min_precision * np.count_nonzero(is_covered)
        ):
            break
        rules.append(" AND ".join(map(str, rule)))
        is_uncovered &= ~is_covered
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Features,
    is_positive: np.ndarray,
    is_covered: np.ndarray,
    margin: float,
    max_conditions: int,
) -> list[Condition]:
    rule = []
    while (
        len(rule) < max_conditions
        and 0 < is_positive[is_covered].sum() < is_covered.sum()
    ):
        candidates = [
            _find_best_condition(
                name, is_above, values[is_covered], is_positive[is_covered], margin
            )
            for name, values in features.items()
            for is_above in (True, False)
        ]
        gain, _, condition = max(filter(None, candidates), default=(0, 0, None))
        if gain <= 0:
            break
        rule.append(condition)
        is_covered = is_covered & condition.holds(features)
    return rule


def _find_best_condition(
    feature: str,
    is_above: bool,
    values: np.ndarray,
    is_positive: np.ndarray,
    margin: float,
) -> tuple[float, float, Condition] | None:
    """Return (FOIL gain, relative gap width, condition) for the best split, or None if none exists."""
    shift = values[~is_positive].std() * (margin if is_above else -margin)
    unique_values, value_indices = np.unique(
        np.where(is_positive, values, values + shift), return_inverse=True
    )
    if len(unique_values) == 1:
        return None
    num_covered, true_positives = (
        np.cumsum(np.bincount(value_indices, weights))[:-1]
        for weights in (None, is_positive)
    )
    if is_above:
        num_covered = len(values) - num_covered
        true_positives = is_positive.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / is_positive.mean()
    )
    best_index = gains.argmax()
    low, high = unique_values[best_index : best_index + 2].tolist()
    relative_gap = (high - low) / (abs(high) + abs(low))
    return (
        gains[best_index],
        relative_gap,
        Condition(feature, is_above, _round_threshold(low, high)),
    )


def _round_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that stay in the interval's middle half."""
    midpoint = (low + high) / 2
    rounded_values = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    candidates = (
        value for value in rounded_values if abs(value - midpoint) <= (high - low) / 4
    )
    return next((value for value in candidates if value < high), low)


def _prune_rule(
    rule: list[Condition],
    features: Features,
    is_positive: np.ndarray,
    is_held_out: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of the rule that maximizes accuracy on the held-out examples."""

    def score_prefix(prefix: list[Condition]) -> int:
        covered_labels = is_positive[is_held_out & _coverage_mask(prefix, features)]
        return covered_labels.sum() - (~covered_labels).sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def _coverage_mask(rule: Sequence[Condition], features: Features) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(features) for condition in rule])
