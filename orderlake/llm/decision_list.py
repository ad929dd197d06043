"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the examples not covered by earlier rules, by greedily adding
the condition with the highest information gain until it covers no good example. It is then pruned
on the held-out third, and accepted only if it reaches the minimum precision there.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_CONDITIONS = 4
_MIN_PRECISION = 0.6


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, statistics: Mapping[str, T]) -> T:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a document. ``str()`` gives its Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds[T: (Column, np.ndarray)](self, statistics: Mapping[str, T]) -> T:
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` that returns the text of the first matching rule, or null."""
    if not rules:
        return F.lit(None).cast("string")
    case_expr = F.when(rules[0].holds(statistics), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(statistics: Mapping[str, np.ndarray], is_bad: np.ndarray) -> list[Rule]:
    """Learn rules that cover the bad examples. The input must already be shuffled.

    Ties between conditions go to the first statistic, then to the first threshold.
    """

    def select_examples(
        indices: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        return {name: values[indices] for name, values in statistics.items()}, is_bad[
            indices
        ]

    rules = []
    uncovered = np.argsort(is_bad, kind="stable")
    while is_bad[uncovered].any():
        is_holdout = np.arange(len(uncovered)) % 3 == 2
        conditions = _grow_rule(*select_examples(uncovered[~is_holdout]))
        rule = _prune_rule(conditions, *select_examples(uncovered[is_holdout]))
        if rule is None:
            break
        rules.append(rule)
        uncovered = uncovered[~rule.holds(select_examples(uncovered)[0])]
    return rules


def _grow_rule(
    statistics: dict[str, np.ndarray], is_bad: np.ndarray
) -> list[Condition]:
    conditions: list[Condition] = []
    while is_bad.any() and not is_bad.all() and len(conditions) < _MAX_CONDITIONS:
        candidates = [
            scored
            for name, values in statistics.items()
            for scored in _candidate_conditions(name, values, is_bad)
        ]
        gain, condition = max(
            candidates, key=lambda scored: scored[0], default=(0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(statistics)
        statistics, is_bad = {n: v[covered] for n, v in statistics.items()}, is_bad[
            covered
        ]
    return conditions


def _candidate_conditions(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best condition in each direction for one statistic, with its FOIL gain."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    bad_above = is_bad.sum() - bad_below
    total_above = len(values) - total_below
    counts_by_direction = {
        True: (bad_above, total_above),
        False: (bad_below, total_below),
    }
    candidates = []
    for above, (n_bad, n_covered) in counts_by_direction.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        best = gains.argmax()
        candidates.append(
            (
                gains[best],
                Condition(
                    name, above, _round_midpoint(*unique_values[best : best + 2])
                ),
            )
        )
    return candidates


def _round_midpoint(low: float, high: float) -> float:
    """Round an interval's midpoint to few significant digits to keep rules readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 8)


def _prune_rule(
    conditions: list[Condition], statistics: dict[str, np.ndarray], is_bad: np.ndarray
) -> Rule | None:
    """Return the shortest prefix of the conditions that maximizes true minus false positives.

    Only prefixes that reach the minimum precision qualify. Returns None if there are none.
    """
    best_rule, best_gain = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        covered_labels = is_bad[rule.holds(statistics)]
        gain = 2 * covered_labels.sum() - len(covered_labels)
        if gain > best_gain and covered_labels.mean() >= _MIN_PRECISION:
            best_rule, best_gain = rule, gain
    return best_rule
