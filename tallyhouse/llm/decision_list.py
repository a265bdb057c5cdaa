"""Decision lists: ordered rules of a few threshold conditions each, learned by sequential covering."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``over`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    over: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (statistics[self.statistic] > self.threshold) == self.over

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.over else '<='} {self.threshold}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules that flag rows. The first matching rule is reported as the reason."""

    rules: tuple[tuple[Condition, ...], ...]

    def first_rule(self, statistics: Column) -> Column:
        """Build a ``CASE`` over a statistics struct that returns the first matching rule as a string, or null."""
        case = None
        for rule in self.rules:
            matches = lit(True)
            for name, over, threshold in rule:
                matches &= (
                    statistics[name] > threshold
                    if over
                    else statistics[name] <= threshold
                )
            case = (F if case is None else case).when(
                matches, " AND ".join(map(str, rule))
            )
        return lit(None).cast("string") if case is None else case


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _find_best_condition(
    statistics: Statistics, targets: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on the covered examples, or None if no gain is positive."""
    labels = targets[covered]
    best, best_gain = None, 1e-9
    for name, values in statistics.items():
        distinct, inverse = np.unique(values[covered], return_inverse=True)
        positives = np.bincount(inverse, labels).cumsum()[:-1]
        totals = np.bincount(inverse).cumsum()[:-1]
        for over, n_positive, n_covered in (
            (False, positives, totals),
            (True, labels.sum() - positives, len(labels) - totals),
        ):
            gains = n_positive * np.log(
                np.maximum(n_positive, 1) / n_covered / labels.mean()
            )
            if gains.max(initial=0) > best_gain:
                split = gains.argmax()
                best = Condition(
                    name, over, _round_between(*distinct[split : split + 2])
                )
                best_gain = gains[split]
    return best


def _grow_rule(
    statistics: Statistics,
    targets: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    rule = []
    while len(rule) < max_conditions and (
        condition := _find_best_condition(statistics, targets, covered)
    ):
        rule.append(condition)
        covered = covered & condition.holds(statistics)
    return rule


def learn_decision_list(
    examples: Sequence[Mapping[str, float]],
    is_target: Sequence[bool],
    max_rules: int = 20,
    max_conditions: int = 4,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that flag the positive examples. Each example maps statistic names to values.

    Each rule is grown on two thirds of the uncovered examples, then pruned to the prefix that scores
    best on the held-out third. It is accepted if its held-out precision exceeds 50% and it covers at
    least ``min_support`` positives. Learning stops once all three folds reject a rule in succession.
    """
    statistics = {
        name: np.array([example[name] for example in examples])
        for name in next(iter(examples), ())
    }
    targets = np.array(is_target, bool)
    rules = []
    remaining = np.ones(len(targets), bool)
    rejections = 0
    while (
        len(rules) < max_rules
        and rejections < 3
        and (targets & remaining).sum() >= max(min_support, 2)
    ):
        rank_in_class = np.where(
            targets, np.cumsum(targets & remaining), np.cumsum(~targets & remaining)
        )
        holdout = remaining & (rank_in_class % 3 == rejections)
        candidate = _grow_rule(
            statistics, targets, remaining & ~holdout, max_conditions
        )
        coverage = np.logical_and.accumulate(
            [condition.holds(statistics) for condition in candidate]
        )
        margins = [
            2 * (covered & holdout & targets).sum() - (covered & holdout).sum()
            for covered in coverage
        ]
        best_idx = int(np.argmax(margins)) if candidate else None
        if (
            best_idx is None
            or margins[best_idx] <= 0
            or (coverage[best_idx] & remaining & targets).sum() < min_support
        ):
            rejections += 1
            continue
        tightest_bounds = {
            condition[:2]: condition for condition in candidate[: best_idx + 1]
        }
        rules.append(tuple(tightest_bounds.values()))
        remaining = remaining & ~coverage[best_idx]
        rejections = 0
    return DecisionList(tuple(rules))
