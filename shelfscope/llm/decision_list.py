"""Decision lists learned by sequential covering, with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_MIN_COVERED = 2


class Condition(NamedTuple):
    """A threshold predicate: `statistic > threshold` or `statistic <= threshold`."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a NumPy structured array."""
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first matching rule rejects a row; unmatched rows pass."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Column) -> Column:
        """Build a `CASE` expression that returns the first matching rule as text, or null."""
        case = when(lit(False), "")
        for rule in self.rules:
            case = case.when(_covers(rule, statistics), " AND ".join(map(str, rule)))
        return case


def learn_decision_list(statistics: np.ndarray, is_bad: np.ndarray) -> DecisionList:
    """Learn rules that reject the records flagged by `is_bad`. Records must be in random order.

    Each rule is grown on two thirds of the uncovered records and pruned on the remaining third.
    Learning stops at the first rule that would reject more good records than bad ones.
    """
    rules = []
    while is_bad.sum() >= _MIN_COVERED:
        is_holdout = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        rule = _grow_rule(statistics[~is_holdout], is_bad[~is_holdout])
        if not rule:
            break
        rule = _prune_rule(rule, statistics[is_holdout], is_bad[is_holdout])
        covered = _covers(rule, statistics)
        if is_bad[covered].sum() < _MIN_COVERED or is_bad[covered].mean() <= 0.5:
            break
        if (~is_bad[covered & is_holdout]).sum() > is_bad[covered & is_holdout].sum():
            break
        rules.append(rule)
        statistics = statistics[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _covers(
    rule: Sequence[Condition], statistics: Column | np.ndarray
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _grow_rule(statistics: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until no good record is covered."""
    rule = []
    while not is_bad.all():
        splits = [
            split
            for name in statistics.dtype.names
            for split in _find_best_splits(statistics, name, is_bad)
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(statistics)
        statistics, is_bad = statistics[covered], is_bad[covered]
    return tuple(rule)


def _find_best_splits(
    statistics: np.ndarray, name: str, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (gain, relative margin, condition) for a statistic's best split in each direction."""
    values, value_idx = np.unique(statistics[name], return_inverse=True)
    if len(values) < 2:
        return []
    total_below, bad_below = (
        np.bincount(value_idx, w).cumsum()[:-1] for w in (None, is_bad)
    )
    total_above = len(is_bad) - total_below
    bad_above = is_bad.sum() - bad_below
    splits = []
    for is_above, n_total, n_bad in (False, total_below, bad_below), (
        True,
        total_above,
        bad_above,
    ):
        gains = n_bad * np.log2(n_bad.clip(1) / n_total / is_bad.mean())
        low, high = values[gains.argmax() :][:2].tolist()
        margin = (high - low) / (abs(high) + abs(low))
        splits.append(
            (gains.max(), margin, Condition(name, is_above, (low + high) / 2))
        )
    return splits


def _prune_rule(rule: Rule, statistics: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix that minimises errors on the holdout records."""
    if not is_bad.any():
        return rule
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return min(
        prefixes, key=lambda prefix: (_covers(prefix, statistics) != is_bad).sum()
    )
