"""Decision lists of threshold rules: learned by sequential covering, applied as one ``CASE``.

The learner is incremental reduced-error pruning (Fürnkranz and Widmer, 1994). A rule is grown on
two thirds of the rows that no rule covers yet, cut back on the other third, and added if it holds
up. The rows that it covers are then set aside.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Features by name: arrays while learning, columns when the list is applied.
Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A feature is above a threshold, or at most that."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """The text of the first rule that holds; null if none does."""
    case = when(lit(False), lit(""))
    for rule in rules:
        case = case.when(rule.holds(features), str(rule))
    return case


@dataclass(frozen=True)
class _Rows:
    features: Mapping[str, np.ndarray]
    positive: np.ndarray
    weight: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> "_Rows":
        features = {name: values[chosen] for name, values in self.features.items()}
        return _Rows(features, self.positive[chosen], self.weight[chosen])

    def under(self, test: Rule | Condition) -> "_Rows":
        return self[test.holds(self.features)]

    @property
    def precision(self) -> float:
        return (
            np.average(self.positive, weights=self.weight) if len(self.weight) else 0.0
        )


def _readable_midpoint(low: float, high: float) -> float:
    """The number with the fewest digits near the middle of a gap."""
    middle = (low + high) / 2
    roundings = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(value for value in roundings if abs(value - middle) <= (high - low) / 4)


def _find_best_condition(rows: _Rows) -> Condition | None:
    """The condition with the most FOIL gain; among equals, the one across the clearest gap."""
    best, best_merit = None, (0.0, np.inf)
    for name, values in rows.features.items():
        levels, level_of = np.unique(values, return_inverse=True)
        if len(levels) < 2:
            continue
        clearance = np.diff(levels) / (levels[-1] - levels[0])
        weights = (rows.weight * rows.positive, rows.weight)
        by_level = np.array([np.bincount(level_of, weight) for weight in weights])
        at_most = by_level.cumsum(axis=1)[:, :-1]
        beyond = by_level[:, ::-1].cumsum(axis=1)[:, -2::-1]
        for above, (hits, covered) in ((True, beyond), (False, at_most)):
            lift = np.maximum(hits / covered / rows.precision, 1.0)
            gain = np.round(hits * np.log2(lift), 6)
            cut = np.lexsort((clearance, gain))[-1]
            if (gain[cut], clearance[cut]) > best_merit:
                best = Condition(
                    name, above, _readable_midpoint(levels[cut], levels[cut + 1])
                )
                best_merit = (gain[cut], clearance[cut])
    return best


def _grow_rule(rows: _Rows, max_conditions: int) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and 0 < rows.precision < 1:
        condition = _find_best_condition(rows)
        if condition is None:
            break
        conditions.append(condition)
        rows = rows.under(condition)
    return conditions


def _prune_rule(conditions: list[Condition], rows: _Rows, min_precision: float) -> Rule:
    """The shortest start of the conjunction that errs least on rows that it wasn't grown on.

    Errors are weighted so that rows are worth covering if ``min_precision`` of them are positive.
    """
    worth = (rows.positive - min_precision) * rows.weight
    starts = [Rule(tuple(conditions[: last + 1])) for last in range(len(conditions))]
    return max(starts, key=lambda rule: worth[rule.holds(rows.features)].sum())


def learn_rules(
    features: Mapping[str, np.ndarray],
    positive: np.ndarray,
    weight: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_rows: int = 2,
    max_conditions: int = 4,
    max_rules: int = 20,
) -> list[Rule]:
    """Ordered rules that pick out the positive rows, which should come in random order.

    Learning ends with the first rule that covers fewer than ``min_rows`` positive rows, or is right
    for less than ``min_precision`` of the weight that it covers, overall or among the pruning rows.
    Without rows of both kinds there are no rules.
    """
    rows = _Rows(features, positive, weight)
    rules = []
    while len(rules) < max_rules:
        rank_in_class = np.where(
            rows.positive, rows.positive.cumsum(), (~rows.positive).cumsum()
        )
        growing = rows[rank_in_class % 3 != 0]
        pruning = rows[rank_in_class % 3 == 0]
        conditions = _grow_rule(growing, max_conditions)
        if not conditions:
            break
        rule = _prune_rule(conditions, pruning, min_precision)
        covered = rows.under(rule)
        tested = pruning.under(rule)
        refuted = len(tested.weight) > 0 and tested.precision < min_precision
        if (
            refuted
            or covered.precision < min_precision
            or covered.positive.sum() < min_rows
        ):
            break
        rules.append(rule)
        rows = rows[~rule.holds(rows.features)]
    return rules
