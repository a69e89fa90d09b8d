"""Decision lists learned by sequential covering with reduced-error pruning.

The method is that of Fürnkranz and Widmer (ICML 1994) and Cohen (ICML 1995). A rule is grown on two
thirds of the uncovered examples, one threshold at a time, and pruned to its best prefix on the
held-out third. The examples it covers are then removed, and the next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """The predicate ``statistic > value`` if ``above`` is true, else ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, statistics):
        """Evaluate the predicate on a mapping of either Spark columns or NumPy arrays."""
        values = statistics[self.statistic]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, statistics):
        """Evaluate the rule on a mapping of either Spark columns or NumPy arrays."""
        return reduce(
            and_, (threshold.holds(statistics) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    expression = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        expression = expression.when(rule.holds(statistics), str(rule))
    return expression


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that predict the positive class of the boolean ``labels``.

    Learning stops at the first rule that, on the remaining examples, covers fewer than
    ``min_support`` positives or has a precision below ``min_precision``. Returns no rules if all
    examples belong to one class.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while (remaining & labels).any():
        held_out = np.zeros(len(labels), bool)
        for class_mask in (remaining & labels, remaining & ~labels):
            held_out[np.flatnonzero(class_mask)[2::3]] = True
        thresholds = _grow_rule(examples, labels, remaining & ~held_out)
        if not thresholds:
            break
        rule = _prune_rule(thresholds, examples, labels, held_out, remaining)
        covered = rule.holds(examples) & remaining
        if (
            labels[covered].sum() < min_support
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the best threshold until no negatives are covered or no split has any gain."""
    thresholds = []
    while not labels[covered].all():
        candidates = (
            _find_best_split(name, above, values[covered], labels[covered])
            for name, values in examples.items()
            for above in (True, False)
        )
        gain, _, threshold = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(examples)
    return thresholds


def _find_best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Threshold | None]:
    """Return ``(gain, relative margin, threshold)`` for the split with the highest FOIL gain."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0, 0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    best = splits[gains.argmax()]
    low, high = sorted(values[best : best + 2])
    midpoint = min((low + high) / 2, np.nextafter(high, low))
    return (
        gains.max(),
        (high - low) / np.ptp(values),
        Threshold(name, above, float(midpoint)),
    )


def _prune_rule(
    thresholds: list[Threshold],
    examples: Examples,
    labels: np.ndarray,
    held_out: np.ndarray,
    remaining: np.ndarray,
) -> Rule:
    """Return the rule prefix with the lowest held-out error.

    Ties are broken by the error on all remaining examples, then by the shortest prefix.
    """

    def score_rule(rule: Rule) -> list[int]:
        scores = np.where(labels, 1, -1) * rule.holds(examples)
        return [scores[held_out].sum(), scores[remaining].sum()]

    return max(
        (Rule(tuple(thresholds[: n + 1])) for n in range(len(thresholds))),
        key=score_rule,
    )
