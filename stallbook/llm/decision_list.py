"""Decision lists: ordered, human-readable threshold rules learned by sequential covering.

As in Cohen's IREP* ("Fast Effective Rule Induction", 1995), each rule is grown using FOIL's information
gain on two thirds of the examples not covered by earlier rules, then pruned on the remaining third.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MAX_CONDITIONS = 4


class Example(NamedTuple):
    features: Mapping[str, float]
    rejected: bool


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `feature > threshold` if `above` is set, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, float] | Mapping[str, Column]
    ) -> bool | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects examples matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: Mapping[str, float] | Mapping[str, Column]
    ) -> bool | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def record(self, examples: Sequence[Example]) -> tuple[int, int]:
        """Return the rule's true positive and false positive counts on `examples`."""
        covered_labels = [
            example.rejected for example in examples if self.holds(example.features)
        ]
        return sum(covered_labels), len(covered_labels) - sum(covered_labels)

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none match."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(examples: Sequence[Example], min_precision: float = 0.8) -> list[Rule]:
    """Learn rules sequentially, each from the examples that earlier rules do not cover.

    Stops at the first rule whose Laplace-smoothed precision is below `min_precision`. The smoothing
    also prevents a few noisy labels from producing a rule.
    """
    rules = []
    while True:
        sorted_examples = sorted(examples, key=lambda example: example.rejected)
        conditions = _grow_rule(
            [example for i, example in enumerate(sorted_examples) if i % 3 != 2]
        )
        if not conditions:
            return rules
        rule = _prune_rule(conditions, sorted_examples[2::3])
        true_positives, false_positives = rule.record(examples)
        if (true_positives + 1) / (
            true_positives + false_positives + 2
        ) < min_precision:
            return rules
        rules.append(rule)
        examples = [example for example in examples if not rule.holds(example.features)]


def _grow_rule(examples: Sequence[Example]) -> tuple[Condition, ...]:
    conditions = []
    while (
        len(conditions) < MAX_CONDITIONS
        and len({example.rejected for example in examples}) == 2
    ):
        splits = (
            split
            for feature in examples[0].features
            for split in _candidate_splits(examples, feature)
        )
        score, condition = max(
            splits, key=lambda split: split[0], default=((0, 0), None)
        )
        if score[0] <= 0:
            break
        conditions.append(condition)
        examples = [
            example for example in examples if condition.holds(example.features)
        ]
    return tuple(conditions)


def _candidate_splits(
    examples: Sequence[Example], feature: str
) -> Iterator[tuple[tuple[float, float], Condition]]:
    """Yield splits between adjacent values, scored by FOIL gain with the normalized margin as a tiebreaker."""
    values = sorted(
        (example.features[feature], example.rejected) for example in examples
    )
    n_total = len(values)
    n_rejected = sum(label for _, label in values)
    n_rejected_below = 0
    for n_below, ((low, label), (high, _)) in enumerate(pairwise(values), start=1):
        n_rejected_below += label
        if low == high:
            continue
        margin = (high - low) / (values[-1][0] - values[0][0])
        sides = (False, n_rejected_below, n_below), (
            True,
            n_rejected - n_rejected_below,
            n_total - n_below,
        )
        for above, true_positives, n_covered in sides:
            if true_positives * n_total > n_rejected * n_covered:
                gain = true_positives * math.log2(
                    true_positives * n_total / (n_rejected * n_covered)
                )
                yield (gain, margin), Condition(feature, above, (low + high) / 2)


def _prune_rule(conditions: tuple[Condition, ...], held_out: Sequence[Example]) -> Rule:
    """Keep the shortest prefix of `conditions` with the best held-out score.

    Pruning is skipped if `held_out` has no rejected examples.
    """

    def score_rule(rule: Rule) -> float:
        true_positives, false_positives = rule.record(held_out)
        return (true_positives - false_positives) / (
            true_positives + false_positives + 2
        )

    if not any(example.rejected for example in held_out):
        return Rule(conditions)
    return max(
        (Rule(conditions[: n + 1]) for n in range(len(conditions))), key=score_rule
    )
