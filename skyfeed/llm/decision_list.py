"""Decision lists learned by sequential covering.

A rule is a conjunction of threshold conditions on named statistics.  Rules are
learned one after another: a rule grows by the condition with the largest
information gain, is pruned on rows it was not grown on, and the rows it covers
are taken out.  The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """``name`` above (or else at or below) ``threshold``."""

    name: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.name]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.col(self.name)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    held = np.ones(n, bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, held: np.ndarray,
          max_conditions: int) -> Rule:
    rule: list[Condition] = []
    while len(rule) < max_conditions and not bad[held].all():
        p0, n0 = bad[held].sum(), (~bad[held]).sum()
        best, best_gain = None, 0.0
        for name, values in rows.items():
            order = np.argsort(values[held], kind="stable")
            v, b = values[held][order], bad[held][order]
            cuts = np.flatnonzero(v[1:] > v[:-1])
            if not len(cuts):
                continue
            below = np.cumsum(b)[cuts]
            for above in (False, True):
                p = p0 - below if above else below
                total = len(v) - cuts - 1 if above else cuts + 1
                gain = p * (np.log2(np.maximum(p, 1e-9) / total) - np.log2(p0 / (p0 + n0)))
                k = int(np.argmax(gain))
                if gain[k] > best_gain + 1e-9:
                    best_gain = float(gain[k])
                    best = Condition(name, above, float((v[cuts[k]] + v[cuts[k] + 1]) / 2))
        if best is None:
            break
        rule.append(best)
        held = held & best.holds(rows)
    return tuple(rule)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12,
                max_conditions: int = 4, least_precision: float = 0.8) -> list[Rule]:
    """Rules that find the ``bad`` rows.  Two rows of three grow a rule, the
    others prune and judge it; learning ends with the first rule that is right
    on fewer than ``least_precision`` of the rows it covers there."""
    n = len(bad)
    prune = np.arange(n) % 3 == 2
    left, rules = np.ones(n, bool), []

    def worth(rule: Rule) -> tuple[float, float]:
        held = _covers(rule, rows, n) & left & prune
        p, q = bad[held].sum(), (~bad[held]).sum()
        return (p - q) / max(1, p + q), float(p)

    while len(rules) < max_rules and (bad & left & ~prune).any():
        rule = _grow(rows, bad, left & ~prune, max_conditions)
        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        if worth(rule)[0] < 2 * least_precision - 1 or not worth(rule)[1]:
            break
        rules.append(rule)
        left &= ~_covers(rule, rows, n)
    return rules


def first_match(rules: list[Rule]) -> Column:
    """The number of the first rule that a row meets, from 1, or 0: one ordered
    conditional expression."""
    found = F.lit(0)
    for k in range(len(rules), 0, -1):
        held = F.lit(True)
        for condition in rules[k - 1]:
            held = held & condition.column()
        found = F.when(held, F.lit(k)).otherwise(found)
    return found
