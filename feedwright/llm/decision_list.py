"""Quality rules learned as an ordered list of readable threshold conditions.

Sequential covering: a rule is grown one condition at a time on two thirds of
the labelled documents, cut back on the other third, and kept if it is precise
there; what it covers is set aside and the next rule is learned on the rest. A
step needs only counts per statistic and threshold, which Spark aggregates, so
no labelled row leaves the executors. The outcome is a plain Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir

#: Quantiles of each statistic among good and bad documents; thresholds lie halfway between them.
THRESHOLDS = 64
MAX_RULES = 12
MAX_CONDITIONS = 3

#: Share of truly bad documents among those a rule catches, on documents it wasn't grown on.
MIN_PRECISION = 0.95
MIN_CAUGHT = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(and_, (c.column() for c in rule))


def first_match(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 0, or NULL: an ordered conditional expression."""
    if not rules:
        return F.lit(None).cast("int")
    out = F.when(matches(rules[0]), F.lit(0))
    for i, rule in enumerate(rules[1:], 1):
        out = out.when(matches(rule), F.lit(i))
    return out


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained about bad documents, weighted by how many stay covered."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _conditions(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[dict, dict[Condition, dict]]:
    """Documents by (pruning part, bad): all of ``rows``, and those that meet each possible condition."""
    cell = lambda name, t: F.size(F.filter(F.array(*map(F.lit, t)), lambda c: c < F.col(name)))
    stats = F.explode(F.array(*(F.struct(F.lit(n).alias("statistic"), cell(n, t).alias("cell")) for n, t in cuts.items())))
    counted = rows.select("held_out", "bad", stats.alias("s")).groupBy("held_out", "bad", "s.statistic", "s.cell").count().collect()
    keys = [(h, b) for h in (False, True) for b in (False, True)]
    total = {k: 0 for k in keys}
    above = {Condition(n, True, t): dict.fromkeys(keys, 0) for n, ts in cuts.items() for t in ts}
    first = next(iter(cuts))
    for r in counted:
        key = (r.held_out, r.bad)
        total[key] += r["count"] * (r.statistic == first)
        for t in cuts[r.statistic][: r.cell]:
            above[Condition(r.statistic, True, t)][key] += r["count"]
    below = {Condition(c.statistic, False, c.threshold): {k: total[k] - n[k] for k in keys} for c, n in above.items()}
    return total, above | below


def learn_rules(labelled: DataFrame, statistics: list[str], bad: str = "bad", key: str = "doc_id") -> list[Rule]:
    """Rules that catch the rows whose ``bad`` is true, from their ``statistics``.

    Rows with a NULL label are left out; a NULL statistic meets no condition.
    Rows with equal ``key`` fall in the same part. Without bad rows, or without
    good ones to tell them from, there are no rules.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.where(F.col(bad).isNotNull()).select(
        (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("held_out"), F.col(bad).cast("boolean").alias("bad"),
        *(F.col(s).cast("double").alias(s) for s in statistics),
    ).checkpoint()
    steps = F.array(*(F.lit(i / THRESHOLDS) for i in range(THRESHOLDS)))
    quantiles = rows.groupBy("bad").agg(*(F.percentile_approx(s, steps, 10_000).alias(s) for s in statistics)).collect()
    seen = {s: sorted({v for q in quantiles for v in q[s] or ()}) for s in statistics}
    cuts = {s: [(a + b) / 2 for a, b in zip(values, values[1:])] for s, values in seen.items() if len(values) > 1}
    rules: list[Rule] = []
    while cuts and len(quantiles) == 2 and len(rules) < MAX_RULES:
        grown: list[tuple[Condition, int, int]] = []
        covered = rows
        while len(grown) < MAX_CONDITIONS:
            total, counts = _conditions(covered, cuts)
            bad_now, good_now = total[False, True], total[False, False]
            if not bad_now or not good_now:
                break
            best = max(counts, key=lambda c: (_gain(counts[c][False, True], counts[c][False, False], bad_now, good_now), str(c)))
            if _gain(counts[best][False, True], counts[best][False, False], bad_now, good_now) <= 0:
                break
            grown.append((best, counts[best][True, True], counts[best][True, False]))
            covered = covered.where(best.column())
        if not grown:
            break
        worth = lambda k: (grown[k - 1][1] - grown[k - 1][2]) / max(1, grown[k - 1][1] + grown[k - 1][2])
        length = max(range(1, len(grown) + 1), key=lambda k: (worth(k), -k))
        caught, wrong = grown[length - 1][1:]
        if caught < MIN_CAUGHT or caught < MIN_PRECISION * (caught + wrong):
            break
        rules.append(tuple(c for c, *_ in grown[:length]))
        rows = rows.where(~matches(rules[-1]))
    return rules
