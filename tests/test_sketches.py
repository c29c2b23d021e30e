"""Approximate aggregates against brute-force counts on skewed invented data."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from feedwright.operators import sketches


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    ids = ["hot"] * 3000 + ["warm"] * 120 + ["cool"] * 60 + [f"c{rng.randrange(20000)}" for _ in range(6820)] + [None] * 50
    rng.shuffle(ids)
    df = spark.createDataFrame([(x,) for x in ids], "customer_id string").repartition(6)
    total = len(ids)
    exact = Counter(x for x in ids if x is not None)
    got = {r.customer_id: r.est_lines for r in sketches.heavy_hitters(df, "customer_id", share=0.01, counters=200).collect()}
    for item, n in exact.items():
        if n >= 0.01 * total:
            assert item in got
        if n < 0.005 * total:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= total / 201 + 1e-9


def test_quantiles_rank_within_one_percent(spark):
    rng = random.Random(5)
    ages = [rng.randrange(-2, 99) for _ in range(5000)]
    df = spark.createDataFrame([("t", a) for a in ages] + [("t", None)], "country_table string, age int")
    row = sketches.approx_age_quantiles(df).collect()[0]
    ordered = sorted(ages)
    assert row.n == 5000
    for q, value in ((0.5, row.p50_age), (0.9, row.p90_age)):
        target = math.ceil(q * len(ordered))
        lo = ordered.index(value) + 1
        hi = len(ordered) - ordered[::-1].index(value)
        assert lo - 50 <= target <= hi + 50


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(0, 20000).select(F.lit("t").alias("country_table"), (F.col("id") % 7919).cast("string").alias("customer_id"))
    est = sketches.approx_distinct_customers(df).collect()[0].approx_customers
    assert abs(est - 7919) <= 0.05 * 7919
