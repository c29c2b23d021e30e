"""Blocked per-key ordering against a brute-force sort, with tiny blocks to cross boundaries."""

from __future__ import annotations

import datetime as dt
import random

from feedwright.operators.ordered import row_number_by_date, runs_by_date


def invented_rows():
    rng = random.Random(9)
    rows = []
    ident = 0
    for key, count in (("hot", 400), ("a", 5), ("b", 1)):
        for _ in range(count):
            ident += 1
            day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(6))
            rows.append((key, day, ident * 3, rng.choice(["USA", "CAN", "CAN"])))
    return rows


def test_row_numbers_match_sort(spark):
    rows = invented_rows()
    df = spark.createDataFrame(rows, "k string, d date, i long, c string")
    got = {r.i: r.rn for r in row_number_by_date(df, "k", "d", "i", descending=True, block_size=4).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]), reverse=True)
        want.update({r[2]: n + 1 for n, r in enumerate(ordered)})
    assert got == want


def test_runs_match_sequential_scan(spark):
    rows = invented_rows()
    df = spark.createDataFrame(rows, "k string, d date, i long, c string")
    got = {r.i: r.run_no for r in runs_by_date(df, "k", "d", "i", "c", block_size=4).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        run, last = 0, None
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            run += r[3] != last
            last = r[3]
            want[r[2]] = run
    assert got == want
