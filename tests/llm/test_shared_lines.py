"""Shared lines against a plain version, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from feedwright.llm.shared_lines import drop_shared_lines

SPACE, UPPER = " \t\n\r\x0b\x0c", {c: c + 32 for c in range(65, 91)}


def plain_cut(rows):
    key = lambda line: line.strip(SPACE).translate(UPPER)
    place = lambda i: (i is None, i or 0)
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(place(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == place(i)]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


@pytest.mark.parametrize("filter_bits", [1 << 12, 1 << 27])
def test_shared_lines_equal_plain_version(spark, filter_bits):
    chance = random.Random(4)
    lines = [f"{chance.choice(['Line', ' line', 'LINE '])} number {chance.randint(0, 400)}é\t" for _ in range(900)]
    lines += ["short", "", "ÉCOLE buissonnière", "école buissonnière", "a licence line"] * 40
    rows = [(i, "\n".join(chance.choices(lines, k=chance.randint(1, 12)))) for i in range(200)]
    rows += [(9, rows[9][1]), (9, "a licence line\nand one more line"), (300, None), (301, ""), (302, "\n"), (None, "a licence line"), (None, None)]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_lines int, one string")
    got = drop_shared_lines(table.repartition(5), filter_bits=filter_bits)
    assert got.columns == ["doc_id", "text", "one", "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == plain_cut(rows)


def test_no_documents(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
