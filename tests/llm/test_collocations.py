"""Collocations against a plain version, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from feedwright.llm import collocations
from feedwright.llm.collocations import find_collocations


def plain_phrases(rows, min_count, limit):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        common = [p for p, c in f.items() if len(p) > 1 and c >= min_count]
        inside = {q[i : i + k] for q in common for k in range(1, len(q)) for i in range(len(q) - k + 1) if f[q[i : i + k]] <= f[q]}
        scored = []
        for p in common:
            if p not in inside:
                score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def test_collocations_equal_plain_version(spark, monkeypatch):
    chance = random.Random(8)
    vocabulary = ["Of", "the", "sea", "über", "ice-cream", "a", "to", "be", "or", "not", "日本", "x" * 300]
    fixed = ["to be or not to be", "the the the", "new york city hall tower", "ice cold. Sea"]

    def text():
        parts = [chance.choice(vocabulary if chance.random() < 0.8 else fixed) for _ in range(chance.randint(0, 60))]
        return "".join(p + chance.choice([" ", " ", "  ", "\t", ", ", "\n"]) for p in parts)

    rows = [(chance.choice(["en", "en", "de", None]), text()) for _ in range(300)] + [("en", None), ("fr", ""), ("fr", " . ")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    want = plain_phrases(rows, 20, 150)
    assert len(want) > 80
    assert sorted(map(tuple, find_collocations(table, 20, 150).collect())) == want
    # A bitmap that is full lets everything through.
    monkeypatch.setattr(collocations, "_common_map", lambda *_: (40, b"\xff" * (collocations.MAP_BITS // 8)))
    assert sorted(map(tuple, find_collocations(table, 20, 150).collect())) == want


def test_no_texts_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
