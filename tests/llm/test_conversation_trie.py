"""The conversation trie against a plain version, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedwright.llm.conversation_trie import SlotTable, conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, key double"


def plain_trie(conversations):
    """``{(smallest member, depth): (parent, n_convs, n_children, n_leaves, saved_tokens, ends)}`` of turn lists."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    out = {}
    for path, inside in members.items():
        under = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        out[min(inside), len(path)] = (
            min(members[path[:-1]]) if path else None, len(inside), sum(len(p) == len(path) + 1 for p in under),
            sum(p not in parents for p in under), saved, hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("subtree_members", [3, 20_000])
def test_trie_equals_plain_version(spark, subtree_members):
    chance = random.Random(3)
    conversations = {c: [(chance.choice("ua"), chance.choice(["é", "yes", ""])) for _ in range(chance.randint(1, 6))] for c in range(60)}
    conversations |= {c: [("u", "hello"), ("a", "hi")] for c in range(100, 140)}
    rows = []
    for c, turns in conversations.items():
        numbers = [None, *range(1, len(turns))]
        rows += [(c, n, r if r != "a" or n else r, t or None, "x", 0.5) for n, (r, t) in zip(numbers, turns)]
    chance.shuffle(rows)
    rows.append((None, 1, "u", "no conversation", "x", 0.5))
    silent = spark.createDataFrame([(7000,), (3,), (None,)], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), silent, subtree_members).collect()
    conversations[7000] = []
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_trie(conversations)
    assert len(got) == len(plain_trie(conversations))


def test_no_conversations_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_pair_has_a_slot_of_its_own():
    numbers = np.random.default_rng(1)
    key, check = numbers.integers(-(2**62), 2**62, (2, 5000))
    key[:10] = 7  # pairs may share one half
    slots = SlotTable(key, check)
    assert sorted(slots.find(key, check)) == list(range(5000))
    assert set(slots.find(key[10:], check[10:] + 1)) == {-1}
