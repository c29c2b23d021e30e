"""The trie of all conversations: what their beginnings have in common.

Conversations that start with the same turns share a path from the root. Every
node is known by a digest of the turns that lead to it, which is worked out per
conversation, so nodes are found by grouping digests and no text is moved.

Sums over subtrees come from flat arrays. The trie is cut into subtrees with few
members each; a task holds some of them in a node table: a minimal perfect hash
gives every digest a slot, and arrays of counts are added up through the slots of
the parents, deepest nodes first. The nodes above the cuts are few and follow in
one more such table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir

#: A subtree is handled as a whole once it has at most this many members.
SUBTREE_MEMBERS = 20_000

#: At most this many nodes lie above the cuts, whatever the number of conversations.
TOP_NODES = 1_000_000

_NODE = ["key", "check", "parent", "parent_check", "depth", "conv_id", "n_convs", "size"]
_SUMS = ["n_children", "n_leaves", "saved_tokens"]
_RESULT = ", ".join(f"{c} long" for c in [*_NODE, *_SUMS, "parent_conv_id"])


class SlotTable:
    """A minimal perfect hash of distinct pairs of numbers: each has its own slot from 0 on.

    Pairs that meet no other at their place on a level keep it; the rest go on to
    the next level. The pair is stored at its slot, so unknown pairs are told apart.
    """

    def __init__(self, key: np.ndarray, check: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, used = np.arange(len(key)), 0
        while len(left):
            place = self._place(key[left], check[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, np.cumsum(alone) + used - 1))
            used += int(alone.sum())
            left = left[~alone[place]]
        slot = self._slot(key, check)
        self.key, self.check = np.empty_like(key), np.empty_like(check)
        self.key[slot], self.check[slot] = key, check

    @staticmethod
    def _place(key: np.ndarray, check: np.ndarray, level: int, size: int) -> np.ndarray:
        x = key.view(np.uint64) ^ (check.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level))
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def _slot(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        slot = np.full(len(key), -1)
        open_ = np.arange(len(key))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(key[open_], check[open_], level, len(alone))
            hit = alone[place]
            slot[open_[hit]] = rank[place[hit]]
            open_ = open_[~hit]
        return slot

    def find(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        """The slot of each pair, -1 for pairs that are not in the table."""
        slot = self._slot(key, check)
        if len(self.key):
            slot[(self.key[slot] != key) | (self.check[slot] != check)] = -1
        return slot


def _add_up(nodes: pa.Table) -> pa.Table:
    """Sums over the subtrees of the nodes in one table; sums from below may already be there."""
    given = {c: nodes[c].to_numpy() for c in [*_NODE, *_SUMS]}
    slots = SlotTable(given["key"], given["check"])
    at = slots.find(given["key"], given["check"])
    flat = {c: np.empty(len(at), np.int64) for c in given}
    for c, values in given.items():
        flat[c][at] = values
    parent = slots.find(flat["parent"], flat["parent_check"])
    # The root has no parent, though its own digest stands there.
    parent[flat["depth"] == 0] = -1
    children, leaves, saved = (flat[c] for c in _SUMS)
    saved += (flat["n_convs"] - 1) * flat["size"]
    by_depth = np.argsort(-flat["depth"], kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(flat["depth"][by_depth])) + 1):
        leaves[level[children[level] == 0]] = 1
        level = level[parent[level] >= 0]
        np.add.at(children, parent[level], 1)
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pa.array(flat["conv_id"][parent], mask=parent < 0)
    return pa.table({**{c: pa.array(v) for c, v in flat.items()}, "parent_conv_id": above})


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's members, which arrive sorted; a node may span many batches."""
    node, digest = None, None
    for batch in batches:
        key, check, members = (batch[c].to_numpy() for c in ("key", "check", "conv_id"))
        starts = np.flatnonzero((np.diff(key, prepend=key[:1]) != 0) | (np.diff(check, prepend=check[:1]) != 0))
        done = []
        for a, b in zip([0, *starts], [*starts, len(key)]):
            if a == b:
                continue
            if node != (key[a], check[a]):
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (key[a], check[a]), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, members[a:b].tolist())).encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    key, check, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(check, pa.int64()), pa.array(text, pa.string())], ["key", "check", "ends"])


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with its place and the digests of the turns up to it and before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.withColumn("depth", F.row_number().over(order).cast("long"))
    hashed = placed.withColumn("one", F.xxhash64("depth", "one")).withColumn("two", F.xxhash64("two", "depth"))
    order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    keyed = hashed.withColumn("key", F.bit_xor("one").over(so_far)).withColumn("check", F.bit_xor("two").over(so_far))
    return keyed.select(
        "conv_id", "depth", "size", "key", "check",
        F.lag("key", 1, 0).over(order).alias("parent"), F.lag("check", 1, 0).over(order).alias("parent_check"),
        F.lead("depth").over(order).isNull().alias("is_last"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree_members: int = SUBTREE_MEMBERS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by ``turn``, NULL first; turns with the same
    number follow in an arbitrary but fixed order. NULL roles and texts count as
    empty, rows without ``conv_id`` (a whole number) are left out. ``conversations``
    may name conversations without turns, which belong to the root alone. Other
    columns are ignored; without any conversation there are no nodes.

    A node is named by its smallest member and its depth: ``conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.
    ``saved_tokens`` are the bytes that its subtree saves by storing shared turns
    once, ``ends_sha256`` is the digest of the conversations that end there.
    """
    checkpoint_dir(turns.sparkSession)
    paths = _paths(turns).checkpoint()
    n_turns = paths.count()
    limit = max(subtree_members, n_turns // TOP_NODES)
    # At most n_turns / limit nodes have more members than the limit, so they can be broadcast.
    crowded = paths.groupBy("key", "check").count().where(F.col("count") > limit).select("key", "check", F.lit(True).alias("crowded"))
    below = F.first(F.when(F.col("crowded").isNull(), F.col("key")), ignorenulls=True)
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    cut = paths.join(F.broadcast(crowded), ["key", "check"], "left").withColumn("subtree", below.over(so_far))
    zeros = [F.lit(0).cast("long").alias(c) for c in _SUMS]
    nodes = cut.groupBy("key", "check").agg(
        *(F.min(c).alias(c) for c in ("parent", "parent_check", "depth", "conv_id")),
        F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"), F.min("subtree").alias("subtree"),
    ).select(*_NODE, *zeros, "subtree").checkpoint()

    group = F.pmod("subtree", F.lit(n_turns // limit + 1))
    low = nodes.where("subtree IS NOT NULL").groupBy(group).applyInArrow(_add_up, _RESULT).checkpoint()
    grown = low.where("parent_conv_id IS NULL").groupBy("parent", "parent_check").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    ).select(F.col("parent").alias("key"), F.col("parent_check").alias("check"), *_SUMS)

    members = paths.where("depth = 1").select("conv_id")
    silent = members.limit(0)
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = named.join(members, "conv_id", "left_anti")
    none = [F.lit(0).cast("long").alias(c) for c in _NODE[:5]]
    root = members.unionByName(silent).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    root = root.where("n_convs > 0").select(*none, "conv_id", "n_convs", F.lit(0).cast("long").alias("size"))
    top = nodes.where("subtree IS NULL").select(*_NODE).unionByName(root).join(grown, ["key", "check"], "left").na.fill(0, _SUMS)
    top = top.select(*_NODE, *_SUMS).groupBy().applyInArrow(_add_up, _RESULT).checkpoint()

    above = top.select(F.col("key").alias("parent"), F.col("check").alias("parent_check"), F.col("conv_id").alias("above"))
    low = low.join(F.broadcast(above), ["parent", "parent_check"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    ends = paths.where("is_last").select("key", "check", "conv_id").unionByName(silent.select(none[0], none[1].alias("check"), "conv_id"))
    ends = ends.repartition("key", "check").sortWithinPartitions("key", "check", "conv_id")
    ends = ends.mapInArrow(_hash_members, "key long, check long, ends string")
    return low.drop("above").unionByName(top).join(ends, ["key", "check"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *_SUMS, F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
