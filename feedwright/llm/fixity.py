"""Fixity audit of web archive replicas with Merkle trees.

Each archive is a run of WARC records at byte offsets. Records are hashed, then
ranges of offsets, then ranges of ranges, up to one root for each archive. Two
replicas are compared from the roots down, and only branches that differ are
followed, so finding damage touches little more than the damaged records. A
lost record moves all later ones of its archive; these are matched by their hash.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir

#: Bytes under one node of the lowest range level, and how many nodes share a parent.
RANGE = 1 << 20
FANOUT = 16


def response_record(url: Column, payload: Column) -> Column:
    """A WARC response record as bytes; a NULL payload gives a record of length 0."""
    body = F.encode(F.coalesce(payload, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def _parent(span: int) -> Column:
    return F.floor(F.coalesce("node", F.lit(0)) / span).alias("parent")


def hash_tree(records: DataFrame, archive: str = "archive", offset: str = "offset", record: str = "record") -> DataFrame:
    """``archive, level, node, hash`` of every record (level 0, named by its offset), range and root.

    The highest level holds one node for each archive. A NULL record counts as
    empty; several records at one offset are hashed together, in any order. Rows
    with a NULL archive form one of their own, a NULL offset lies in the first range.
    """
    checkpoint_dir(records.sparkSession)
    single = records.select(
        F.col(archive).cast("string").alias("archive"), F.col(offset).cast("long").alias("node"),
        F.sha2(F.coalesce(F.col(record), F.lit(b"")), 256).alias("hash"),
    )
    level = single.groupBy("archive", "node").agg(F.array_join(F.sort_array(F.collect_list("hash")), "").alias("hash")).checkpoint()
    tree, depth, span = level.withColumn("level", F.lit(0)), 0, RANGE
    top = level.agg(F.max("node")).first()[0] or 0
    while depth == 0 or top > 0:
        children = F.sort_array(F.collect_list(F.struct("node", "hash")))
        text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])), "\n")
        level = level.groupBy("archive", _parent(span)).agg(F.sha2(text, 256).alias("hash"))
        level = level.withColumnRenamed("parent", "node").checkpoint()
        depth, top, span = depth + 1, top // span, FANOUT
        tree = tree.unionByName(level.withColumn("level", F.lit(depth)))
    return tree.select("archive", "level", "node", "hash")


def _locate(leaves: pa.Table) -> pa.Table:
    """Damage among the records of one archive that differ at their offset.

    Records that occur once on both sides tell how far their surroundings moved.
    Others are looked for at the place where the next or the last of those puts them.
    """
    leaves = leaves.sort_by("node")
    nodes = leaves["node"].to_pylist()
    ours, theirs = ({n: h for n, h in zip(nodes, leaves[c].to_pylist()) if h is not None} for c in ("ours", "theirs"))
    often, there = [Counter(side.values()) for side in (ours, theirs)], {h: n for n, h in theirs.items()}
    moves = []
    for order in (reversed(ours), ours):
        move, by = 0, {}
        for n in order:
            if often[0][ours[n]] == often[1][ours[n]] == 1 and None not in (n, there[ours[n]]):
                move = there[ours[n]] - n
            by[n] = None if n is None else n + move
        moves.append(by)
    moves.append({n: n for n in ours})

    for places in moves:
        for n in [n for n, h in ours.items() if theirs.get(places[n]) == h]:
            if theirs.get(places[n]) == ours[n]:
                del theirs[places[n]], ours[n]
    elsewhere = defaultdict(list)
    for n, h in theirs.items():
        elsewhere[h].append(n)
    for n in [n for n, h in ours.items() if h in elsewhere]:
        if elsewhere[ours[n]]:
            del theirs[elsewhere[ours[n]].pop()], ours[n]

    damage = []
    for places in moves:
        for n in [n for n in ours if places[n] in theirs]:
            if theirs.pop(places[n], None):
                damage.append((n, "altered"))
                del ours[n]
    damage += [(n, "missing") for n in ours] + [(n, "unexpected") for n in theirs]
    return pa.table({
        "archive": pa.array([leaves["archive"][0].as_py()] * len(damage), pa.string()),
        "offset": pa.array([n for n, _ in damage], pa.int64()),
        "damage": pa.array([d for _, d in damage], pa.string()),
    })


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive, offset, damage`` for each record in which two trees differ.

    ``damage`` is ``altered``, ``missing`` (only in the original) or
    ``unexpected`` (only in the replica). Equal trees give no rows, and neither
    do records that only moved. ``offset`` is the original's, and the replica's
    for unexpected records.
    """
    depths = [t.agg(F.max("level")).first()[0] or 0 for t in (original, replica)]
    suspects = None
    for level in range(max(depths), -1, -1):
        span = RANGE if level == 0 else FANOUT
        sides = [t.where(F.col("level") == level).select("archive", "node", "hash") for t in (original, replica)]
        if suspects is not None:
            below = F.col("archive").eqNullSafe(F.col("suspect")) & (F.col("parent") == F.col("branch"))
            sides = [s.select("*", _parent(span)).join(suspects, below, "left_semi").drop("parent") for s in sides]
        ours, theirs = (s.withColumn("side", F.lit(k)) for k, s in enumerate(sides))
        hash_of = lambda k: F.max(F.when(F.col("side") == k, F.col("hash")))
        # Grouping takes NULLs as equal, which a join on columns doesn't.
        differ = ours.unionByName(theirs).groupBy("archive", "node").agg(hash_of(0).alias("ours"), hash_of(1).alias("theirs"))
        differ = differ.where("NOT (ours <=> theirs)")
        if level:
            # Trees of different depth have no common top: all of the taller one's branches stay open there.
            suspects = differ.select(F.col("archive").alias("suspect"), F.col("node").alias("branch")).checkpoint() if level <= min(depths) else None
    return differ.groupBy("archive").applyInArrow(_locate, "archive string, offset long, damage string")
