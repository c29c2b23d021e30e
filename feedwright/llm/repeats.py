"""Passages that occur more than once in a corpus, found to the byte and cut out.

A byte goes if some string of ``LENGTH`` bytes over it also starts elsewhere.
Positions are ranked by hashes of longer and longer strings around them, as in
building a suffix array by doubling, and leave as soon as their rank is unique:

1. Every string has a landmark that depends only on its own bytes, so its copies
   have theirs at the same place. A landmark whose surroundings are unique ends
   the search for all strings that share it.
2. For those left, the whole stretch under all strings of a landmark is ranked at
   once. Where such a stretch repeats, so do its strings.
3. Around the ends of repeated passages, the strings are ranked in blocks of
   ``BLOCK`` neighbours by the bytes that all of them have in common, and only
   where a block is neither unique nor repeated as a whole, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir

LENGTH = 400

#: A landmark has the lowest hash of ``GRAM`` bytes in a string, and ``REACH`` bytes of the string on both sides.
GRAM, REACH = 16, 50

#: Neighbouring strings that are ranked together.
BLOCK = 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class _Text:
    """Hashes of any substrings of one text, and its stretches between landmarks."""

    def __init__(self, data: bytes, length: int):
        self._data = np.frombuffer(data, np.uint8)
        values = _BYTES[self._data]
        self.size, self.length = len(values), length
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(_BASE, self.size), dtype=np.uint64)])
        self._shift = _power(_INVERSE, self.size + 1)
        self.n_starts = max(0, self.size - length + 1)
        self._find_stretches()

    def ranks(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * self._shift[start] + (end - start).astype(np.uint64))

    def _find_stretches(self) -> None:
        """``first`` to ``last``: starts of strings that share a landmark."""
        self.first = self.last = self._landmarks = np.empty(0, np.int64)
        if self.n_starts:
            grams = _gram_ranks(self._data)[REACH : self.size - REACH - GRAM + 1]
            placed = grams.astype(np.uint64) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
            lowest = _sliding_min(placed, self.length - 2 * REACH - GRAM + 1)
            self.first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
            self.last = np.append(self.first[1:], self.n_starts) - 1
            self._landmarks = REACH + (lowest[self.first] & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def surroundings(self) -> np.ndarray:
        return self.ranks(self._landmarks - REACH, self._landmarks + REACH + GRAM)

    def stretches(self) -> np.ndarray:
        return self.ranks(self.first, self.last + self.length)

    def blocks(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First starts of full blocks, counted from the landmarks of the ``chosen`` stretches, and their first and last strings there."""
        first, last, landmarks = self.first[chosen], self.last[chosen], self._landmarks[chosen]
        low, high = (first - landmarks) // BLOCK, (last - landmarks) // BLOCK
        owner = np.repeat(np.arange(len(first)), high - low + 1)
        full = landmarks[owner] + _within(low, high) * BLOCK
        return full, np.maximum(first[owner], full), np.minimum(last[owner], full + BLOCK - 1)


def _gram_ranks(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position, doubled from pairs at distance 1, 2, 4 and so on."""
    ranks, width = data.astype(np.uint32) * np.uint32(0x9E3779B1), 1
    while width < GRAM:
        ranks = (ranks[:-width] ^ ranks[:-width] >> np.uint32(15)) * np.uint32(0x85EBCA77) + ranks[width:]
        width *= 2
    return (ranks ^ ranks >> np.uint32(13)) * np.uint32(0xC2B2AE3D)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, doubled from the minima of half as many."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :])


def _signed(ranks: np.ndarray) -> np.ndarray:
    return ranks.view(np.int64)


def _within(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions from each ``first`` to its ``last``, both included."""
    sizes = np.maximum(last - first + 1, 0)
    before = np.cumsum(sizes) - sizes
    return np.repeat(first - before, sizes) + np.arange(sizes.sum())


def _pack(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array([compressor.compress(t) for t in texts.to_pylist()], pa.binary())


def _unpack(texts: pa.Array) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, texts.to_pylist())


def remove_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``documents`` with ``kept`` (remaining bytes) and ``removed`` (spans of byte offsets, end excluded) in place of ``text``.

    Strings are judged on the input: all copies of a passage go, and overlaps
    count. Matches never cross documents. A NULL text counts as empty; a text
    shorter than ``length`` stays whole. Repeated rows are copies of each other.
    """
    if length < 4 * REACH:
        raise ValueError(f"length must be at least {4 * REACH}")
    checkpoint_dir(documents.sparkSession)
    # Equal rows share a key; what is looked up by it fits any of them.
    scalars = [F.col(c) for c, kind in documents.dtypes if kind in ("bigint", "int", "string")]
    whole_text = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    keyed = documents.select(F.xxhash64(*scalars).alias("key"), whole_text.alias("bytes")).where(F.length("bytes") >= length)
    packed = keyed.select("key", F.arrow_udf(_pack, "binary")("bytes").alias("packed"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch["key"].to_pylist(), batch["bytes"].to_pylist()):
                t = _Text(data, length)
                yield _batch(key=key, near=t.surroundings(), stretch=t.stretches(), start=t.first, end=t.last + length)

    found = keyed.mapInArrow(stretches, "key long, near long, stretch long, start long, end long").checkpoint()
    whole, unclear = _sort_out(found.withColumn("times", F.lit(1)), "near", "stretch")
    asked = unclear.groupBy("key").agg(
        F.collect_list(F.when(F.col("times") == 1, F.col("stretch"))).alias("once"),
        F.collect_list(F.when(F.col("times") > 1, F.col("stretch"))).alias("more"),
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data, *asked in zip(batch["key"].to_pylist(), _unpack(batch["packed"]), batch["once"].to_pylist(), batch["more"].to_pylist()):
                t = _Text(data, length)
                own = _signed(t.stretches())
                for times, known in enumerate(asked, 1):
                    full, first, last = t.blocks(np.isin(own, np.array(known, np.int64)))
                    # A string is the bytes common to its block with some of those before and after them.
                    inner = t.ranks(full + BLOCK - 1, full + length)
                    sides = [data[a : f + BLOCK - 1] + data[f + length : b + length] for f, a, b in zip(full.tolist(), first.tolist(), last.tolist())]
                    yield _batch(key=key, inner=inner, skipped=first - full, sides=sides, start=first, end=last + length, times=np.full(len(full), times))

    kind = "key long, inner long, skipped long, sides binary, start long, end long, times long"
    closer = packed.join(asked, "key").mapInArrow(blocks, kind).checkpoint()
    closer = closer.withColumn("block", F.xxhash64("inner", "skipped", "sides"))
    whole_blocks, unclear = _sort_out(closer, "inner", "block", "skipped", "sides")
    nth = F.posexplode(F.sequence(F.lit(1), F.length("sides") - BLOCK + 2)).alias("nth", "at")
    strings = unclear.select("*", nth).select(
        "key", "times", (F.col("start") + F.col("nth")).alias("start"),
        F.xxhash64("inner", F.col("skipped") + F.col("nth"), F.substring("sides", F.col("at"), F.lit(BLOCK - 1))).alias("string"),
    )
    repeated = strings.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string")
    single = strings.where("times = 1").join(repeated, "string").select("key", "start", (F.col("start") + length).alias("end"))

    spans = whole.unionByName(whole_blocks).unionByName(single).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    others = [c for c in documents.columns if c not in (text, "kept", "removed")]
    rows = documents.select(F.xxhash64(*scalars).alias("key"), F.struct(*others).alias("row"), F.arrow_udf(_pack, "binary")(whole_text).alias("packed"))
    cut = F.arrow_udf(_cut, "struct<kept:binary,removed:array<struct<start:bigint,end:bigint>>>")
    joined = rows.join(spans, "key", "left").withColumn("result", cut("packed", "spans"))
    return joined.select(*(F.col("row")[c].alias(c) for c in others), "result.kept", "result.removed")


def _batch(key: int, **columns: np.ndarray | list[bytes]) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64)) if isinstance(c, np.ndarray) else pa.array(c, pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(arrays[0]), key)), *arrays], ["key", *columns])


def _sort_out(found: DataFrame, common: str, kind: str, *more: str) -> tuple[DataFrame, DataFrame]:
    """Spans of a ``kind`` that repeats, and one span of each kind where a lone one shares its ``common`` bytes with other kinds."""
    # Grouped by kind first: copies of a very common passage are one row before their bytes are compared.
    same = [F.any_value(c).alias(c) for c in (common, *more)]
    speaker = F.min(F.struct("key", "start", "end")).alias("speaker")
    beside = Window.partitionBy(common)
    kinds = found.groupBy(kind).agg(F.sum("times").alias("times"), speaker, *same)
    kinds = kinds.withColumn("fewest", F.min("times").over(beside)).withColumn("kinds", F.count(F.lit(1)).over(beside))
    kinds = kinds.where("times > 1 OR kinds > 1").checkpoint()
    whole = found.select(kind, "key", "start", "end").join(kinds.where("times > 1"), kind, "left_semi").drop(kind)
    unclear = kinds.where("fewest = 1 AND kinds > 1").select(common, kind, *more, F.least("times", F.lit(2)).alias("times"), "speaker.*")
    return whole, unclear


def _cut(packed: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for data, found in zip(_unpack(packed), spans.to_pylist()):
        removed: list[dict[str, int]] = []
        for span in sorted(found or (), key=lambda s: s["start"]):
            if removed and span["start"] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span["end"])
            else:
                removed.append(span)
        ends = [0, *(x for span in removed for x in (span["start"], span["end"])), len(data)]
        out.append({"kept": b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])), "removed": removed})
    return pa.array(out, pa.struct({"kept": pa.binary(), "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))}))
