"""Lines that several documents share stay only in the first document that has them.

Two Bloom filters of fixed size find suspects without moving any text: one knows
the lines seen once, the other those seen again. Each task fills a pair of its
own, and pairs are merged bit by bit. Only lines in the second filter are
shuffled, as 128-bit digests, to confirm that two documents have them and to pick
the first of these. A filter too small for its lines suspects more of them; it
never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.session import checkpoint_dir

#: Bits of each filter; a power of two. Both together take 32 MB in a task.
FILTER_BITS = 1 << 27

#: A filter is merged and sent in this many parts.
PARTS = 64

MIN_LENGTH = 10
_SPACE = " \t\n\r\x0b\x0c"
_HASH_KEYS = ("first line hash.", "other line hash.")


def _line_hashes(texts: pa.Array, which: tuple[str, ...] = _HASH_KEYS) -> tuple[np.ndarray, ...]:
    """For every line long enough: its place among all lines, its text's row, and its hashes."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(pc.list_flatten(lines), characters=_SPACE))
    at = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), MIN_LENGTH).to_numpy(zero_copy_only=False))
    words = keys.take(pa.array(at)).to_numpy(zero_copy_only=False)
    hashes = [pd.util.hash_array(words, hash_key=k, categorize=False) if len(words) else np.empty(0, np.uint64) for k in which]
    return at, pc.list_parent_indices(lines).to_numpy()[at], *hashes


class _Filter:
    """A Bloom filter with two bits for each hash."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.shift = np.uint64(64 - (len(words) * 64 - 1).bit_length())

    def _bits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for place in (hashes >> self.shift, (hashes << (np.uint64(64) - self.shift)) >> self.shift):
            yield place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63))

    def add(self, hashes: np.ndarray) -> None:
        for word, bit in self._bits(hashes):
            np.bitwise_or.at(self.words, word, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.words[word] & bit != 0 for word, bit in self._bits(hashes)])


def _fill_filters(bits: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = (_Filter(np.zeros(bits // 64, np.uint64)) for _ in range(2))
        for batch in batches:
            _, owner, hashes = _line_hashes(batch[0], _HASH_KEYS[:1])
            order = np.lexsort((owner, hashes))
            owner, hashes = owner[order], hashes[order]
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(owner) != 0) | (hashes[1:] != hashes[:-1])
            hashes, texts = np.unique(hashes[new], return_counts=True)
            again.add(hashes[(texts > 1) | once.has(hashes)])
            once.add(hashes)
        size = bits // 64 // PARTS
        for part in range(PARTS):
            a, b = (f.words[part * size : (part + 1) * size] for f in (once, again))
            at = np.flatnonzero(a)
            if len(at):
                parts = [at.astype(np.int32), a[at], b[at]]
                yield pa.RecordBatch.from_arrays([pa.array([part]), *(pa.array([p.tobytes()], pa.binary()) for p in parts)], ["part", "at", "once", "again"])

    return fill


def _merge_filters(bits: int):
    """Merges the parts that arrive in a task; what is in two filters has been seen again."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, at, once, again in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = merged.setdefault(part, tuple(np.zeros(bits // 64 // PARTS, np.uint64) for _ in range(2)))
                at, once, again = np.frombuffer(at, np.int32), np.frombuffer(once, np.uint64), np.frombuffer(again, np.uint64)
                b[at] |= again | (a[at] & once)
                a[at] |= once
        for part, (_, b) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([b.tobytes()], pa.binary())], ["part", "again"])

    return merge


def _find_suspects(again):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Filter(np.frombuffer(again.value, np.uint64))
        for batch in batches:
            _, owner, one, two = _line_hashes(batch["text"])
            at = np.flatnonzero(known.has(one))
            at = at[np.unique(np.stack([owner[at], one[at].view(np.int64)]), axis=1, return_index=True)[1]]
            hashes = [pa.array(h[at].view(np.int64)) for h in (one, two)]
            yield pa.RecordBatch.from_arrays([batch["ident"].take(pa.array(owner[at])), *hashes], ["ident", "one", "two"])

    return find


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_dropped", T.LongType())]))
def _without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines whose hash is in the list beside them."""
    lines = pc.split_pattern(texts, "\n")
    at, owner, hashes = _line_hashes(texts, _HASH_KEYS[:1])
    # A hash is told apart by the text that it is to leave.
    apart = np.uint64(0x9E3779B97F4A7C15)
    drop = pc.list_flatten(gone).to_numpy().view(np.uint64) ^ (pc.list_parent_indices(gone).to_numpy().astype(np.uint64) * apart)
    stays = np.ones(len(pc.list_flatten(lines)), bool)
    stays[at[np.isin(hashes ^ (owner.astype(np.uint64) * apart), drop)]] = False
    sizes = pc.fill_null(pc.list_value_length(lines), 0).to_numpy()
    ends = np.concatenate([[0], np.cumsum(stays)])[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
    kept = pa.ListArray.from_arrays(pa.array(ends), pc.list_flatten(lines).filter(pa.array(stays)))
    joined = pc.if_else(pc.is_null(texts), pa.scalar(None, pa.string()), pc.binary_join(kept, "\n"))
    return pa.StructArray.from_arrays([joined, pa.array(sizes - np.diff(ends))], ["text", "n_dropped"])


def drop_shared_lines(docs: DataFrame, text: str = "text", ident: str = "doc_id", filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without lines that an earlier document has too, with ``n_lines`` and ``n_dropped``.

    Lines are compared without white space around them and without the case of A to
    Z. Those of at least ``MIN_LENGTH`` characters that occur in two documents or
    more stay only in the one with the smallest ``ident``, there as often as they
    occur. Rows with the same ``ident`` are one document, as are all rows without
    one, which comes last. A NULL text has one line and stays NULL; a text that loses
    all its lines is empty. Columns named like the two counts are replaced.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.struct(F.col(ident).isNull().alias("unnamed"), F.col(ident).alias("id")).alias("ident"), F.col(text).alias("text"))
    filled = rows.select("text").mapInArrow(_fill_filters(filter_bits), "part long, at binary, once binary, again binary")
    merged = filled.repartition("part").mapInArrow(_merge_filters(filter_bits), "part long, again binary")
    part_bytes = filter_bits // 8 // PARTS
    again = bytearray(filter_bits // 8)
    for r in merged.collect():  # one filter, of fixed size
        again[r.part * part_bytes : (r.part + 1) * part_bytes] = r.again
    found = _find_suspects(spark.sparkContext.broadcast(bytes(again)))
    schema = f"ident {rows.schema['ident'].dataType.simpleString()}, one long, two long"
    suspects = rows.mapInArrow(found, schema).checkpoint()
    # Written before the join, so that Spark can split a line that very many documents have.
    shared = suspects.groupBy("one", "two").agg(F.min("ident").alias("first"), F.max("ident").alias("last")).where("first != last").checkpoint()
    gone = suspects.join(shared, ["one", "two"]).where("ident != first").groupBy("ident").agg(F.collect_set("one").alias("_gone"))
    gone = gone.select(F.col("ident.id").alias("_ident"), "_gone")
    cut = docs.join(gone, F.col(ident).eqNullSafe(F.col("_ident")), "left").withColumn(
        "_cut", _without_lines(F.col(text), F.coalesce("_gone", F.array().cast("array<long>")))
    )
    counts = {"n_lines": F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(1)).cast("long"), "n_dropped": F.col("_cut.n_dropped")}
    names = [c for c in docs.columns if c not in counts]
    return cut.select(*(F.col("_cut.text").alias(c) if c == text else F.col(c) for c in names), *(v.alias(c) for c, v in counts.items()))
