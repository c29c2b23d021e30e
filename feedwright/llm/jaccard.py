"""Documents that share most of their word sequences: a Jaccard join on n-grams.

Texts are sets of five-word shingles. MinHash bands propose which texts could be
alike, and link them in candidate groups without writing out pairs. Groups are
compared block against block: MinHash values are read a few at a time, a pair is
dropped once its posterior probability of reaching the threshold is negligible,
and what remains is verified on the shingles themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.components import connected_components
from feedwright.session import checkpoint_dir

WORDS = 5
THRESHOLD = 0.8

#: 32 bands of 4 values miss a pair at the threshold once in twenty million.
BANDS, ROWS = 32, 4

#: MinHash values compared at a time, and the probability below which a pair is dropped.
STEP = 32
TOLERANCE = 1e-6

#: Texts and words of one block; a task compares two blocks.
BLOCK_TEXTS, BLOCK_WORDS = 2000, 2_000_000

#: Shingles that are matched at a time when pairs are verified.
_COLUMNS = 4096

_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, (2, BANDS * ROWS), np.uint32) | np.uint32(1)


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(text, r"\s+"), "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def shingles(words: np.ndarray) -> np.ndarray:
    """Different shingles of a text as sorted 64-bit hashes; a text of fewer words is one shingle."""
    if not len(words):
        return np.empty(0, np.uint64)
    n = min(WORDS, len(words))
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        mixed = (mixed ^ words[k : len(words) - n + 1 + k].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _signature(of: np.ndarray) -> np.ndarray:
    low, lowest = (of >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(low), _COLUMNS):
        hashed = (low[start : start + _COLUMNS] ^ _SEEDS[0][:, None]) * _SEEDS[1][:, None]
        np.minimum(lowest, hashed.min(1), out=lowest)
    return lowest


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _minhash(words: pa.Array) -> pa.Array:
    out = []
    for each in _lists(words):
        if not len(each):
            out.append({"signature": b"", "bands": []})
            continue
        values = _signature(shingles(each))
        key = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            key = (key ^ values[k::ROWS]) * np.uint64(0xBF58476D1CE4E5B9)
            key ^= key >> np.uint64(31)
        out.append({"signature": values.tobytes(), "bands": key.view(np.int64).tolist()})
    return pa.array(out, pa.struct({"signature": pa.binary(), "bands": pa.list_(pa.int64())}))


@lru_cache
def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Equal values among ``compared`` that leave a pair's posterior chance of reaching ``threshold`` above ``tolerance``.

    With an even prior the similarity after ``m`` matches follows a beta
    distribution, whose upper tail is a sum of binomial terms.
    """
    n, tail = compared + 1, 0.0
    for m in range(n):
        tail += math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if tail > tolerance:
            return m
    return n


def _surviving(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures that no step of the comparison drops."""
    equal = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        equal += left[:, k, None] == right[None, :, k]
    rows, columns = np.nonzero(equal >= fewest_matches(STEP))
    matches = equal[rows, columns].astype(np.int32)
    for start in range(STEP, left.shape[1], STEP):
        for k in range(start, start + STEP):
            matches += left[rows, k] == right[columns, k]
        alive = matches >= fewest_matches(start + STEP)
        rows, columns, matches = rows[alive], columns[alive], matches[alive]
    return rows, columns


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each left and right text have in common."""
    flat = [np.concatenate(side) for side in (left, right)]
    owner = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    common = np.intersect1d(*(np.unique(f) for f in flat), assume_unique=True)
    shared = np.zeros((len(left), len(right)), np.float32)
    places = []
    for f, who in zip(flat, owner):
        at = np.minimum(np.searchsorted(common, f), max(0, len(common) - 1))
        found = common[at] == f if len(common) else np.zeros(len(f), bool)
        order = np.argsort(at[found], kind="stable")
        places.append((at[found][order], who[found][order]))
    for start in range(0, len(common), _COLUMNS):
        tables = []
        for (at, who), side in zip(places, (left, right)):
            a, b = np.searchsorted(at, (start, start + _COLUMNS))
            table = np.zeros((len(side), min(_COLUMNS, len(common) - start)), np.float32)
            table[who[a:b], at[a:b] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def _compare(tile: pa.Table) -> pa.Table:
    """Links and lowest connected text for every text of two blocks."""
    first, i, j = (tile[c].to_numpy() for c in ("block", "low", "high"))
    ids, copies = tile["text_id"].to_numpy(), tile["copies"].to_numpy()
    sets = [shingles(w) for w in _lists(tile["words"].combine_chunks())]
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
    left, right = np.nonzero(first == i[0])[0], np.nonzero(first == j[0])[0]
    links, lowest = np.zeros(len(ids), np.int64), ids.copy()
    rows, columns = _surviving(signatures[left], signatures[right]) if len(left) and len(right) else ([], [])
    if len(rows):
        use_l, l_at = np.unique(rows, return_inverse=True)
        use_r, r_at = np.unique(columns, return_inverse=True)
        a, b = left[rows], right[columns]
        shared = _shared([sets[k] for k in left[use_l]], [sets[k] for k in right[use_r]])[l_at, r_at]
        sizes = np.array([len(s) for s in sets])
        alike = (shared >= THRESHOLD * (sizes[a] + sizes[b] - shared) - 1e-3) & (a != b)
        a, b = a[alike], b[alike]
        links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
        if i[0] != j[0]:
            links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
        while len(a):
            low = np.minimum(lowest[a], lowest[b])
            before = lowest.copy()
            np.minimum.at(lowest, a, low)
            np.minimum.at(lowest, b, low)
            if (before == lowest).all():
                break
    return pa.table({"text_id": ids, "links": links, "lowest": lowest})


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``documents`` with an id.

    ``n_links`` counts the other documents whose shingles overlap by at least
    the threshold, equal texts included. Linked documents share a class, named
    by its smallest id. A NULL text, and one without words, is linked to none.
    Rows that share an id count as one document with several texts.
    """
    read = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    checkpoint_dir(documents.sparkSession)
    hashed = read.select("doc_id", F.md5("text").alias("text_key"), word_hashes(F.col("text")).alias("words"))
    minhash = F.arrow_udf(_minhash, "struct<signature:binary,bands:array<long>>")
    signed = hashed.select("doc_id", "text_key", F.size("words").alias("n_words"), minhash("words").alias("minhash"))
    signed = signed.select("doc_id", "text_key", "n_words", "minhash.*").checkpoint()

    # Equal texts are compared once, under the smallest id that has the text.
    texts = signed.where("n_words > 0").groupBy("text_key").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"))
    texts = texts.checkpoint()
    named = signed.join(texts.select("text_key", "text_id"), "text_key")
    chosen = named.where("doc_id = text_id").dropDuplicates(["text_id", "text_key"])

    banded = chosen.select("text_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_id").alias("lowest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(banded.join(shared, "band").select("text_id", "lowest").distinct(), "text_id", "lowest")
    groups = groups.select(F.col("node").alias("text_id"), "component").checkpoint()

    compared = _in_blocks(chosen, texts, groups, read).checkpoint()
    links = compared.groupBy("text_id").agg(F.sum("links").alias("links"))
    classes = connected_components(compared, "text_id", "lowest").select(F.col("node").alias("text_id"), "component")
    found = links.join(classes, "text_id")
    with_texts = signed.select("doc_id", "text_key").join(texts, "text_key", "left").join(found, "text_id", "left")
    return with_texts.select(
        "doc_id",
        F.coalesce("component", "text_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
    )


def _in_blocks(chosen: DataFrame, texts: DataFrame, groups: DataFrame, read: DataFrame) -> DataFrame:
    """Every candidate group cut into blocks of bounded size, and every two of its blocks compared."""
    members = chosen.select("text_id", "text_key", "n_words", "signature").join(groups, "text_id")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_words") / BLOCK_WORDS)).cast("int").alias("blocks")
    ).checkpoint()  # so that Spark can split a very large group in the join
    wanted = members.join(sizes, "component").join(texts.select("text_key", "copies"), "text_key")
    words = read.select(F.col("doc_id").alias("text_id"), F.md5("text").alias("text_key"), "text").join(
        members.select("text_id", "text_key"), ["text_id", "text_key"], "left_semi"
    ).dropDuplicates(["text_id", "text_key"]).select("text_id", "text_key", word_hashes(F.col("text")).alias("words"))
    placed = wanted.join(words, ["text_id", "text_key"]).withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
    tiles = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "text_id", "copies", "signature", "words",
    )
    return tiles.groupBy("component", "low", "high").applyInArrow(_compare, "text_id long, links long, lowest long")
