"""Phrases whose words belong together, mined from stripes.

A stripe belongs to a prefix, a phrase of up to four words, and counts the words
that follow it. Tasks fill stripes from their texts, and equal stripes are merged
word by word. The stripes then answer everything: an entry is how often a phrase
occurs, the sum of a stripe how often its prefix does, and the largest entry
whether a longer phrase always takes the prefix's place.

Most words that follow a prefix are rare there. A first pass therefore counts all
phrases in a table of buckets, which is spread over the tasks and grows with the
texts, and keeps the common buckets in a bitmap of fixed size. Stripes count a word by
name only if the bitmap knows the phrase it completes; all others share one entry.
The bitmap never misses a common phrase, and a full one only lets more rare words
through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir

MAX_WORDS = 5

#: Bits of the map of common words and phrases, 16 MB.
MAP_BITS = 1 << 27

#: Buckets that are counted together, and the bytes of text that call for as many.
PART_BUCKETS = 1 << 20
PART_TEXT = 8 << 20

#: Occurrences or entries that a task merges before it passes them on.
MERGED = 1 << 21

#: Bytes of text that are split into words at once.
CHUNK = 2 << 20

#: Lower case for A to Z, a line feed for all that ends a piece, a space for a tab.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


class _Words:
    """The words of a chunk of text as numbers into its vocabulary."""

    def __init__(self, chunk: bytes, lang: str):
        data = np.frombuffer(chunk, np.uint8)
        inside = (data != 32) & (data != 10)
        edge = np.diff(inside, prepend=False, append=False)
        starts, ends = np.flatnonzero(edge).reshape(-1, 2).T
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        self.ids = words.indices.to_numpy().astype(np.int64)
        self.vocabulary = words.dictionary
        #: Whether the next word belongs to the same piece.
        piece = np.searchsorted(np.flatnonzero(data == 10), starts)
        self.follows = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
        texts = np.append(self.vocabulary.to_numpy(zero_copy_only=False), lang)
        *hashes, of_lang = pd.util.hash_array(texts.astype(object), categorize=False)
        self.hashes = np.array(hashes, np.uint64) ^ of_lang

    def extend(self, hashes: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Hashes of phrases with the words at ``after`` added to them."""
        x = hashes * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.ids[after]]
        return (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """The words of all texts by language, cut between pieces."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary())
            data = b"\n".join(texts.to_pylist()).translate(_PLAIN)
            start = 0
            while start < len(data):
                end = len(data)
                if end - start > CHUNK:
                    cut = data.rfind(b"\n", start, start + CHUNK)
                    cut = cut if cut >= 0 else data.find(b"\n", start + CHUNK)
                    end = cut + 1 or end
                words = _Words(data[start:end], lang)
                if len(words.ids):
                    yield lang, words
                start = end


def _bucket_blocks(buckets: list[np.ndarray]) -> pa.RecordBatch:
    """Occurrences as sorted blocks, one for each part of the table: gaps between buckets, in two planes, and counts."""
    found = np.concatenate(buckets)
    found.sort()
    first = np.flatnonzero(np.diff(found, prepend=-1))
    times = np.diff(first, append=len(found)).astype(np.uint32)
    found = found[first]
    parts, starts = np.unique(found // PART_BUCKETS, return_index=True)
    rows = []
    for part, of, n in zip(parts, np.split(found, starts[1:]), np.split(times, starts[1:])):
        gaps = np.diff(of, prepend=part * PART_BUCKETS)
        rows.append((part, gaps.astype(np.uint8).tobytes(), (gaps >> 8).astype(np.uint16).tobytes(), n.tobytes()))
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "low", "high", "n"])


def _count_phrases(bits: int):
    """The bucket of every word and phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, words in _chunks(batches):
            at, hashes = np.arange(len(words.ids)), words.hashes[words.ids]
            for length in range(1, MAX_WORDS + 1):
                found.append((hashes >> np.uint64(64 - bits)).view(np.int64))
                longer = words.follows[at + length - 1]
                at = at[longer]
                hashes = words.extend(hashes[longer], at + length)
            if sum(map(len, found)) >= MERGED:
                blocks, found = _bucket_blocks(found), []
                yield blocks
        if found:
            yield _bucket_blocks(found)

    return count


def _common_buckets(min_count: int):
    """Adds up the blocks of one part after the other; returns the buckets that reach ``min_count``."""

    def common(part: int, table: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(table >= min_count) + part * PART_BUCKETS)], ["bucket"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, table = None, np.zeros(PART_BUCKETS, np.uint32)
        for batch in batches:
            for row in range(len(batch)):  # blocks are read where they lie, as a batch may hold many
                of = batch["part"][row].as_py()
                low, high, n = (batch[c][row].as_buffer() for c in ("low", "high", "n"))
                if of != part:
                    if part is not None:
                        yield common(part, table)
                        table[:] = 0
                    part = of
                at = np.cumsum(np.frombuffer(low, np.uint8) + (np.frombuffer(high, np.uint16).astype(np.int64) << 8))
                table[at] = np.minimum(table[at] + np.frombuffer(n, np.uint32), 1 << 31)
        if part is not None:
            yield common(part, table)

    return add


def _common_map(texts: DataFrame, min_count: int) -> tuple[int, bytes]:
    """The number of bits of a bucket, and a map with a bit for every common one."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(MAP_BITS.bit_length() - 1, (PART_BUCKETS * (size // PART_TEXT)).bit_length())
    blocks = texts.mapInArrow(_count_phrases(bits), "part long, low binary, high binary, n binary")
    # One task for each part on average: left to itself, Spark would gather small parts into large tasks.
    common = blocks.repartition((1 << bits) // PART_BUCKETS, "part").sortWithinPartitions("part").mapInArrow(_common_buckets(min_count), "bucket long")
    bit = F.col("bucket").bitwiseAND(MAP_BITS - 1)
    rows = common.groupBy(F.floor(bit / 32768).cast("int").alias("row")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits"))
    found = bytearray(MAP_BITS // 8)
    for r in rows.collect():  # the map has a fixed size
        found[r.row * 4096 : (r.row + 1) * 4096] = r.bits
    return bits, bytes(found)


def _merged(stripes: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(stripes).group_by(["lang", "prefix", "following"]).aggregate([("n", "sum")])
    return table.rename_columns(["lang", "prefix", "following", "n"])


def _fill_stripes(bits: int, common):
    """Stripes of all texts: prefix, the word after it (NULL: none or a rare one) and how often."""

    def stripes(lang: str, words: _Words, known) -> Iterator[pa.Table]:
        size, ids = len(words.vocabulary), words.ids
        # The stripe without a prefix counts the words themselves.
        prefixes, prefix, at = pa.array([""]), np.zeros(len(ids), np.int64), np.arange(len(ids))
        hashes = words.hashes[ids]
        named = known(hashes)
        for length in range(MAX_WORDS):
            following = np.full(len(at), size)
            following[named] = ids[at[named] + length]
            entries, entry, times = np.unique(prefix * (size + 1) + following, return_inverse=True, return_counts=True)
            first, following = np.divmod(entries, size + 1)
            first = prefixes.take(pa.array(first))
            following = words.vocabulary.take(pa.array(following, mask=following == size))
            yield pa.table({"lang": pa.array([lang] * len(first), pa.string()), "prefix": first, "following": following, "n": times})
            prefixes = pc.binary_join_element_wise(first, following, " ") if length else following
            at, prefix, hashes = at[named], entry[named], hashes[named]
            named = words.follows[at + length]
            hashes[named] = words.extend(hashes[named], at[named] + length + 1)
            named[named] = known(hashes[named])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(common.value, np.uint8)

        def known(hashes: np.ndarray) -> np.ndarray:
            bit = (hashes >> np.uint64(64 - bits)) & np.uint64(MAP_BITS - 1)
            return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

        held = []
        for lang, words in _chunks(batches):
            held += stripes(lang, words, known)
            if sum(map(len, held)) >= MERGED // 2:
                held = [_merged(held)]
                if len(held[0]) >= MERGED // 4:
                    yield from held.pop().to_batches()
        if held:
            yield from _merged(held).to_batches()

    return fill


def find_collocations(docs: DataFrame, min_count: int = 100, limit: int = 2000) -> DataFrame:
    """The phrases of each language in ``docs`` (text, lang) that hold together best.

    Texts are lower-cased (A to Z) and end a piece at ``. , ; : ! ?`` and line
    breaks; words are what stands between spaces and tabs. A phrase has two to five
    words of a piece and occurs at least ``min_count`` times. It scores as its weakest
    cut: how many thousandths more often it occurs than its two parts would meet by
    chance. Phrases that never occur outside a longer one are left out. NULL languages
    count as ``und``, NULL texts as empty; other columns are ignored.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase, how often it and the
    parts at its weakest cut occur, the words of the language, and the score. Each
    language has its first ``limit`` phrases, equal scores by count, then by phrase.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    bits, common = _common_map(texts, min_count)
    fill = _fill_stripes(bits, spark.sparkContext.broadcast(common))
    filled = texts.mapInArrow(fill, "lang string, prefix string, following string, n long")
    stripes = filled.groupBy("lang", "prefix", "following").agg(F.sum("n").alias("n")).checkpoint()

    named = F.col("following").isNotNull()
    totals = stripes.groupBy("lang", "prefix").agg(F.sum("n").alias("total"), F.max(F.when(named, F.col("n"))).alias("longest"))
    # Written before the joins, so that Spark can split a prefix that very many phrases have.
    totals = totals.where((F.col("total") >= min_count) | (F.col("prefix") == "")).checkpoint()
    phrases = stripes.where(named & (F.col("prefix") != "") & (F.col("n") >= min_count)).select(
        "lang", F.concat_ws(" ", "prefix", "following").alias("phrase"), F.col("n").alias("a")
    )
    # A phrase is part of a longer one wherever it occurs: the longer one begins with it, or ends with it.
    longer_right = totals.select("lang", F.col("prefix").alias("phrase"), "longest")
    ending = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    longer_left = phrases.select("lang", ending.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("widest"))
    free = phrases.join(longer_right, ["lang", "phrase"], "left").join(longer_left, ["lang", "phrase"], "left")
    free = free.where("coalesce(longest, 0) < a AND coalesce(widest, 0) < a").select("lang", "phrase", "a")

    words = F.split("phrase", " ")
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    part = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    cuts = cuts.select("*", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size(words)).alias("right"))
    total = lambda of, name: totals.select("lang", F.col("prefix").alias(of), F.col("total").alias(name))
    met = cuts.join(total("left", "l"), ["lang", "left"]).join(total("right", "r"), ["lang", "right"])
    met = met.join(total("none", "n").where("none = ''").drop("none"), "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.expr("(a * 1000BD * n) div (l * r)")
    scored = met.select("lang", "phrase", "k", *(v.alias(c) for c, v in wide.items())).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *(F.col(c).cast("long").alias(c) for c in [*"alrn", "score"]))
