"""Pack tokenised documents into sequences of fixed capacity, by minimum bin slack.

Documents become pieces of at most one capacity. Which lengths share a sequence
is decided from the histogram of piece lengths alone, which never has more rows
than the capacity: for each sequence a subset-sum search over the lengths still
available finds the fullest combination, and that combination is removed as
often as it can be repeated. The plan is then matched to the pieces by their
number among the pieces of equal length, on the executors.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.session import checkpoint_dir

CAPACITY = 2048

#: Pieces of one length that a single task numbers.
RANK_BLOCK = 100_000

#: Words whose ids a task keeps at most; when there are more it starts afresh.
KNOWN_WORDS = 300_000

#: Texts whose pieces are held at a time.
_TEXTS = 500


#: Letters below this one are composed already and change case one by one.
_PAST_LATIN = "\u0180"

#: Byte-level vocabularies write a byte without a printable Latin-1 character as the next free one from 256 on.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(_UNPRINTABLE)}


class WordTokenizer:
    """A tokenizer that never joins words, applied word by word with a memory.

    Such a tokenizer drops white space and encodes each word on its own, so the
    ids of a text are those of its words in order. Texts are cut only at plain
    spaces, tabs and line ends; whatever lies between goes to the tokenizer.
    Full stops and commas that close a word of letters are encoded apart from
    it, as the tokenizer does, and words of Latin letters go straight to its model.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._words: dict[str, bytes] = {"": b""}
        self._stems: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            try:
                yield b"".join(map(self._words.__getitem__, words))
            except KeyError:
                self._learn(words)
                yield b"".join(map(self._words.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        if len(self._words) > KNOWN_WORDS:
            self._words = {"": b""}
        if len(self._stems) > KNOWN_WORDS:
            self._stems = {}
        for word in set(words).difference(self._words):
            stem = word.rstrip(".,")
            if stem.isalpha() and max(stem) < _PAST_LATIN and stem.lower().isalpha():
                self._words[word] = self._ids(stem.lower(), latin=True) + self._ids(word[len(stem) :])
            else:
                self._words[word] = self._ids(word)

    def _ids(self, part: str, latin: bool = False) -> bytes:
        ids = self._stems.get(part)
        if ids is None:
            if latin:
                symbols = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                found = [token.id for token in self._model.tokenize(symbols)]
            else:
                found = self._tokenizer.encode(part, add_special_tokens=False).ids
            ids = self._stems[part] = array("I", found).tobytes()
        return ids


@lru_cache(maxsize=2)
def _loaded(definition: bytes) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Every document's ids, closed by ``end_id`` and cut into pieces of ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: the piece's number from 0,
    the document's ids before it, and its ids as little-endian unsigned 32-bit
    integers. A NULL text counts as empty and gives one piece with ``end_id``;
    rows with a repeated or NULL id are documents of their own.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.slice(at, _TEXTS)
                rows, numbers, cut = [], [], []
                for row, ids in enumerate(_loaded(definition.value).encode(t or "" for t in part["text"].to_pylist())):
                    ids += end
                    cut += [ids[i : i + step] for i in range(0, len(ids), step)]
                    numbers += range(len(cut) - len(rows))
                    rows += [row] * (len(cut) - len(rows))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(cut, pa.binary())],
                    ["doc_id", "piece", "ids"],
                )

    kind = dict(documents.dtypes)[doc_id]
    cut = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pieces, f"doc_id {kind}, piece int, ids binary"
    )
    start, length = F.col("piece").cast("long") * capacity, F.expr("octet_length(ids) div 4").cast("long")
    return cut.select("doc_id", "piece", start.alias("start"), length.alias("length"), "ids")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths whose sum comes closest to ``room`` without passing it.

    ``counts`` says how often each length is there. Bit ``s`` of ``sums`` is set
    when some selection adds up to ``s``; lengths join in descending order, in
    powers of two up to their count, and the search ends once ``room`` is met.
    """
    sums, within, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not sums >> room:
            used = min(take, left)
            steps.append((length, used, sums))
            sums |= sums << length * used & within
            left, take = left - used, 2 * take
        if sums >> room:
            break
    target, chosen = sums.bit_length() - 1, {}
    for length, used, before in reversed(steps):
        if not before >> target & 1:
            chosen[length] = chosen.get(length, 0) + used
            target -= length * used
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Sequences as (how many, lengths in each), using up all ``counts``.

    Each sequence starts with the longest piece left, so none is left over for
    the end, and takes the fullest selection of the others beside it.
    """
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        first = max(left)
        others = {n: c - (n == first) for n, c in left.items() if c > (n == first)}
        chosen = fullest(others, capacity - first)
        chosen[first] = chosen.get(first, 0) + 1
        times = min(left[n] // used for n, used in chosen.items())
        plan.append((times, chosen))
        for n, used in chosen.items():
            left[n] -= times * used
            if not left[n]:
                del left[n]
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Other columns pass through. The pieces are written to the shared checkpoint
    folder once, so the plan and the numbering see the same rows. An empty
    table stays empty.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    pieces = pieces.select(F.struct("*").alias("row"), F.col("length").cast("int").alias("size")).checkpoint()
    counts = {r.size: r["count"] for r in pieces.groupBy("size").count().collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    places, sequence, used_up = [], 0, dict.fromkeys(counts, 0)
    for times, lengths in plan_sequences(counts, capacity):
        at = 0
        for n, each in lengths.items():
            places.append((n, used_up[n], used_up[n] + times * each, each, sequence, at))
            used_up[n] += times * each
            at += n * each
        sequence += times
    plan = spark.createDataFrame(places, "size int, first long, past long, each int, sequence long, at int")
    blocks = max(1, -(-max(counts.values(), default=0) // RANK_BLOCK))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    before = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("size", "block").count().select(
        "size", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    number = F.row_number().over(Window.partitionBy("size", "block").orderBy("row")) - 1
    numbered = dealt.withColumn("number", number).join(starts, ["size", "block"])
    numbered = numbered.select("row", "size", (F.col("number") + F.col("earlier")).alias("number"))
    nth = F.expr("number - first")
    return (
        numbered.join(F.broadcast(plan), "size")
        .where("number >= first AND number < past")
        .select(
            "row.*",
            (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("at") + F.pmod(nth, F.col("each")) * F.col("size")).cast("long").alias("offset"),
        )
    )
