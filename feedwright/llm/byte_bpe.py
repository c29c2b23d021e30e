"""Byte-level BPE: encode texts to token ids, count tokens, decode ids to bytes.

The rank file (``base64-token rank`` per line) is read once on the driver and
sent to the tasks, which encode with tiktoken. Results equal
``Encoding.encode_ordinary`` for every text: long texts are first cut where the
split pattern always ends a match, so neither the pattern's backtracking nor
the memory of one call grows with the text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters encoded in one call; longer texts are cut at the next safe place.
CHUNK_CHARS = 50_000

#: A letter or digit followed by a space: every match ends here, whatever stands around.
_SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?= )")
_PIECE = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


class ByteBpe:
    """An encoding made from the text of a rank file."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str, chunk: int = CHUNK_CHARS) -> np.ndarray:
        if len(text) <= chunk:
            return self._split.encode_to_numpy(text, disallowed_special=())
        return np.concatenate([e.encode_to_numpy(part, disallowed_special=()) for e, part in self._parts(text, chunk)])

    def decode(self, ids: list[int]) -> bytes:
        return self._split.decode_bytes(ids)

    def _parts(self, text: str, chunk: int) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """Parts of a long text, each with the encoding that treats it right.

        A stretch without any safe cut (one endless word or run of symbols) is
        split by the pattern here, and each match is encoded as a whole.
        """
        start = 0
        while len(text) - start > chunk:
            cut = _SAFE_CUT.search(text, start + chunk // 2)
            end = cut.start() if cut else len(text)
            if end - start <= 2 * chunk:
                yield self._split, text[start:end]
            else:
                for match in _PIECE.finditer(text[start:end]):
                    yield self._whole, match.group()
            start = end
        if start < len(text):
            yield self._split, text[start:]


@lru_cache(maxsize=4)
def _loaded(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _sent(spark: SparkSession, rank_file: str | None):
    with open(rank_file or default_rank_file(), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, rank_file: str | None = None) -> Column:
    """Token ids of each text as ``array<int>``; NULL for NULL, empty for the empty text."""
    ranks = _sent(SparkSession.active(), rank_file)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        bpe = _loaded(ranks.value)
        ids = [bpe.encode(t) if t else np.empty(0, np.uint32) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=texts.is_null())

    return token_ids(text)


def count_tokens(text: Column, rank_file: str | None = None) -> Column:
    """Number of token ids of each text as ``bigint``; NULL for NULL."""
    ranks = _sent(SparkSession.active(), rank_file)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        bpe = _loaded(ranks.value)
        return pa.array([None if t is None else len(bpe.encode(t)) for t in texts.to_pylist()], pa.int64())

    return n_tokens(text)


def decode(ids: Column, rank_file: str | None = None) -> Column:
    """Raw bytes of each id list; they need not be whole characters. NULL for NULL."""
    ranks = _sent(SparkSession.active(), rank_file)

    @F.arrow_udf("binary")
    def raw_bytes(lists: pa.Array) -> pa.Array:
        bpe = _loaded(ranks.value)
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        known = lists.is_valid().to_pylist()
        return pa.array(
            [bpe.decode(values[a:b].tolist()) if ok else None for a, b, ok in zip(ends[:-1], ends[1:], known)], pa.binary()
        )

    return raw_bytes(ids)
