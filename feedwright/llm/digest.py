"""Document fingerprints that stay close when a text is edited: a quartile bucket digest.

Hashed byte triplets are counted in a fixed number of buckets. The digest keeps
for each bucket only which quartile of the text's own bucket counts it is in,
and the length on a logarithmic scale, so it has the same size for every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1024

#: Distances from the first byte of a triplet to the other two. Wide gaps tie the
#: counts to the text itself more than to the habits of its language.
TRIPLETS = ((1, 2), (5, 11), (7, 16))

#: Bytes counted at a time, which bounds the memory for a long text.
_CHUNK = 1 << 20

#: Longest difference in length codes that still counts; each step is a factor of 2**0.25.
_MAX_LENGTH_STEPS = 16


def _bucket_counts(data: np.ndarray) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for k, (second, third) in enumerate(TRIPLETS):
        for start in range(0, max(0, len(data) - third), _CHUNK):
            part = data[start : start + _CHUNK + third].astype(np.uint32)
            n = len(part) - third
            key = part[:n] | part[second : second + n] << 8 | part[third : third + n] << 16
            mixed = (key + np.uint32(k << 24)) * np.uint32(0x9E3779B1)
            mixed = (mixed ^ mixed >> 15) * np.uint32(0x85EBCA77)
            counts += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return counts


def digest(data: bytes) -> str:
    """Hex digest: two digits of length code, then two bits for each bucket."""
    counts = _bucket_counts(np.frombuffer(data, np.uint8))
    cuts = np.partition(counts, (BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4))[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > cuts).sum(1, dtype=np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return f"{min(255, round(4 * np.log2(len(data) + 1))):02x}{packed.tobytes().hex()}"


def _codes(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    return raw[:, 0].astype(int), np.stack([raw[:, 1:] >> shift & 3 for shift in (0, 2, 4, 6)], 2).reshape(len(raw), BUCKETS)


def fingerprint(text: Column) -> Column:
    """Digest of each text's UTF-8 bytes. NULL counts as the empty text; equal texts have equal digests."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([digest((t or "").encode()) for t in texts.to_pylist()], pa.string())

    return digests(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two digests are, from 0 to 1; NULL if either is NULL.

    The difference adds the distance of the two quartiles over all buckets and a
    share for the length codes. It is set against what unrelated digests differ
    by, so they score about 0, and equal digests score 1.
    """

    @F.arrow_udf("double")
    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        both = [i for i, (x, y) in enumerate(zip(left.to_pylist(), right.to_pylist())) if x is not None and y is not None]
        out: list[float | None] = [None] * len(left)
        for start in range(0, len(both), 1000):
            rows = both[start : start + 1000]
            (n, p), (m, q) = (_codes([side[i].as_py() for i in rows]) for side in (left, right))
            apart = np.abs(p.astype(np.int8) - q.astype(np.int8)).mean(1) / 1.25
            longer = np.minimum(np.abs(n - m), _MAX_LENGTH_STEPS) / _MAX_LENGTH_STEPS
            for i, value in zip(rows, np.clip(1 - 0.9 * apart - 0.1 * longer, 0, 1)):
                out[i] = float(value)
        return pa.array(out, pa.float64())

    return score(a, b)
