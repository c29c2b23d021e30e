"""Joins of a table with an aggregate of its own key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_aggregate(rows: DataFrame, aggregate: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with an ``aggregate`` that has one row per ``key``, so that a hot key can be split.

    The output of ``groupBy(key)`` already lies where a join on ``key`` needs it, and
    adaptive execution splits a key only if both sides are shuffled for the join. The
    hash that is joined on as well calls for that shuffle, which on the side of the
    aggregate is small.
    """
    again = F.xxhash64(key).alias("_again")
    return rows.select("*", again).join(aggregate.select("*", again), [key, "_again"], how).drop("_again")
