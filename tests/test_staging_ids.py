"""Dense arrival ids: order, continuity and independence from partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedwright.operators.staging import dense_sequence


def expected_ids(rows, start):
    ordered = sorted(rows)
    return {key: start + i + 1 for i, key in enumerate(ordered)}


def test_dense_sequence_matches_sorted_numbering(spark):
    rng = random.Random(3)
    # One hot file holding most lines, many small ones, gaps in line numbers.
    rows = [(7, 1, n) for n in range(2, 3000, 1)] + [
        (b, f, n) for b in (5, 9) for f in range(2, 40) for n in rng.sample(range(2, 500), 20)
    ]
    rows = list(set(rows))
    df = spark.createDataFrame(rows, "batch_id long, file_id long, line_no long")
    want = expected_ids(rows, 1000)
    for parts in (1, 7):
        got = dense_sequence(df.repartition(parts), ["batch_id", "file_id"], "line_no", 1000, block_size=64)
        assert {(r.batch_id, r.file_id, r.line_no): r.id for r in got.collect()} == want


def test_dense_sequence_on_empty_input(spark):
    df = spark.createDataFrame([], "batch_id long, file_id long, line_no long")
    assert dense_sequence(df, ["batch_id", "file_id"], "line_no", 5).count() == 0


def test_ids_have_no_gaps(spark):
    df = spark.range(1, 5001).select(
        (F.col("id") % 3).alias("batch_id"), (F.col("id") % 11).alias("file_id"), F.col("id").alias("line_no")
    )
    ids = sorted(r.id for r in dense_sequence(df, ["batch_id", "file_id"], "line_no", 0, block_size=100).collect())
    assert ids == list(range(1, 5001))
