"""Delivery-level reports: redelivered files, repeated lines, arrivals per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.dates import utc_date
from feedwright.sources.tables import FEED_LINE_COLUMNS

LINE_CONTENT = tuple(c for c in FEED_LINE_COLUMNS if c not in ("file_id", "line_no"))


def _line_digest() -> F.Column:
    """A 256-bit digest of a line's content; NULL cells are told apart from text."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in LINE_CONTENT]
    return F.sha2(F.concat_ws("\u0001", *[F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]), 256)


def duplicate_feed_lines(lines: DataFrame) -> DataFrame:
    """Groups of equal lines (all cells equal, NULL equal to NULL) occurring twice or more.

    Lines are grouped on a SHA-256 digest of an injective encoding of their
    cells, so the shuffle carries 32 bytes per line instead of the whole line.
    The partial aggregation keeps one row per group, file and task, so a line
    repeated very often costs one row per task.
    """
    per_file = lines.groupBy(_line_digest().alias("_digest"), "file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_line")
    )
    return (
        per_file.groupBy("_digest")
        .agg(
            F.min(F.struct("file_id", "_line")).alias("_first"),
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.col("_first.file_id").alias("first_file_id"),
            F.col("_first._line").alias("first_line_no"),
            "copies",
            "files",
        )
    )


def redelivered_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Paths delivered at least twice, first and last delivery, and whether all are identical.

    Each delivery is reduced to an order-independent content fingerprint
    (count and sum of per-line digests keyed by line number) before deliveries
    of one path are compared, so no file's lines are ever gathered in one place.
    """
    line_key = F.xxhash64(F.col("line_no"), _line_digest())
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(line_key.cast("decimal(38,0)")).alias("_sum"),
        F.sum(F.xxhash64(line_key, F.lit(7)).cast("decimal(38,0)")).alias("_sum2"),
    )
    deliveries = files.select("file_id", "file_path", "received_at", "header_line").join(prints, "file_id", "left")
    deliveries = deliveries.select(
        "file_id",
        "file_path",
        "received_at",
        F.sha2(
            F.concat_ws(
                "|",
                F.coalesce(F.concat(F.lit("h"), F.col("header_line")), F.lit("n")),
                F.coalesce(F.col("_lines"), F.lit(0)).cast("string"),
                F.coalesce(F.col("_sum"), F.lit(0)).cast("string"),
                F.coalesce(F.col("_sum2"), F.lit(0)).cast("string"),
            ),
            256,
        ).alias("_print"),
    )
    return (
        deliveries.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(F.struct("received_at", "file_id")).alias("_first"),
            F.max(F.struct("received_at", "file_id")).alias("_last"),
            F.count_distinct("_print").alias("_prints"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "file_path",
            "deliveries",
            F.col("_first.file_id").alias("first_file_id"),
            F.col("_last.file_id").alias("last_file_id"),
            (F.col("_prints") == 1).alias("identical"),
        )
    )


def daily_feed_arrivals(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files, batches, lines and redeliveries per arrival day (UTC)."""
    per_file_lines = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    ranked = files.select(
        "file_id",
        "batch_id",
        "received_at",
        (F.min("received_at").over(Window.partitionBy("file_path")) < F.col("received_at")).alias("_redelivery"),
    )
    return (
        ranked.join(per_file_lines, "file_id", "left")
        .groupBy(utc_date(F.col("received_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct("batch_id").alias("batches"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
            F.count_if("_redelivery").alias("redeliveries"),
        )
    )
