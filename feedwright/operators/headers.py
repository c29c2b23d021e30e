"""Header and line-shape checks of delivered feed files.

A delivery is described by two tables: ``feed_files`` (one row per file with
its verbatim header line) and ``feed_lines`` (one row per data line with the
cells as delivered). The checks here decide which files are readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.config import REQUIRED_HEADER

_CELL_COLUMNS = (
    "lead",
    "marker",
    "customer_name",
    "customer_id",
    "open_date",
    "last_consulted_date",
    "vaccination_id",
    "dr_name",
    "state",
    "country",
    "dob",
    "is_active",
)


def _split_pipes(c: Column) -> Column:
    return F.split(c, r"\|", -1)


def header_cells(header_line: Column) -> Column:
    """Header cells after dropping a leading empty cell and then an ``H`` cell."""
    cells = _split_pipes(header_line)
    after_lead = F.when(F.get(cells, 0) == F.lit(""), F.slice(cells, 2, F.size(cells))).otherwise(cells)
    return F.when(
        F.get(after_lead, 0) == F.lit("H"), F.slice(after_lead, 2, F.size(after_lead))
    ).otherwise(after_lead)


def has_envelope(header_line: Column) -> Column:
    """True when the header starts with an empty cell followed by ``H``."""
    cells = _split_pipes(header_line)
    flag = (F.get(cells, 0) == F.lit("")) & (F.get(cells, 1) == F.lit("H"))
    return F.coalesce(flag, F.lit(False))


def header_ok(header_line: Column, required=REQUIRED_HEADER) -> Column:
    """True when the header names exactly the required columns, in order."""
    expected = F.array(*[F.lit(name) for name in required])
    return F.coalesce(header_cells(header_line) == expected, F.lit(False))


#: More cells than any header names.
_ANY_WIDTH = 1_000_000


def expected_cells(header_line: Column) -> Column:
    """Number of ``|``-separated parts of the header line."""
    return F.size(_split_pipes(header_line))


def line_cell_count() -> Column:
    """Cells a line carries: non-NULL named cells plus the parts of ``extra``."""
    named = sum((F.col(c).isNotNull().cast("int") for c in _CELL_COLUMNS), F.lit(0))
    extra = F.when(F.col("extra").isNotNull(), F.size(_split_pipes(F.col("extra")))).otherwise(0)
    return (named + extra).cast("int")


def line_width() -> Column:
    """Cells for judging readability: a line with cells beyond the last column is too wide, whatever else it lacks."""
    return F.when(F.col("extra").isNotNull(), F.lit(_ANY_WIDTH)).otherwise(line_cell_count())


def validate_feed_headers(files: DataFrame) -> DataFrame:
    """One verdict per delivered file: envelope present, header exactly as required."""
    return files.select(
        "file_id",
        "batch_id",
        has_envelope(F.col("header_line")).alias("has_envelope"),
        header_ok(F.col("header_line")).alias("header_ok"),
    )


def malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose cell count differs from their file's header (short or long)."""
    expected = files.where(F.col("header_line").isNotNull()).select(
        "file_id", expected_cells(F.col("header_line")).alias("expected")
    )
    counted = lines.select("file_id", "line_no", line_cell_count().alias("cells"))
    return (
        counted.join(expected, "file_id")
        .where(F.col("cells") != F.col("expected"))
        .select(
            "file_id",
            "line_no",
            "cells",
            F.col("expected").cast("int").alias("expected"),
            (F.col("cells") > F.col("expected")).alias("is_long"),
        )
    )


def header_facts(files: DataFrame) -> DataFrame:
    """Per file: whether its header is right and how many cells it announces."""
    return files.select(
        "file_id", "batch_id", header_ok(F.col("header_line")).alias("header_ok"), expected_cells(F.col("header_line")).alias("expected")
    )


def file_status(files: DataFrame, lines: DataFrame | None = None, widest: DataFrame | None = None) -> DataFrame:
    """Per file: batch, arrival, header verdict and whether it is readable.

    A file is readable when its header is right and none of its lines carries
    more cells than the header. The per-file maximum cell count is a partial
    (map-side) aggregation, so the line table is never shuffled whole;
    ``widest`` (file_id, max_cells) may pass it precomputed instead of ``lines``.
    """
    if widest is None:
        widest = lines.groupBy("file_id").agg(F.max(line_width()).alias("max_cells"))
    return (
        files.select(
            "file_id",
            "batch_id",
            "file_path",
            "received_at",
            header_ok(F.col("header_line")).alias("header_ok"),
            expected_cells(F.col("header_line")).alias("expected"),
        )
        .join(widest, "file_id", "left")
        .select(
            "file_id",
            "batch_id",
            "file_path",
            "received_at",
            "header_ok",
            (
                F.col("header_ok")
                & F.coalesce(F.col("max_cells") <= F.col("expected"), F.lit(True))
            ).alias("readable"),
        )
    )
