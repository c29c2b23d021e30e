"""Feed files whose header names the required columns, but not as required."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.config import BUSINESS_COLUMNS, REQUIRED_HEADER
from feedwright.operators.headers import header_cells, header_ok


def _cells() -> F.Column:
    """A line's cells after the envelope, those beyond the last named column included."""
    beyond = F.when(F.col("extra").isNotNull(), F.split("extra", r"\|", -1)).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(*BUSINESS_COLUMNS), beyond)


def plan_repairs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, batch_id, fault, places`` of every file whose header is not as required.

    ``places`` says where each required column stands (from 1). A file that can't be
    repaired has a ``fault`` instead: ``no_header``, ``columns`` (a required name is
    missing or there twice) or ``extra_cells`` (a line has more cells than the header
    names). Names match whatever the case of A to Z and the spaces around them.
    """
    lower = F.transform(header_cells(F.col("header_line")), lambda c: F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase))
    wrong = files.where(~header_ok(F.col("header_line"))).select("file_id", "batch_id", lower.alias("names"))
    widest = lines.where("extra IS NOT NULL").groupBy("file_id").agg(F.max(F.size(_cells())).alias("widest"))
    required = F.array(*[F.lit(c) for c in BUSINESS_COLUMNS])
    named = F.array_sort(F.filter("names", lambda n: F.array_contains(required, n)))
    fault = (
        F.when(F.col("names").isNull(), "no_header")
        .when(named != F.array_sort(required), "columns")
        .when(F.col("widest") > F.size("names"), "extra_cells")
    )
    places = F.array(*[F.array_position("names", c).cast("int") for c in BUSINESS_COLUMNS])
    judged = wrong.join(widest, "file_id", "left").withColumn("fault", fault)
    return judged.select("file_id", "batch_id", "fault", F.when(F.col("fault").isNull(), places).alias("places"))


def repair_lines(lines: DataFrame, repairs: DataFrame) -> DataFrame:
    """The lines of repaired files with every cell under its own column; cells of other names are dropped."""
    fixed = lines.join(repairs.where("fault IS NULL").select("file_id", "batch_id", "places"), "file_id")
    placed = fixed.select("file_id", "batch_id", "line_no", "places", _cells().alias("cells"))
    return placed.select(
        "file_id", "batch_id", "line_no", *[F.get("cells", F.get("places", F.lit(i)) - 1).alias(c) for i, c in enumerate(BUSINESS_COLUMNS)]
    )


def write_repaired(lines: DataFrame, repairs: DataFrame, folder: str) -> None:
    """Write each repaired file as text under the required header, at ``batch_id=<id>/file_id=<id>/`` in ``folder``.

    A load can take the folder as it is. Cells are written as they were delivered,
    quotes included; NULL cells at the end of a line are left out, others are empty.
    """
    cells = F.array(*BUSINESS_COLUMNS)
    filled = F.array_position(F.transform(F.reverse(cells), lambda c: c.isNotNull()), True)
    width = F.when(filled > 0, F.size(cells) - filled + 1).otherwise(0).cast("int")
    text = F.array_join(F.slice(cells, F.lit(1), width), "|", "")
    heads = repairs.where("fault IS NULL").select("batch_id", "file_id", F.lit(1).alias("line_no"), F.lit("|".join(REQUIRED_HEADER)).alias("value"))
    body = lines.select("batch_id", "file_id", "line_no", text.alias("value"))
    (
        heads.unionByName(body)
        # By other columns than the tables were joined on, or Spark takes the shuffle for needless and splits files.
        .repartition("batch_id", "file_id")
        .sortWithinPartitions("batch_id", "file_id", "line_no")
        .drop("line_no")
        .write.partitionBy("batch_id", "file_id")
        .option("lineSep", "\n")
        .text(folder)
    )
