"""How far the values of a batch stray from what staging has held so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.cells import rtrim_spaces

#: Columns that hold codes, where a site that changes its codes shows.
CODE_COLUMNS = ("vaccination_id", "dr_name", "state", "country", "is_active")


def _value_counts(rows: DataFrame, name: str, *keys: str) -> DataFrame:
    """Rows per column and value; values lose trailing spaces, NULL is a value of its own."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), rtrim_spaces(F.col(c)).alias("value")) for c in CODE_COLUMNS])
    return rows.select(*keys, F.explode(cells).alias("cell")).groupBy(*keys, "cell.column_name", "cell.value").agg(
        F.count(F.lit(1)).alias(name)
    )


def feed_drift(clean: DataFrame, staging: DataFrame) -> DataFrame:
    """Per batch and code column: the distance between the batch's values and those in ``staging``.

    The distance is the total variation between the two distributions, from 0 (the
    same shares) to 1 (no value in common), and NULL while staging is empty.
    ``unseen_records`` counts records whose value staging has never held. A value that
    only staging holds adds its share there, and those shares add up to one, so only
    the values of the batch have to be looked up. Sums are whole numbers until the
    last division.
    """
    past = _value_counts(staging, "before")
    totals = past.groupBy("column_name").agg(F.sum("before").alias("all_before"))
    batch = _value_counts(clean, "n", "batch_id")
    sizes = clean.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    same_value = (batch["column_name"] == past["column_name"]) & batch["value"].eqNullSafe(past["value"])
    met = batch.join(past, same_value, "left").select(batch["batch_id"], batch["column_name"], "n", F.coalesce("before", F.lit(0)).alias("before"))
    met = met.join(sizes, "batch_id").join(totals, "column_name", "left")
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("n", "before", "records", "all_before")}
    here, there = whole["n"] * whole["all_before"], whole["before"] * whole["records"]
    found = met.groupBy("batch_id", "column_name", "records", "all_before").agg(
        F.sum(F.abs(here - there) - there).alias("apart"), F.sum(F.when(F.col("before") == 0, F.col("n")).otherwise(0)).alias("unseen_records")
    )
    both = F.col("records").cast("double") * F.col("all_before")
    distance = (F.col("apart") + whole["records"] * whole["all_before"]).cast("double") / (2 * both)
    return found.select("batch_id", "column_name", "records", distance.alias("distance"), "unseen_records")
