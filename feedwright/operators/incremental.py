"""Incremental bookkeeping over the staging table: the mark and the pending set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.countries import is_routable


def high_water_mark(staging: DataFrame) -> DataFrame:
    """One row: the largest processed id, 0 when nothing is processed."""
    return staging.where(F.col("processed")).agg(
        F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("mark")
    )


def select_pending(staging: DataFrame) -> DataFrame:
    """Unprocessed rows above the processed high-water mark.

    The mark is a one-row aggregate joined on a constant key, so the plan
    stays lazy and broadcasts a single row.
    """
    mark = high_water_mark(staging).withColumn("_k", F.lit(1))
    return (
        staging.where(~F.col("processed"))
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(mark), "_k")
        .where(F.col("id") > F.col("mark"))
        .drop("_k", "mark")
    )


def pending_below_mark(staging: DataFrame) -> DataFrame:
    """Per batch with pending rows: how many, and how many lie below the mark."""
    mark = high_water_mark(staging).withColumn("_k", F.lit(1))
    return (
        staging.where(~F.col("processed"))
        .select("batch_id", "id", F.lit(1).alias("_k"))
        .join(F.broadcast(mark), "_k")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("pending_rows"),
            F.count_if(F.col("id") < F.col("mark")).alias("below_mark"),
        )
    )


def batch_summary(staging: DataFrame) -> DataFrame:
    """Per staged batch: size, customers, id range, routable rows, load state."""
    return staging.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_if(is_routable(F.col("country"))).alias("routable_rows"),
        F.bool_and(F.coalesce(F.col("processed"), F.lit(False))).alias("processed"),
    )
