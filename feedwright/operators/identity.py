"""Identity resolution: connected components of customer ids.

Ids are linked through shared keys (a canonical id, or a name and birth date).
Each id is tied to the smallest id of every key it has, and the components of
that graph are the persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.cells import rtrim_spaces
from feedwright.operators.components import connected_components
from feedwright.operators.skew import join_aggregate

#: Columns of a master record that come from the newest row with a value.
NEWEST_COLUMNS = ("customer_name", "vaccination_id", "dr_name", "state", "country", "dob", "is_active")


def canonical_id(c: F.Column) -> F.Column:
    """Surrounding spaces removed, then leading zeros removed."""
    return F.regexp_replace(F.regexp_replace(c, r"^ +| +$", ""), r"^0+", "")


def identity_keys(staging: DataFrame) -> DataFrame:
    """Distinct (customer_id, key) pairs; two ids sharing a key are linked."""
    by_id = staging.select("customer_id", F.concat(F.lit("i:"), canonical_id(F.col("customer_id"))).alias("key"))
    by_person = staging.where(F.col("dob").isNotNull() & F.col("customer_name").isNotNull()).select(
        "customer_id",
        F.concat(
            F.lit("p:"),
            F.col("dob").cast("string"),
            F.lit("|"),
            F.lower(F.regexp_replace(F.col("customer_name"), r"^ +| +$", "")),
        ).alias("key"),
    )
    return by_id.unionByName(by_person).distinct()


def identity_resolution(staging: DataFrame) -> DataFrame:
    """One row per customer id: its cluster (smallest id in binary order) and the cluster size."""
    keys = identity_keys(staging)
    lowest = keys.groupBy("key").agg(F.min("customer_id").alias("lowest"))
    labels = connected_components(join_aggregate(keys, lowest, "key").select("customer_id", "lowest"), "customer_id", "lowest")
    labels = labels.select(F.col("node").alias("customer_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def master_records(staging: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per person from all rows of the customer ids that ``clusters`` groups together.

    Dates span all rows; every other column takes its newest value by itself: latest
    consultation first, rows without one last, ties to the later arrival. NULL and
    text of spaces and tabs are no values. Rows are reduced to one per customer id
    before they meet the clusters, so a busy id costs no more than others.
    """
    def newest(column: str) -> F.Column:
        value = F.col(column) if column == "dob" else rtrim_spaces(F.col(column))
        filled = F.col(column).isNotNull() if column == "dob" else F.btrim(F.col(column), F.lit(" \t")) != ""
        return F.max(F.when(filled, F.struct("last_consulted_date", "id", value.alias("value")))).alias(column)

    first, last = F.min("open_date").alias("open_date"), F.max("last_consulted_date").alias("last_consulted_date")
    per_id = staging.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"), first, last, *map(newest, NEWEST_COLUMNS))
    merged = per_id.join(clusters.select("customer_id", "cluster_id"), "customer_id").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("ids"), F.sum("records").alias("records"), first, last, *(F.max(c)["value"].alias(c) for c in NEWEST_COLUMNS)
    )
    order = ("customer_name", "open_date", "last_consulted_date", *NEWEST_COLUMNS[1:])
    return merged.select("cluster_id", "ids", "records", *order)
