"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.skew import join_aggregate
from feedwright.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of the edges; a component is named by its smallest node.

    Alternates two steps that hang each node on the smallest one it can see,
    among its larger neighbours and then among its smaller ones, until only
    stars are left. The number of rounds grows with the logarithm of the longest
    chain. Rows are joined to their minima in a way that lets Spark split a node
    with very many neighbours. Edges with a NULL end are left
    out; an edge from a node to itself only makes the node known.
    """
    checkpoint_dir(edges.sparkSession)
    known = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    known = known.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    stars, mark = known.where("u != v"), None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = join_aggregate(both, lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = join_aggregate(large, lower, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(lower.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    nodes = known.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(stars.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
