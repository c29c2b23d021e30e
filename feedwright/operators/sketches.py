"""Approximate aggregates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_customers(country_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country table."""
    return country_rows.groupBy("country_table").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_age_quantiles(country_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile age per country table (rank error at most n / accuracy)."""
    ages = country_rows.where(F.col("age").isNotNull())
    return ages.groupBy("country_table").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("_q"),
    ).select("country_table", "n", F.col("_q")[0].alias("p50_age"), F.col("_q")[1].alias("p90_age"))


_SUMMARY = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])
_TOTAL = "\u0000total"


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce exact counts to at most ``k`` counters, each low by at most the (k+1)-th count."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, counters: int = 2_000) -> DataFrame:
    """Items with at least ``share`` of all rows, with estimates, from one scan.

    Each task builds a Misra-Gries summary of its rows (``counters`` entries),
    summaries are merged by summing, so only summaries (not rows) cross
    the network. Estimates never exceed the true count and are low by at most
    total / (counters + 1); items are reported when the estimate reaches
    ``share`` minus that bound, so every item at ``share`` is found and none
    below ``share`` minus twice the bound.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch[column].dropna()
            total += len(batch)
            acc = acc.add(items.value_counts(), fill_value=0).astype("int64")
            if len(acc) > 4 * counters:
                acc = _misra_gries(acc, counters)
        acc = _misra_gries(acc, counters)
        out = pd.DataFrame({"item": acc.index.astype(str), "count": acc.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"item": [_TOTAL], "count": [total]})], ignore_index=True)

    summaries = df.select(column).mapInPandas(summarise, _SUMMARY)
    # Summed task summaries undercount an item by at most the sum of the task
    # bounds, total / (counters + 1); no further reduction is needed.
    merged = summaries.groupBy("item").agg(F.sum("count").alias("est"))
    total = merged.where(F.col("item") == _TOTAL).select(F.col("est").alias("_total"), F.lit(1).alias("_k"))
    bound = 1.0 / (counters + 1)
    return (
        merged.where(F.col("item") != _TOTAL)
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("est") >= (share - bound) * F.col("_total"))
        .select(F.col("item").alias(column), F.col("est").cast("double").alias("est_lines"))
    )
