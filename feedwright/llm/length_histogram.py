"""Exact histogram of encoded lengths, with what every context limit keeps and cuts.

Documents are counted by length, so everything after the first aggregation is
as small as the number of different lengths. Suffix sums over the histogram
then answer, for each limit, how many documents are longer and how many tokens
a truncated corpus holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir

#: Lengths summed in one window; longer histograms are summed in several and joined by their totals.
BLOCK = 8192


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length that occurs; rows with a NULL length are left out.

    Columns: ``n_tokens``; ``n_docs`` of that length; ``docs_at_least`` and
    ``tokens_at_least`` (documents this long or longer and their tokens);
    ``docs_up_to`` (this long or shorter); ``truncated_total`` (tokens left if
    every document is cut to this length). An empty table gives no rows.
    """
    checkpoint_dir(lengths.sparkSession)
    counts = (
        lengths.select(F.col(length).cast("long").alias("n_tokens"))
        .where("n_tokens IS NOT NULL")
        .groupBy("n_tokens")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
        .checkpoint()  # read twice below; the texts must not be encoded twice
    )
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(F.expr("n_docs * n_tokens")).alias("tokens"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("docs").over(Window.partitionBy()).alias("all_docs"),
        F.sum("tokens").over(Window.partitionBy()).alias("all_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (
        counts.join(later, "block")
        .withColumn("docs_at_least", F.col("later_docs") + F.sum("n_docs").over(within))
        .withColumn("tokens_at_least", F.col("later_tokens") + F.sum(F.expr("n_docs * n_tokens")).over(within))
        .withColumn("docs_up_to", F.expr("all_docs - docs_at_least + n_docs"))
        .withColumn("truncated_total", F.expr("all_tokens - tokens_at_least + docs_at_least * n_tokens"))
        .select("n_tokens", "n_docs", "docs_at_least", "tokens_at_least", "docs_up_to", "truncated_total")
    )


def quantile(histogram: DataFrame, q: float) -> int | None:
    """Smallest length that at least a share ``q`` of all documents does not exceed."""
    total = histogram.agg(F.max("docs_up_to")).first()[0]
    return total and histogram.where(F.col("docs_up_to") >= q * total).agg(F.min("n_tokens")).first()[0]


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut to ``limit``, which need not occur as a length."""
    longer, shorter = F.col("n_tokens") >= limit, F.col("n_tokens") < limit
    kept = F.sum(F.when(shorter, F.expr("n_docs * n_tokens")).when(longer, F.col("n_docs") * limit))
    return histogram.agg(kept).first()[0] or 0
