"""Per-key ordering that stays bounded when one key holds a large share of the rows.

A window partitioned by customer puts all rows of one customer in one task. The
functions here cut each customer's ordered rows into blocks (one consultation
day, and at most ``block_size`` consecutive ids within it), work inside each
block, and carry what crosses block boundaries through a table with one row
per block. No task ever holds more than one block of a customer's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 100_000


def _keys(date: str, ident: str, descending: bool, block_size: int) -> dict[str, Column]:
    sign = -1 if descending else 1
    day = F.datediff(F.col(date), F.lit("1970-01-01").cast("date")) * sign
    pos = F.col(ident) * sign
    return {"_day": day, "_blk": F.floor(pos / F.lit(block_size)), "_pos": pos}


def row_number_by_date(
    df: DataFrame, key: str, date: str, ident: str, descending: bool = True, name: str = "rn", block_size: int = BLOCK_SIZE
) -> DataFrame:
    """``row_number()`` per ``key`` ordered by (``date``, ``ident``), without a per-key window.

    ``ident`` must be a unique integer and ``date`` non-NULL. Rows are counted per
    (key, day, id block); a running total over that count table gives each
    block's offset, and rows are numbered within their block.
    """
    keyed = df.withColumns(_keys(date, ident, descending, block_size))
    counts = keyed.groupBy(key, "_day", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_day", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_day", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_block = Window.partitionBy(key, "_day", "_blk").orderBy("_pos")
    return (
        keyed.join(offsets, [key, "_day", "_blk"])
        .withColumn(name, (F.col("_off") + F.row_number().over(in_block)).cast("int"))
        .drop("_day", "_blk", "_pos", "_off")
    )


def runs_by_date(df: DataFrame, key: str, date: str, ident: str, value: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Number the runs of equal ``value`` in each key's (``date``, ``ident``) order.

    Adds ``run_no`` (1-based) to every row. Inside a block a change is seen with
    ``lag``; at a block's first row it is seen against the previous block's last
    value, taken from the one-row-per-block summary.
    """
    keyed = df.withColumns(_keys(date, ident, False, block_size))
    in_block = Window.partitionBy(key, "_day", "_blk").orderBy("_pos")
    local = keyed.withColumn("_prev", F.lag(value).over(in_block)).withColumn(
        "_chg", (F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value))).cast("int")
    ).withColumn("_cum", F.sum("_chg").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = local.groupBy(key, "_day", "_blk").agg(
        F.min_by(value, "_pos").alias("_first"),
        F.max_by(value, "_pos").alias("_last"),
        F.sum("_chg").alias("_inner"),
    )
    order = Window.partitionBy(key).orderBy("_day", "_blk")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn(
        "_edge", F.coalesce((F.lag("_last").over(order) != F.col("_first")).cast("int"), F.lit(1))
    ).select(
        key,
        "_day",
        "_blk",
        (F.sum("_edge").over(upto) + F.coalesce(F.sum("_inner").over(before), F.lit(0))).alias("_base"),
    )
    return (
        local.join(starts, [key, "_day", "_blk"])
        .withColumn("run_no", (F.col("_base") + F.col("_cum")).cast("int"))
        .drop("_day", "_blk", "_pos", "_prev", "_chg", "_cum", "_base")
    )
