"""A key that holds most rows is split in joins with its own aggregate."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.operators.skew import join_aggregate


def test_hot_key_is_split(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.shuffle.partitions": "8",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
        joined = join_aggregate(rows, rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")), "k")
        totals = joined.select("k", "n", F.length("v").alias("v"))
        assert sum(1 for r in totals.toLocalIterator() if r.k == 7 and r.n == 180_000) == 180_000
        assert joined.columns == ["k", "v", "n"]
        totals.collect()
        assert "skew=true" in totals._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
